"""Connected components of nodes linked by a shared label.

Each iteration merges every node with its lowest neighbour, and the contracted graph is the input
to the next. This collapses stars immediately but shortens a chain by only one edge. Once an
iteration fails to halve the graph, nodes are ranked by a hash instead, which shrinks any graph by a
constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The
number of iterations is logarithmic. The final ones would shuffle very little data, so once the
remaining edge count is small enough, the graph is finished in a single task.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
    write_inside,
)
from quayside.storage.folders import OwnedFolder, get_shared_folder

MAX_EDGES_PER_TASK = 500_000


def build_shared_label_edges(
    df: DataFrame, node: str, label: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) linking each node to the lowest with its label, not all pairs."""
    label_bounds = df.groupBy(*label).agg(
        F.min(node).alias("a"), F.max(node).alias("last")
    )
    shared_labels = label_bounds.filter(col("a") < col("last"))
    return join_lookup(df, shared_labels, label).select("a", col(node).alias("b"))


def with_connected_components(
    nodes: DataFrame, node: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` ID that nodes share if and only if ``edges`` connect them."""
    contractions = []
    with OwnedFolder(get_shared_folder(nodes.sparkSession), "graph") as folder:
        graph, seed = materialize_with_stats(_symmetrize_edges(edges)), None
        while not contractions or graph.count > MAX_EDGES_PER_TASK:
            leader = F.min(least(_node_rank("a", seed), _node_rank("b", seed)))[
                "node"
            ].alias("leader")
            leaders = materialize_with_stats(
                graph.rows.groupBy(col("a").alias("node")).agg(leader)
            )
            contractions.append(leaders)
            relabelled = _map_to_leaders(
                _map_to_leaders(graph.rows, "a", leaders), "b", leaders
            )
            contracted = materialize_with_stats(
                relabelled.filter("a <> b").distinct(), partial(write_inside, folder)
            )
            if seed is not None or 2 * contracted.count > graph.count:
                seed = len(contractions)
            graph = contracted
        roots = materialize_with_stats(_run_union_find(graph.rows))

    # Compose the contractions in reverse so each join is no larger than its own iteration.
    for leaders in reversed(contractions):
        roots = materialize_with_stats(_map_to_leaders(leaders.rows, "leader", roots))
    return _map_to_leaders(nodes.withColumn("component", col(node)), "component", roots)


def with_component_aggregates(nodes: DataFrame, **aggregates: Column) -> DataFrame:
    """Replace ``component`` with aggregates over all nodes in the component."""
    nodes = checkpoint(nodes)
    component_stats = nodes.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(nodes, component_stats, ["component"]).drop("component")


def group_loads_by_shared_keys(loads: DataFrame, key: Sequence[str]) -> DataFrame:
    """Assign each load to a group so that no key occurs in two groups."""
    load_sizes = loads.groupBy("load_seq").agg(count("*").alias("load_rows"))
    components = with_connected_components(
        load_sizes, "load_seq", build_shared_label_edges(loads, "load_seq", key)
    )
    return with_component_aggregates(
        components,
        group_id=F.min("load_seq"),
        group_loads=count("*"),
        group_rows=F.sum("load_rows"),
    ).drop("load_rows")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()


def _node_rank(node: str, seed: int | None) -> Column:
    rank = col(node) if seed is None else xxhash64(node, lit(seed))
    return struct(rank.alias("rank"), col(node).alias("node"))


def _map_to_leaders(
    df: DataFrame, column: str, leaders: MaterializedFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.for_join().select(
        col("node").alias(column), col("leader").alias("_next")
    )
    joined = join_lookup(df, leader_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader`` by union-find on at most ``MAX_EDGES_PER_TASK`` edges."""

    def union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        columns = {
            "node": list(parents),
            "leader": [find_root(node) for node in parents],
        }
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, leader bigint")
