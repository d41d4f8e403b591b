"""Near-duplicate embedding detection by collision counting in sorted one-dimensional projections.

A projection window covers a fixed fraction of the sorted vectors, so counting over the full dataset
would be quadratic. Vectors are therefore bucketed into small cells in several independent hash
tables, and collisions are counted per cell (see ``collisions``). Each pair is assigned to the first
table in which it shares a cell, so tasks can return link counts and a spanning forest instead of
pairs. Only sketches of a few bytes are replicated to every table. Full vectors are joined in only
where they have candidates.

Three optimizations limit the cost of dense regions. Identical vectors are deduplicated before the
search. Oversized cells are split into tiles that are compared in separate tasks. Vectors within
half the threshold angle of a pivot form a clique by the triangle inequality, so comparisons within
a clique are skipped.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.collisions import SearchPlan, cosine_similarities, label_components
from quayside.llm.frames import make_arrow_udf, store, with_struct_fields
from quayside.operators.components import (
    with_component_aggregates,
    with_connected_components,
)
from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

# The largest oversized cells each supply one pivot. The remaining oversized cells are only tiled.
MAX_PIVOTS = 256
NO_CLIQUE = -1
CELL_KEY = ["table", "cell"]
TILE_PAIR_KEY = [*CELL_KEY, "low", "high"]


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold, target recall and partitioning for the near-duplicate search.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it is higher for
    more similar pairs.
    """

    threshold: float = 0.95
    recall: float = 0.999
    projections: int = 32
    cell_size: int = 256
    tile_size: int = 1024


def cluster_embeddings(
    embeddings: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster embeddings and return the id, ``n_links`` and ``component_id`` of each input row.

    Two rows are linked if their double-precision cosine similarity is at least the threshold.
    ``component_id`` is the smallest id in the row's connected component, including its own.
    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    Null ids are ignored when choosing ``component_id``. Other columns are ignored, and empty input
    returns no rows.
    """
    vector = when(_is_finite_nonzero(col(vector_column)), col(vector_column))
    digest = unhex(md5(vector.cast("string"))).alias("digest")
    hashed_df = embeddings.select(
        col(id_column).alias("id"), digest, vector.alias("vector")
    )
    by_vector = hashed_df.filter(col("vector").isNotNull()).groupBy("digest", "vector")
    deduped_df = by_vector.agg(F.min("id").alias("first"), count("*").alias("weight"))
    nodes = materialize_with_stats(
        deduped_df.withColumn("node", monotonically_increasing_id()), store
    )
    plan = SearchPlan.calibrated(
        nodes.count,
        settings.threshold,
        settings.recall,
        settings.projections,
        settings.cell_size,
    )
    indexed_df = _assign_cells(nodes.rows, plan, settings.tile_size)
    links_df = checkpoint(
        _search_cells(indexed_df, plan, settings.tile_size).union(
            _clique_links(indexed_df)
        )
    )

    edges_df = links_df.select(col("node").alias("a"), col("hub").alias("b"))
    components_df = with_connected_components(
        nodes.rows.drop("vector"), "node", edges_df
    )
    labeled_df = with_component_aggregates(components_df, component_id=F.min("first"))
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    clusters_df = join_lookup(labeled_df, link_counts_df, ["node"], "left")
    # Invalid vectors all have a null digest. Fall back to a hash of the id to avoid join skew.
    join_key = coalesce("digest", xxhash64("id").cast("string").cast("binary"))
    return join_lookup(
        hashed_df.select("id", join_key.alias("digest")),
        clusters_df,
        ["digest"],
        "left",
    ).select(
        col("id").alias(id_column),
        zeroifnull(zeroifnull("links") + col("weight") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two (which is exact) so squaring cannot overflow."""
    vectors = np.asarray(vectors, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_normalize(vector: list[float]) -> np.ndarray:
    scaled = _rescale(vector)
    return scaled / np.linalg.norm(scaled)


def _assign_cells(nodes_df: DataFrame, plan: SearchPlan, tile_size: int) -> DataFrame:
    """Compute ``cells``, ``sketch`` and ``clique`` for each distinct vector."""

    def project(vector: list[float]) -> tuple[np.ndarray, bytes]:
        unit_vector = _l2_normalize(vector)
        return plan.cells(unit_vector), plan.sketch(unit_vector).tobytes()

    spark = nodes_df.sparkSession
    projection = make_arrow_udf(
        spark, project, "struct<cells: array<long>, sketch: binary>"
    )("vector")
    indexed_df = store(
        with_struct_fields(nodes_df.select("node", "weight", "vector"), projection)
    )
    oversized_cells_df = (
        indexed_df.select("node", posexplode("cells").alias(*CELL_KEY))
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("size"), min_by("node", xxhash64("node")).alias("node"))
        .filter(col("size") > tile_size)
    )
    pivot_nodes = [
        row.node
        for row in oversized_cells_df.orderBy(desc("size")).limit(MAX_PIVOTS).collect()
    ]
    if not pivot_nodes:
        return indexed_df.withColumn("clique", lit(NO_CLIQUE).cast("long"))

    pivot_rows = (
        indexed_df.filter(col("node").isin(pivot_nodes))
        .select("node", "vector")
        .collect()
    )
    by_dimension = {}
    for node, vector in sorted(pivot_rows, key=lambda row: pivot_nodes.index(row.node)):
        by_dimension.setdefault(len(vector), {})[node] = _l2_normalize(vector)
    pivots = {
        dim: (list(group), np.array(list(group.values())))
        for dim, group in by_dimension.items()
    }
    clique_threshold = math.cos(math.acos(plan.threshold) / 2) + 1e-9

    def assign_clique(vector: list[float]) -> int:
        if len(vector) not in pivots:
            return NO_CLIQUE
        pivot_ids, pivot_vectors = pivots[len(vector)]
        in_range = pivot_vectors @ _l2_normalize(vector) >= clique_threshold
        return pivot_ids[in_range.argmax()] if in_range.any() else NO_CLIQUE

    return indexed_df.withColumn(
        "clique", make_arrow_udf(spark, assign_clique, "long")("vector")
    )


def _clique_links(indexed_df: DataFrame) -> DataFrame:
    members_df = indexed_df.filter(col("clique") != NO_CLIQUE).select(
        "node", "weight", "clique"
    )
    totals_df = members_df.groupBy("clique").agg(
        F.sum("weight").alias("all"), F.min("node").alias("hub")
    )
    return members_df.join(broadcast(totals_df), "clique").select(
        "node", (col("all") - col("weight")).alias("links"), "hub"
    )


def _assign_tile_pairs(indexed_df: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each sketch to every tile pair (``low``, ``high``) in which it is compared.

    The largest clique in an oversized cell gets dedicated tiles, which are paired only with the
    cell's remaining tiles.
    """
    members_df = indexed_df.select("*", posexplode("cells").alias(*CELL_KEY))
    clique_sort_key = when(col("clique") != NO_CLIQUE, struct("count", "clique"))
    cell_sizes = members_df.groupBy(*CELL_KEY, "clique").count().groupBy(*CELL_KEY)
    cell_sizes = cell_sizes.agg(
        F.sum("count").alias("size"), F.max(clique_sort_key).alias("core")
    )
    core_size = zeroifnull("core.count")
    oversized_cells_df = cell_sizes.filter(col("size") > tile_size).select(
        *CELL_KEY,
        col("core.clique").alias("core"),
        ceil(core_size / tile_size).alias("core_tiles"),
        ceil((col("size") - core_size) / tile_size).alias("loose_tiles"),
    )
    members_df = join_lookup(
        members_df,
        materialize_with_stats(oversized_cells_df).for_join(),
        CELL_KEY,
        "left",
    )
    noncore_tiles = coalesce("loose_tiles", lit(1))
    core_tiles = zeroifnull("core_tiles")
    is_core = col("clique").eqNullSafe(col("core"))
    node_hash = xxhash64("node")
    tile = when(is_core, noncore_tiles + pmod(node_hash, core_tiles)).otherwise(
        pmod(node_hash, noncore_tiles)
    )
    partner_tiles = sequence(
        lit(0).cast("long"),
        when(is_core, noncore_tiles).otherwise(noncore_tiles + core_tiles) - 1,
    )
    tiled_df = members_df.filter(noncore_tiles > 0).withColumn("tile", tile)
    return tiled_df.withColumn("partner", explode(partner_tiles)).select(
        *CELL_KEY,
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
        F.slice("cells", 1, col("table")).alias("earlier_cells"),
        *("tile", "node", "weight", "clique", "sketch"),
    )


def _search_cells(indexed_df: DataFrame, plan: SearchPlan, tile_size: int) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count, and a ``hub`` it is connected to."""

    def filter_candidates(members: pa.Table) -> pa.Table:
        return members.take(np.union1d(*_find_candidate_pairs(plan, members)))

    def verify_candidates(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        weights = members["weight"].to_numpy()
        left, right = _find_candidate_pairs(plan, members)
        is_linked = (
            cosine_similarities(
                _rescale(_column_to_matrix(members, "vector")), left, right
            )
            >= plan.threshold
        )
        left = left[is_linked]
        right = right[is_linked]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        hubs = nodes[label_components(len(nodes), left, right)]
        return pa.table({"node": nodes, "links": link_counts, "hub": hubs}).filter(
            pa.array(link_counts > 0)
        )

    tiled_df = _assign_tile_pairs(indexed_df, tile_size)
    candidates_df = tiled_df.groupBy(*TILE_PAIR_KEY).applyInArrow(
        filter_candidates, tiled_df.schema
    )
    with_vectors_df = candidates_df.join(indexed_df.select("node", "vector"), "node")
    return with_vectors_df.groupBy(*TILE_PAIR_KEY).applyInArrow(
        verify_candidates, "node long, links long, hub long"
    )


def _find_candidate_pairs(
    plan: SearchPlan, members: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs assigned to this tile pair that have enough collisions."""
    tiles = members["tile"].to_numpy()
    cliques = members["clique"].to_numpy()
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    queries = np.flatnonzero(tiles == low)
    targets = np.flatnonzero(tiles == high)
    is_candidate = (queries[:, None] < targets) | (low != high)
    is_candidate &= (cliques[queries, None] != cliques[targets]) | (
        cliques[targets] == NO_CLIQUE
    )
    sketch_bytes = b"".join(members["sketch"].to_pylist())
    sketches = np.frombuffer(sketch_bytes, np.int8).reshape(-1, plan.projections)
    is_candidate &= (
        plan.collisions(sketches[queries], sketches[targets]) >= plan.min_collisions
    )

    rows, columns = np.nonzero(is_candidate)
    left, right = queries[rows], targets[columns]
    for cells in _column_to_matrix(members, "earlier_cells").T:
        cells_differ = cells[left] != cells[right]
        left = left[cells_differ]
        right = right[cells_differ]
    return left, right


def _column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, len(values) // table.num_rows)
