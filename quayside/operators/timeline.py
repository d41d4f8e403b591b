"""Compute a table's audit metrics after each backlog load, without building any snapshots.

Loads are numbered as steps from 0. A row's audit column values are valid for a half-open span of
steps: from the one that wrote the row up to, but excluding, the one that overwrites it. Each
metric is then computed from the spans that cover a step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    zeroifnull,
)

from quayside.feed import AUDIT_COLUMNS
from quayside.functions.numbers import floor_div, ceil_div
from quayside.operators.backlog import Backlog
from quayside.operators.joins import join_lookup
from quayside.operators.running import (
    running_max,
    running_min,
    row_count,
    with_running_aggregates,
    total,
)
from quayside.storage.checkpoints import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)


def build_audit_timeline(backlog: Backlog) -> DataFrame:
    """Return the table's row count, source file count and load time range after each load."""
    inserted = col("rows_inserted")
    loads = backlog.outcomes().select(backlog.turn, inserted)
    running_aggs = {"step": row_count(), "inserted_before": total(inserted)}
    steps = materialize_with_stats(
        with_running_aggregates(loads, [], [backlog.turn], before=running_aggs)
    )
    spans = checkpoint(_compute_lineage_spans(backlog, steps))

    file_delta = zeroifnull("file_change")
    metrics = steps.rows.join(_compute_file_count_deltas(spans), "step", "left").join(
        _compute_load_time_ranges(spans, steps), "step", "left"
    )
    return with_running_aggregates(
        metrics, [], ["step"], before={"files_before": total(file_delta)}
    ).select(
        backlog.turn,
        (col("inserted_before") + inserted + backlog.target.count()).alias(
            "total_rows"
        ),
        (col("files_before") + file_delta).alias("files_loaded"),
        "earliest_load",
        "latest_load",
    )


def _compute_lineage_spans(backlog: Backlog, steps: MaterializedFrame) -> DataFrame:
    """Return the span [``start``, ``stop``) in which any row still has a step's audit values."""
    key, step = backlog.key, col("step")
    with_steps = join_lookup(
        backlog.accepted_rows(), steps.for_join(backlog.turn, "step"), [backlog.turn]
    )
    written = materialize_with_stats(with_steps.select(*key, "step", *AUDIT_COLUMNS))
    writes = written.rows.select(*key, "step").distinct()
    next_writes = with_running_aggregates(
        writes, key, ["step"], after={"stop": running_min(step)}
    )
    first_writes = (
        written.for_join(*key, "step").groupBy(*key).agg(F.min(step).alias("stop"))
    )
    target_rows = backlog.target.select(*key, lit(0).alias("step"), *AUDIT_COLUMNS)
    return (
        join_lookup(
            written.rows,
            next_writes.filter(col("stop").isNotNull()),
            [*key, "step"],
            "left",
        )
        .unionByName(join_lookup(target_rows, first_writes, key, "left"))
        .groupBy(step.alias("start"), *AUDIT_COLUMNS)
        .agg(F.max(coalesce("stop", lit(steps.count))).alias("stop"))
        .filter(col("start") < col("stop"))
    )


def _compute_file_count_deltas(spans: DataFrame) -> DataFrame:
    """Return the change in the table's distinct source file count at each step."""
    file_spans = (
        spans.filter(col("source_file").isNotNull())
        .groupBy("source_file", "start")
        .agg(F.max("stop").alias("stop"))
    )
    # Trim any overlap with the file's earlier spans to avoid double counting.
    covered = with_running_aggregates(
        file_spans,
        ["source_file"],
        ["start"],
        before={"covered": running_max(col("stop"))},
    )
    return (
        covered.withColumn("start", greatest("start", "covered"))
        .filter(col("start") < col("stop"))
        .selectExpr("stack(2, start, 1, stop, -1) AS (step, file_change)")
        .groupBy("step")
        .agg(F.sum("file_change").alias("file_change"))
    )


def _compute_load_time_ranges(spans: DataFrame, steps: MaterializedFrame) -> DataFrame:
    """Return the minimum and maximum ``loaded_at`` of the spans that cover each step.

    A range join of spans to steps would be quadratic. Instead, steps form aligned blocks of width
    1, 2, 4 and so on (dyadic intervals). The first and last full block of each width inside a span
    cover it exactly, and a step lies in one block of each width, so both sides grow only by a
    logarithmic factor.
    """
    widths = explode(lit([1 << n for n in range(max(1, steps.count.bit_length()))]))
    width = col("width")
    first_block = ceil_div(col("start"), width)
    last_block = floor_div(col("stop"), width) - 1
    span_blocks = (
        spans.withColumn("width", widths)
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy("width", "block")
        .agg(F.min("loaded_at").alias("earliest"), F.max("loaded_at").alias("latest"))
    )
    step_blocks = steps.rows.select("step", widths.alias("width"))
    step_blocks = step_blocks.withColumn("block", floor_div(col("step"), width))
    return (
        join_lookup(step_blocks, span_blocks, ["width", "block"])
        .groupBy("step")
        .agg(
            F.min("earliest").alias("earliest_load"),
            F.max("latest").alias("latest_load"),
        )
    )
