"""Report load outcomes: log entries, dead letters and files to resend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, max_by, when

from quayside.feed import ORDERS, Feed
from quayside.functions.objects import is_csv
from quayside.functions.times import format_load_timestamp
from quayside.loading.files import StagedFiles, TextSource, lines_of, stage_files
from quayside.operators.backlog import Backlog, StoredBacklog, with_table_row_counts
from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

FAILED_STATUSES = ["load_failed", "merge_failed"]


def with_status(
    validation_df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Add each arrival's ``status``; ``rejected_df`` lists the ``arrival_seq`` of failed merges."""
    status = when(~is_csv("object_name"), "skipped").when(
        ~col("accepted"), "load_failed"
    )
    if rejected_df is not None:
        flagged_df = rejected_df.withColumn("_rejected", lit(True))
        validation_df = validation_df.join(flagged_df, "arrival_seq", "left")
        status = status.when(col("_rejected"), "merge_failed")
    return validation_df.withColumn("status", status.otherwise("loaded")).drop(
        "_rejected"
    )


def build_log_entries(outcomes_df: DataFrame, initial_row_count: int) -> DataFrame:
    """Build load log entries from validation results with ``status`` and ``rows_inserted``."""
    is_loaded = col("status") == "loaded"
    message = format_string("Loaded %d rows from %s", "data_lines", "object_name")
    return with_table_row_counts(outcomes_df, "arrival_seq", initial_row_count).select(
        "arrival_seq",
        "source_file",
        "status",
        when(is_loaded, col("data_lines")).alias("rows_loaded"),
        "table_rows",
        format_load_timestamp("arrived_at").alias("load_label"),
        when(is_loaded, message).alias("message"),
        "errors",
        "arrived_at",
    )


def build_dead_letters(
    staged: StagedFiles, backlog: StoredBacklog, text_source: TextSource
) -> DataFrame:
    """Build one row per failed arrival with its offending line count and first raw offending line."""
    conflicts_df = materialize_with_stats(backlog.conflicts()).for_join()
    conflict_stats_df = (
        join_lookup(
            staged.lines, conflicts_df, ["arrival_seq", *backlog.key], "left_semi"
        )
        .groupBy("arrival_seq")
        .agg(count("*").alias("clashing_lines"), F.min("line_no").alias("first_clash"))
    )
    failed_arrivals = materialize_with_stats(
        with_status(staged.verdicts.rows, conflict_stats_df)
        .filter(col("status").isin(FAILED_STATUSES))
        .select(
            "arrival_seq",
            "source_file",
            "status",
            coalesce("clashing_lines", "bad_lines").alias("offending_lines"),
            coalesce("first_clash", "first_bad_line").alias("first_line_no"),
            *(
                name
                for name in ("upload_id", "size_bytes")
                if name in staged.verdicts.rows.columns
            ),
        )
    )
    first_errors_df = lines_of(failed_arrivals.for_join(), text_source).filter(
        col("line_no") == col("first_line_no")
    )
    return first_errors_df.select(
        "arrival_seq",
        "source_file",
        "status",
        "offending_lines",
        "first_line_no",
        col("line_text").alias("first_line_text"),
    )


def dry_run_load(
    arrivals_df: DataFrame,
    lines_df: DataFrame,
    target_df: DataFrame,
    feed: Feed = ORDERS,
) -> DataFrame:
    """Return the arrivals with the ``status`` each would have if loaded into ``target_df``."""

    def checkpoint_keys(parsed_df: DataFrame) -> DataFrame:
        return checkpoint(
            parsed_df.select("arrival_seq", "line_no", *feed.key, "faults")
        )

    staged = stage_files(arrivals_df, lines_df, checkpoint_keys, feed)
    backlog = Backlog(target_df, staged.accepted_rows(), feed.key, "arrival_seq")
    return with_status(staged.verdicts.rows, backlog.rejected_loads())


def files_to_resend(log_df: DataFrame) -> DataFrame:
    """Return files whose latest load failed, summarizing failures since their last success."""
    seq = col("arrival_seq")
    last_loaded_seq = col("last_loaded")
    last_success_df = (
        log_df.filter(col("status") == "loaded")
        .groupBy("source_file")
        .agg(F.max(seq).alias("last_loaded"))
    )
    return (
        join_lookup(
            log_df.filter(col("status").isin(FAILED_STATUSES)),
            last_success_df,
            ["source_file"],
            "left",
        )
        .filter(last_loaded_seq.isNull() | (seq > last_loaded_seq))
        .groupBy("source_file")
        .agg(
            F.max(seq).alias("last_arrival_seq"),
            max_by("status", seq).alias("status"),
            count("*").alias("failures"),
            F.min("arrived_at").alias("failing_since"),
            F.max(last_loaded_seq).isNotNull().alias("ever_loaded"),
        )
    )
