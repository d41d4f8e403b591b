"""Read, validate and add audit columns to incoming files, independently of the target table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from quayside.feed import ORDERS, AUDIT_COLUMNS, Feed
from quayside.operators.arrivals import filter_csv_arrivals, with_source_file
from quayside.operators.joins import join_lookup, split_by_candidate_keys
from quayside.operators.validation import count_errors_by_file, with_validation_results
from quayside.sources.csv_lines import parse_data_lines, is_valid
from quayside.sources.text_files import TextFiles
from quayside.storage.checkpoints import (
    CheckpointFn,
    MaterializedFrame,
    materialize_with_stats,
    sized,
)

# The source of upload contents: a DataFrame of lines, or files in storage.
TextSource = DataFrame | TextFiles


@dataclass(frozen=True)
class StagedFiles:
    """Incoming files that have been read once and staged.

    ``lines`` holds the typed data lines, valid and invalid, with audit columns. ``verdicts`` has
    one validation result per arrival, including skipped ones. Its statistics are the total
    ``data_lines`` count and ``last_seq``, the highest ``arrival_seq``.
    """

    lines: DataFrame
    verdicts: MaterializedFrame

    def accepted_rows(self) -> DataFrame:
        """Return the rows from files with no invalid lines."""
        rejected_df = self.verdicts.part_for_join(~col("accepted"), "arrival_seq")
        return join_lookup(self.lines, rejected_df, ["arrival_seq"], "left_anti")


def lines_of(arrivals_df: DataFrame, text_source: TextSource) -> DataFrame:
    """Join each arrival to the lines of its upload.

    Both sides of the join come directly from a scan, so Spark can split a very large upload.
    """
    if isinstance(text_source, TextFiles):
        return text_source.lines_of(arrivals_df)
    return text_source.join(arrivals_df, "upload_id")


def parse_arrival_lines(
    arrivals_df: DataFrame, text_source: TextSource, feed: Feed = ORDERS
) -> DataFrame:
    """Parse and validate each CSV arrival's data lines, adding ``loaded_at`` and ``source_file``.

    ``line_text`` is retained only for invalid lines.
    """
    csv_df = filter_csv_arrivals(arrivals_df).withColumn("loaded_at", col("arrived_at"))
    if not isinstance(text_source, TextFiles):
        csv_df, text_source = _prepare_join_inputs(
            csv_df.select("upload_id", "arrival_seq", *AUDIT_COLUMNS), text_source
        )
    return parse_data_lines(lines_of(csv_df, text_source), feed).select(
        "arrival_seq",
        "line_no",
        *feed.table_columns,
        "faults",
        when(~is_valid(), col("line_text")).alias("line_text"),
    )


def stage_files(
    arrivals_df: DataFrame,
    text_source: TextSource,
    checkpoint_fn: CheckpointFn,
    feed: Feed = ORDERS,
) -> StagedFiles:
    """Read incoming files once, persist their lines with ``checkpoint_fn`` and validate each file."""
    staged_df = checkpoint_fn(parse_arrival_lines(arrivals_df, text_source, feed))
    size_columns = ["size_bytes"] if isinstance(text_source, TextFiles) else []
    events_df = with_source_file(arrivals_df).select(
        "arrival_seq",
        "upload_id",
        "object_name",
        "source_file",
        "arrived_at",
        *size_columns,
    )
    validation_results = materialize_with_stats(
        with_validation_results(
            events_df,
            count_errors_by_file(staged_df, "arrival_seq", feed),
            "arrival_seq",
        ),
        data_lines=zeroifnull(F.sum("data_lines")),
        last_seq=zeroifnull(F.max("arrival_seq")),
    )
    return StagedFiles(staged_df, validation_results)


def prune_lines_by_upload_range(
    arrivals_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Filter lines to the arrivals' ``upload_id`` range to enable data skipping.

    This prevents a small batch from scanning the entire upload history.
    """
    min_id, max_id = arrivals_df.agg(F.min("upload_id"), F.max("upload_id")).first()
    return lines_df.filter(col("upload_id").between(lit(min_id), lit(max_id)))


def _prepare_join_inputs(
    arrivals_df: DataFrame, lines_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Broadcast the arrivals if small enough; otherwise prefilter lines to reduce the shuffle."""
    sized_arrivals = sized(arrivals_df)
    if sized_arrivals.fits():
        return sized_arrivals.for_join(), lines_df
    return (
        arrivals_df,
        split_by_candidate_keys(lines_df, sized_arrivals, ["upload_id"])[0],
    )
