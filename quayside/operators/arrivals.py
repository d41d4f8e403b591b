"""Transformations of "upload finished" events that do not read the uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when, zeroifnull

from quayside.functions.objects import (
    DEFAULT_SCHEME,
    is_csv,
    is_folder_marker,
    object_uri,
)
from quayside.functions.text import or_unknown
from quayside.functions.times import seconds_between, utc_hour_start
from quayside.operators.joins import join_lookup, semi_join
from quayside.operators.running import running_max, row_count, with_running_aggregates

SLOW_DELIVERY_SECONDS = 20


def with_source_file(arrivals: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Add each object's URI as ``source_file``, unless the column already exists."""
    if "source_file" in arrivals.columns:
        return arrivals
    return arrivals.withColumn(
        "source_file", object_uri("bucket_name", "object_name", scheme)
    )


def filter_csv_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the CSV arrivals, which the loader reads, with their ``source_file``."""
    return with_source_file(arrivals).filter(is_csv("object_name"))


def build_manifest(arrivals: DataFrame) -> DataFrame:
    """Return each arrival's URI, declared content type and size, and CSV and folder marker flags."""
    return with_source_file(arrivals).select(
        "arrival_seq",
        "source_file",
        or_unknown(col("content_type")).alias("content_type"),
        or_unknown(col("size_bytes")).alias("size_text"),
        is_csv("object_name").alias("is_csv"),
        is_folder_marker("object_name").alias("is_folder_marker"),
    )


def find_stale_versions(arrivals: DataFrame) -> DataFrame:
    """Return the CSV arrivals that were delivered after a newer version of the same object."""
    versions = filter_csv_arrivals(arrivals).select(
        "arrival_seq", "upload_id", "source_file", "uploaded_at", "bucket_name"
    )
    aggregates = {"newer_uploaded_at": running_max(col("uploaded_at"))}
    return (
        with_running_aggregates(
            versions, ["bucket_name", "source_file"], ["arrival_seq"], before=aggregates
        )
        .filter(col("newer_uploaded_at") > col("uploaded_at"))
        .drop("bucket_name")
    )


def classify_deliveries(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Set each arrival's ``kind``: ``first``, ``reupload`` under a known name, or ``redelivery``.

    ``history`` holds the ``arrival_seq``, ``source_file`` and ``upload_id`` of all previous
    arrivals.
    """
    seq = col("arrival_seq")
    new_df = with_source_file(arrivals).select(
        "arrival_seq", "source_file", "upload_id"
    )
    past_df = semi_join(history.select(*new_df.columns), new_df, ["source_file"])
    version_key = ["source_file", "upload_id"]
    first_seen = (
        past_df.union(new_df).groupBy(*version_key).agg(F.min(seq).alias("first_seq"))
    )
    past_stats = past_df.groupBy("source_file").agg(
        count("*").alias("past_count"), F.max(seq).alias("past_seq")
    )
    with_counts = with_running_aggregates(
        new_df,
        ["source_file"],
        ["arrival_seq"],
        {"new_count": row_count(), "new_seq": running_max(seq)},
    )
    delivery_no = zeroifnull("past_count") + col("new_count") + 1
    kind = when(delivery_no == 1, "first").when(seq > col("first_seq"), "redelivery")
    return join_lookup(
        join_lookup(with_counts, first_seen, version_key),
        past_stats,
        ["source_file"],
        "left",
    ).select(
        *new_df.columns,
        kind.otherwise("reupload").alias("kind"),
        delivery_no.alias("delivery_no"),
        coalesce("new_seq", "past_seq").alias("previous_arrival_seq"),
    )


def hourly_traffic(arrivals: DataFrame) -> DataFrame:
    """Aggregate deliveries, CSV files, bytes and slow deliveries by bucket and UTC upload hour."""
    is_slow = seconds_between("uploaded_at", "arrived_at") > SLOW_DELIVERY_SECONDS
    return arrivals.groupBy(
        "bucket_name", utc_hour_start("uploaded_at").alias("window_start")
    ).agg(
        count("*").alias("deliveries"),
        count_if(is_csv("object_name")).alias("csv_deliveries"),
        zeroifnull(F.sum("size_bytes")).alias("known_bytes"),
        count_if(is_slow).alias("slow_deliveries"),
    )
