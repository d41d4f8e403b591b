"""File-level validation. A file is rejected if any of its data lines is invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    when,
    zeroifnull,
)

from quayside.feed import ORDERS, Feed
from quayside.functions.text import ascii_lower
from quayside.operators.arrivals import filter_csv_arrivals
from quayside.operators.joins import join_lookup
from quayside.sources.csv_lines import (
    parse_data_lines,
    list_error_names,
    is_valid,
    line_content,
    parse_lines,
)

# Characters ignored when comparing headers: byte order marks, double quotes and spaces.
HEADER_TRIM_CHARS = '\ufeff" '


def count_errors_by_file(
    parsed_lines: DataFrame, file_col: str, feed: Feed = ORDERS
) -> DataFrame:
    """Count data lines and validation errors per file, grouping by ``file_col``.

    ``errors`` is a JSON array with the line count and first line number of each error type, or
    null for a valid file. Files of any size are reduced to a few counters before the shuffle.
    """
    line_no = col("line_no")
    error_stats = []
    for error_name in list_error_names(feed):
        has_error = array_contains("faults", error_name)
        error_stats.append(
            struct(
                lit(error_name).alias("fault"),
                count_if(has_error).alias("lines"),
                F.min(when(has_error, line_no)).alias("first_line"),
            )
        )
    errors = to_json(F.filter(array(*error_stats), lambda stats: stats["lines"] > 0))
    bad_line_count = count_if(~is_valid())
    key_errors = lit([feed.label(name) for name in feed.key])
    return parsed_lines.groupBy(file_col).agg(
        count("*").alias("data_lines"),
        bad_line_count.alias("bad_lines"),
        count_if(arrays_overlap("faults", key_errors)).alias("missing_keys"),
        F.min(when(~is_valid(), line_no)).alias("first_bad_line"),
        F.sum(size("faults")).alias("error_count"),
        when(bad_line_count > 0, errors).alias("errors"),
    )


def with_validation_results(
    arrivals: DataFrame, error_counts: DataFrame, file_col: str
) -> DataFrame:
    """Join error counts to arrivals and add ``accepted``. Files with no data lines are accepted."""
    count_cols = ["data_lines", "bad_lines", "missing_keys", "error_count"]
    return (
        join_lookup(arrivals, error_counts, [file_col], "left")
        .withColumns({name: zeroifnull(name) for name in count_cols})
        .withColumn("accepted", col("bad_lines") == 0)
    )


def validate_files(
    arrivals: DataFrame, lines: DataFrame, feed: Feed = ORDERS
) -> DataFrame:
    """Return CSV arrivals with their validation results. Redelivered uploads are read only once."""
    error_counts = count_errors_by_file(
        parse_data_lines(lines, feed), "upload_id", feed
    )
    return with_validation_results(
        filter_csv_arrivals(arrivals), error_counts, "upload_id"
    )


def validate_headers(
    arrivals: DataFrame, lines: DataFrame, feed: Feed = ORDERS
) -> DataFrame:
    """Compare each CSV upload's first line, which the loader skips, with the expected header."""
    header = col("header")
    expected = ",".join(feed.columns)
    normalized = ascii_lower(translate(header, HEADER_TRIM_CHARS, ""))
    header_status = (
        when(header == expected, "exact")
        .when(normalized == expected, "cosmetic")
        .when(
            sort_array(split(normalized, ",")) == lit(sorted(feed.columns)), "reordered"
        )
        .when(is_valid(), "data")
        .otherwise("other")
    )
    headers = (
        parse_lines(lines.filter(col("line_no") == 1), feed)
        .withColumn("header", line_content())
        .select("upload_id", "header", header_status.alias("verdict"))
    )
    uploads = filter_csv_arrivals(arrivals).select("upload_id").distinct()
    return uploads.join(headers, "upload_id", "left").fillna({"verdict": "absent"})
