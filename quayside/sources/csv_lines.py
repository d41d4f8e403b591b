"""Parse numbered CSV lines (``line_no``, ``line_text``) into typed rows.

Errors are recorded per line in the ``faults`` column, so one scan can read many files without an
invalid file failing the others. None of these functions trigger a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, get, lit, size, when
from pyspark.sql.types import StringType, StructField

from quayside.feed import ORDERS, Feed
from quayside.functions.csv import (
    unquote_field,
    split_fields,
    parse_value,
    strip_carriage_return,
)

MALFORMED_LINE_ERROR = "shape"
ENCODING_ERROR = "not UTF-8"
MISSING_FILE_ERROR = "no such file"


def line_content() -> Column:
    """Return the line text without its line ending."""
    return strip_carriage_return(col("line_text"))


def is_valid() -> Column:
    """Check whether a parsed line has no errors."""
    return size("faults") == 0


def list_error_names(feed: Feed) -> list[str]:
    """Return the sorted names of all possible line errors for the feed."""
    column_labels = (feed.label(field.name) for field in _get_fields_to_validate(feed))
    return sorted(
        {MALFORMED_LINE_ERROR, ENCODING_ERROR, MISSING_FILE_ERROR, *column_labels}
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and each file's first line, which is always treated as a header."""
    return lines.filter((col("line_no") > 1) & ~col("line_text").isin("", "\r"))


def parse_lines(lines: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Parse each line, adding the feed's typed columns and a ``faults`` array of errors.

    ``faults`` is ``["shape"]`` for malformed quoting or an incorrect field count. Otherwise it
    lists the columns that are required but empty, or that fail type conversion. A ``read_fault``,
    present only on lines read directly from files, takes precedence over these errors.
    """
    fields = col("_fields")
    raw_values = {
        _raw_column_name(field): unquote_field(get(fields, position), field.dataType)
        for position, field in enumerate(feed.schema)
    }
    typed_values = {
        f.name: parse_value(col(_raw_column_name(f)), f.dataType) for f in feed.schema
    }
    no_errors = array().cast("array<string>")
    column_errors = [
        when(_is_invalid_field(field), lit([feed.label(field.name)])).otherwise(
            no_errors
        )
        for field in _get_fields_to_validate(feed)
    ]
    errors = when(size(fields) == len(feed.schema), concat(*column_errors))
    errors = errors.otherwise(lit([MALFORMED_LINE_ERROR]))
    if "read_fault" in lines.columns:
        errors = when(col("read_fault").isNull(), errors).otherwise(array("read_fault"))
    return (
        lines.withColumn("_content", line_content())
        .withColumn("_fields", split_fields(col("_content")))
        .withColumns(raw_values)
        .withColumns(typed_values)
        # Exploding a single-element array blocks predicate pushdown on ``faults``. A pushed-down
        # filter would split the line again for every field reference.
        .withColumn("faults", explode(array(errors)))
        .select(*lines.columns, *feed.columns, "faults")
    )


def parse_data_lines(lines: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Parse the data lines, skipping headers and empty lines."""
    return parse_lines(filter_data_lines(lines), feed)


def _get_fields_to_validate(feed: Feed) -> list[StructField]:
    return [f for f in feed.schema if not f.nullable or f.dataType != StringType()]


def _raw_column_name(field: StructField) -> str:
    return f"_text_{field.name}"


def _is_invalid_field(field: StructField) -> Column:
    is_null = col(field.name).isNull()
    return (
        is_null & col(_raw_column_name(field)).isNotNull()
        if field.nullable
        else is_null
    )
