"""Strict CSV field parsing.

Spark's CSV reader and casts are permissive: they accept an unclosed quote, ``1.5d`` as a number
and ``2020-01`` as a date. To reject such files, a loader must validate the text format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from quayside.functions.numbers import is_finite
from quayside.functions.times import parse_iso_timestamp

# A field is either quoted, with inner quotes doubled, or extends to the next comma. The quantifiers
# are possessive so that a very long field cannot overflow the regex engine's stack.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# Accepted formats for typed values.
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    is_well_formed = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, raw_fields)


def unquote_field(field: Column, data_type: DataType) -> Column:
    """Unquote and unescape a field. Empty fields become null unless quoted in a string column."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    null_values = [""] if data_type == StringType() else ["", '""']
    return (
        when(field.isin(null_values), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid."""
    match data_type:
        case StringType():
            return text
        case LongType():
            return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        case DoubleType():
            number = text.try_cast("double")
            return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)
        case DateType():
            return when(text.rlike(DATE_PATTERN), text.try_cast("date"))
        case TimestampType():
            return parse_iso_timestamp(text)
    raise ValueError(
        f"CSV columns of type {data_type.simpleString()} are not supported"
    )
