"""String helpers that do not depend on locale or Unicode case rules."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, startswith, substr, translate, when


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def after_prefix(text: Column | str, prefix: str) -> Column:
    """Return the text after ``prefix``, or null if the text does not start with it."""
    return when(startswith(text, lit(prefix)), substr(text, lit(len(prefix) + 1)))


def or_unknown(value: Column) -> Column:
    """Cast the value to a string, replacing null with ``unknown``."""
    return coalesce(value.cast("string"), lit("unknown"))
