"""Column expressions for object storage names and URIs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    endswith,
    lit,
    regexp_extract,
    right,
    rlike,
    substring_index,
)

DEFAULT_SCHEME = "gs://"


def is_csv(name: Column | str) -> Column:
    """Check whether the name ends in ``.csv`` (case-insensitive), with no trailing characters."""
    return rlike(right(name, lit(4)), lit(r"(?i)\.csv"))


def is_folder_marker(name: Column | str) -> Column:
    """Check whether the object is a folder placeholder."""
    return endswith(name, lit("/"))


def object_uri(
    bucket: Column | str, name: Column | str, scheme: str = DEFAULT_SCHEME
) -> Column:
    """Build the object's URI without escaping or normalizing it."""
    return concat(lit(scheme), bucket, lit("/"), name)


def folder_prefix(name: Column | str, depth: int) -> Column:
    """Return the folder prefix up to ``depth`` levels, or an empty string for a root object."""
    return substring_index(regexp_extract(name, r"(?s)\A(.*)/", 1), "/", depth)
