"""Creation of empty tables from schema declarations.

A declaration consists of all rows that share a ``table_name``, with the columns ``field_no``,
``field_name``, ``field_type``, ``field_mode`` and ``field_comment``.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quayside.storage.catalog import PLAIN_NAME
from quayside.storage.dataset import Dataset
from quayside.storage.drafts import Transaction

log = logging.getLogger(__name__)

# Maps declared type names to Spark types.
FIELD_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}
FIELD_MODES = ["REQUIRED", "NULLABLE"]

COLUMN_LISTING = (
    "table_name string, column_no int, column_name string, data_type string, required boolean,"
    " column_comment string"
)


def read_field_list(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a declaration from a JSON array of ``name``, ``type``, ``mode`` and ``description``."""
    schema = (
        "array<struct<name: string, type: string, mode: string, description: string>>"
    )
    fields = from_json("value", schema, {"mode": "FAILFAST"})
    exploded_df = spark.read.text(path, wholetext=True).select(posexplode(fields))
    return exploded_df.select(lit(table), "pos", "col.*").toDF(
        "table_name",
        "field_no",
        "field_name",
        "field_type",
        "field_mode",
        "field_comment",
    )


def validate_declarations(fields_df: DataFrame) -> DataFrame:
    """Return one row per table, with ordered ``fields`` and validation errors in ``problems``."""
    name_pattern = rf"\A{PLAIN_NAME}\z"
    checks = {
        "bad table name": ~col("table_name").rlike(name_pattern),
        "bad field name": bool_or(~col("field_name").rlike(name_pattern)),
        "repeated field": count_distinct("field_name") < count("*"),
        "unknown type": bool_or(~col("field_type").isin(*FIELD_TYPES)),
        "unknown mode": bool_or(~col("field_mode").isin(FIELD_MODES)),
    }
    field_struct = struct(
        "field_no", "field_name", "field_type", "field_mode", "field_comment"
    )
    errors = array(*(when(failed, message) for message, failed in checks.items()))
    filled_df = fields_df.fillna("", ["field_name", "field_type"])
    return filled_df.groupBy("table_name").agg(
        sort_array(collect_list(field_struct)).alias("fields"),
        array_compact(errors).alias("problems"),
    )


def create_declared_tables(
    dataset: Dataset,
    fields_df: DataFrame,
    key: Sequence[str] = (),
    description: str | None = None,
) -> dict[str, list[str]]:
    """Create a table for each valid declaration, leaving existing tables unchanged.

    ``key`` and ``description`` are passed to ``Transaction.create`` for every table.
    Returns the validation errors of rejected declarations, keyed by table name.
    """
    declarations = validate_declarations(fields_df).collect()
    rejected = {
        row["table_name"]: row["problems"] for row in declarations if row["problems"]
    }
    for table, errors in sorted(rejected.items()):
        log.warning("refused the declaration of %r: %s", table, ", ".join(errors))

    def create_tables(txn: Transaction) -> None:
        for row in declarations:
            if not row["problems"]:
                schema = StructType([_to_struct_field(f) for f in row["fields"]])
                txn.create(row["table_name"], schema, key, description)

    dataset.update(create_tables)
    return rejected


def list_columns(dataset: Dataset, tables: Iterable[str]) -> DataFrame:
    """Return one row of catalog metadata per column of the given tables."""
    columns = [
        (
            table,
            n,
            f.name,
            f.dataType.simpleString(),
            not f.nullable,
            f.metadata.get("comment"),
        )
        for table in tables
        for n, f in enumerate(dataset.entry(table).schema(), start=1)
    ]
    return dataset.spark.createDataFrame(columns, COLUMN_LISTING)


def _to_struct_field(field_row: Row) -> StructField:
    comment = field_row["field_comment"]
    return StructField(
        field_row["field_name"],
        FIELD_TYPES[field_row["field_type"]],
        nullable=field_row["field_mode"] != "REQUIRED",
        metadata={} if comment is None else {"comment": comment},
    )
