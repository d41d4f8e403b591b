"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.session import ARROW_BATCH_SETTING, apply_default_setting
from quayside.storage.checkpoints import write_inside
from quayside.storage.folders import OwnedFolder, get_shared_folder
from quayside.workers import distribute_package

# Maximum number of rows converted from Arrow to Python objects at a time.
SLICE_ROWS = 256


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null, sortable document key that tolerates null and duplicate ids.

    Keys sort by id with nulls last, then by text hash. Rows with the same id and text are treated
    as the same document.
    """
    doc_id = col(id_column).cast("long")
    return struct(
        doc_id.isNull().alias("anonymous"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def id_from_key(key: Column) -> Column:
    """Extract the document id from a ``document_key``."""
    return when(~key["anonymous"], key["id"])


def utf8(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_column), lit("")).cast("binary")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    temp_column = unique_column_name(rows, "_record")
    struct_df = rows.withColumn(temp_column, struct_expr)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_annotations(
    rows: DataFrame, join_key: Column, annotations_df: DataFrame
) -> DataFrame:
    """Left join the columns of ``annotations_df``, which must have at most one row per ``key``."""
    key_column = unique_column_name(rows, "_key")
    struct_column = unique_column_name(rows, "_facts")
    value_columns = [name for name in annotations_df.columns if name != "key"]
    lookup_df = annotations_df.select(
        col("key").alias(key_column), struct(*value_columns).alias(struct_column)
    )
    joined_df = rows.join(lookup_df, join_key.eqNullSafe(col(key_column)), "left")
    return joined_df.withColumns(
        {name: col(struct_column)[name] for name in value_columns}
    ).drop(key_column, struct_column)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame to the shared folder in a compressed columnar format."""
    return write_inside(
        OwnedFolder(get_shared_folder(rows.sparkSession), "corpus"), rows
    )


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to Python workers and default the Arrow batch size to a few MB."""
    distribute_package(spark)
    apply_default_setting(spark, ARROW_BATCH_SETTING)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns)
            )


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), SLICE_ROWS):
            values = (column.slice(start, SLICE_ROWS).to_pylist() for column in columns)
            chunks.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, result_type)
