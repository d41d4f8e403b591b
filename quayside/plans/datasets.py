"""Jobs that create, populate and read stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quayside.operators.previews import deduplicate_loads
from quayside.plans.common import ORDER_TABLE, create_orders_dataset
from quayside.plans.merging import FOLDED_CTES, STAGED_CTES
from quayside.sources.inputs import read_input
from quayside.storage.checkpoints import checkpoint
from quayside.storage.dataset import Dataset
from quayside.storage.declarations import create_declared_tables, list_columns
from quayside.storage.staging import StagingTable


def create_table_from_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a dataset with an empty table per valid schema definition and list their columns."""
    dataset = Dataset.new(spark, "declared")
    create_declared_tables(dataset, read_input(spark, sf_dir, "schema_fields"))
    return list_columns(dataset, dataset.tables())


CREATE_TABLE_FROM_SCHEMA_SQL = """
WITH typed AS (
    SELECT *, MAP {'STRING': 'string', 'INTEGER': 'bigint', 'FLOAT': 'double', 'DATE': 'date',
                   'TIMESTAMP': 'timestamp'}[field_type] AS data_type,
           coalesce(field_mode, 'NULLABLE') AS mode
    FROM schema_fields),
sound AS (
    SELECT table_name FROM typed GROUP BY table_name
    HAVING count(DISTINCT field_name) = count(*) AND bool_and(
        data_type IS NOT NULL AND mode IN ('REQUIRED', 'NULLABLE')
        AND regexp_full_match(field_name, '[a-z0-9_]+')
        AND regexp_full_match(table_name, '[a-z0-9_]+')))
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY field_no)::INT AS column_no,
       field_name AS column_name, data_type, mode = 'REQUIRED' AS required,
       field_comment AS column_comment
FROM typed JOIN sound USING (table_name)"""


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the orders table and read it back by its catalog name, as a SQL user would."""
    return spark.table(
        f"{create_orders_dataset(spark, sf_dir, 'scan').name}.{ORDER_TABLE}"
    )


TABLE_SCAN_SQL = "SELECT * FROM target_orders"


def stage_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all loads, then overwrite the staging table with the latest row per order."""
    with StagingTable(Dataset.new(spark, "staging")) as staging:
        staged = staging.write(read_input(spark, sf_dir, "staged_orders"))
        return checkpoint(staging.write(checkpoint(deduplicate_loads(staged))))


STAGE_OVERWRITE_SQL = f"WITH {STAGED_CTES}, {FOLDED_CTES} SELECT * FROM folded"


def stage_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all loads, drop the table, and report rows per load and whether it still exists."""
    with StagingTable(Dataset.new(spark, "staging")) as staging:
        staged = staging.write(read_input(spark, sf_dir, "staged_orders"))
        counts = checkpoint(
            staged.groupBy("load_seq").agg(count("*").alias("rows_staged"))
        )
    return counts.withColumn("still_staged", lit(staging.exists()))


STAGE_DROP_SQL = """
SELECT load_seq, count(*) AS rows_staged, false AS still_staged FROM staged_orders GROUP BY ALL"""
