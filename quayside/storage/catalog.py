"""Spark catalog registration for a dataset and its tables.

``<dataset>__files.name`` is a regular partitioned Parquet table whose partitions are append-only.
``<dataset>.name`` is a view over the current partitions. Replacing the view is a single catalog
operation, so changes are atomic for readers, and partition pruning skips all other partitions.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quayside.storage.folders import Folder, OwnedFolder, unique_name

PLAIN_NAME = "[a-z0-9_]+"
FILES_SUFFIX = "__files"
# Deliberately does not match PLAIN_NAME, so it cannot collide with a declared column.
FOLDER_COLUMN = "stored-in"
REQUIRED_PROPERTY = "required_columns"


def validate_name(name: str) -> str:
    """Validate that a dataset or table name is safe in both SQL and paths, and return it."""
    if not re.fullmatch(PLAIN_NAME, name):
        raise ValueError(
            f"{name!r} must consist of lower-case letters, digits and underscores"
        )
    return name


def register_dataset(
    spark: SparkSession, name: str, dataset_folder: Folder, description: str | None
) -> None:
    """Create the dataset's databases if they do not exist.

    Spark deletes a database's location on drop, so both point to a folder that holds no data.
    """
    location = dataset_folder / "catalog"
    for database in _database_names(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT :text LOCATION :path",
            {"path": location.path, "text": description or ""},
        )
        registered = Folder(spark, spark.catalog.getDatabase(database).locationUri)
        if registered.path != location.path:
            raise ValueError(
                f"the catalog already has a dataset {name} at {registered.path}"
            )


def unregister_dataset(spark: SparkSession, name: str, dataset_folder: Folder) -> None:
    """Drop the dataset's databases, if they exist, without letting Spark delete any files."""
    for database in filter(spark.catalog.databaseExists, _database_names(name)):
        dummy_location_args = {"path": OwnedFolder(dataset_folder, "dropped").path}
        spark.sql(f"ALTER DATABASE {database} SET LOCATION :path", dummy_location_args)
        spark.sql(f"DROP DATABASE {database} CASCADE")


class CatalogEntry:
    """The view and the underlying Parquet table of one stored table."""

    def __init__(self, spark: SparkSession, dataset: str, table: str, path: str):
        self._spark = spark
        self._dataset = dataset
        self._path = path
        self._view, self._files = (
            f"{database}.`{table}`" for database in _database_names(dataset)
        )

    def check(self, schema: StructType) -> None:
        """Fail fast if the catalog rejects the schema, by creating and dropping a scratch table."""
        scratch_entry = CatalogEntry(
            self._spark, self._dataset, unique_name("trial"), self._path
        )
        scratch_entry.create(schema)
        self._spark.sql(f"DROP TABLE {scratch_entry._files}")

    def create(self, schema: StructType) -> None:
        """Create the Parquet table if missing, recording column comments and required columns."""
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()} {_comment_clause(f.metadata.get('comment'))}"
            for f in schema
        )
        required = ",".join(field.name for field in schema if not field.nullable)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files} ({columns_ddl}, `{FOLDER_COLUMN}` string)"
            f" USING parquet PARTITIONED BY (`{FOLDER_COLUMN}`) LOCATION {_sql_literal(self._path)}"
            f" TBLPROPERTIES ('{REQUIRED_PROPERTY}' = {_sql_literal(required)})"
        )

    def add_folders(self, folders: Sequence[str]) -> None:
        """Register written folders as partitions. They are not yet visible through the view."""
        if folders:
            partitions = " ".join(
                f"PARTITION (`{FOLDER_COLUMN}` = {_sql_literal(folder)})"
                f" LOCATION {_sql_literal(f'{self._path}/{folder}')}"
                for folder in folders
            )
            self._spark.sql(f"ALTER TABLE {self._files} ADD IF NOT EXISTS {partitions}")

    def show(self, folders: Iterable[str], description: str | None) -> None:
        """Create or alter the view to select exactly these folders."""
        ddl_prefix = f"CREATE VIEW {self._view} {_comment_clause(description)}"
        if self._spark.catalog.tableExists(self._view):
            ddl_prefix = f"ALTER VIEW {self._view}"
        self._spark.sql(
            f"{ddl_prefix} AS SELECT * EXCEPT (`{FOLDER_COLUMN}`)"
            f" FROM {self._files} WHERE {_folder_filter_sql(folders)}"
        )

    def read(self) -> DataFrame:
        """Read the current contents of the view."""
        return self._spark.table(self._view)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, with each row's folder in ``FOLDER_COLUMN``."""
        return self._spark.table(self._files).filter(_folder_filter_sql(folders))

    def description(self) -> str | None:
        """Return the table's description from the catalog."""
        return self._spark.catalog.getTable(self._view).description

    def schema(self) -> StructType:
        """Return the schema from the catalog, with required columns marked non-nullable."""
        property_df = self._spark.sql(
            f"SHOW TBLPROPERTIES {self._files} ('{REQUIRED_PROPERTY}')"
        )
        required = property_df.first()["value"].split(",")
        return StructType(
            [
                StructField(
                    field.name,
                    field.dataType,
                    field.name not in required,
                    field.metadata,
                )
                for field in self.read().schema
            ]
        )


def _database_names(dataset: str) -> tuple[str, str]:
    if validate_name(dataset).endswith(FILES_SUFFIX):
        raise ValueError(f"the name of a dataset must not end in {FILES_SUFFIX}")
    return f"`{dataset}`", f"`{dataset}{FILES_SUFFIX}`"


def _folder_filter_sql(folders: Iterable[str]) -> str:
    in_list = ", ".join(map(_sql_literal, folders))
    return f"`{FOLDER_COLUMN}` IN ({in_list})" if in_list else "false"


def _comment_clause(text: str | None) -> str:
    return "" if text is None else f"COMMENT {_sql_literal(text)}"


def _sql_literal(text: str) -> str:
    """Escape a SQL string. View DDL takes no parameters, and Spark would expand ``${...}``."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
