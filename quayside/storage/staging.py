"""Uniquely named staging tables, each scoped to a single load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quayside.storage.dataset import Dataset
from quayside.storage.drafts import COMPRESSION
from quayside.storage.folders import OwnedFolder

log = logging.getLogger(__name__)

# The staging tables that this process has written and not yet dropped.
_active_staging_tables: set[StagingTable] = set()


class StagingTable:
    """A Parquet table in a dataset that is dropped when the ``with`` block exits, even on error.

    ``stream_name`` identifies the owning stream, which drops the table on restart if left behind.
    """

    def __init__(self, dataset: Dataset, stream_name: str | None = None):
        self._spark = dataset.spark
        self.owner = (dataset.folder.path, stream_name)
        self.folder = OwnedFolder(dataset.folder / "staging", "stage")
        self.name = f"`{dataset.name}`.{self.folder.name}"

    def __enter__(self) -> StagingTable:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.drop()

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads it through the catalog."""
        _active_staging_tables.add(self)
        writer = df.write.options(**COMPRESSION)
        writer.saveAsTable(self.name, "parquet", "overwrite", path=self.folder.path)
        return self._spark.table(self.name)

    def exists(self) -> bool:
        """Return whether the table or its data folder exists."""
        return self._spark.catalog.tableExists(self.name) or self.folder.exists()

    def drop(self) -> None:
        """Drop the table if it exists. Errors are only logged, to avoid masking the load result."""
        try:
            self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.folder.remove()
            _active_staging_tables.discard(self)
        except Exception:
            log.warning("could not drop %s", self.name, exc_info=True)


def drop_abandoned_staging(dataset: Dataset, stream_name: str) -> None:
    """Drop staging tables left behind when a stream in this process was stopped mid-batch."""
    for table in list(_active_staging_tables):
        if table.owner == (dataset.folder.path, stream_name):
            table.drop()


def list_staging_folders(dataset: Dataset) -> list[str]:
    """Return the paths of staging tables used by running loads or orphaned by killed processes."""
    staging_folder = dataset.folder / "staging"
    return [f"{staging_folder.path}/{name}" for name in staging_folder.subfolders()]
