"""Idempotent setup and teardown of a feed's dataset."""

from pyspark.sql import SparkSession

from quayside.feed import ORDERS, Feed
from quayside.storage.dataset import Dataset


def set_up(
    spark: SparkSession,
    name: str,
    path: str,
    table: str,
    feed: Feed = ORDERS,
    description: str | None = None,
    table_description: str | None = None,
) -> Dataset:
    """Create the dataset and an empty table for the feed if they do not already exist."""
    dataset = Dataset.open(spark, name, path, description)
    dataset.create_table(
        table, feed.table_schema, key=feed.key, description=table_description
    )
    return dataset


def tear_down(spark: SparkSession, name: str, path: str) -> str | None:
    """Drop the dataset and return the result of ``Dataset.drop``, or None if it does not exist."""
    dataset = Dataset.find(spark, name, path)
    return dataset.drop() if dataset else None
