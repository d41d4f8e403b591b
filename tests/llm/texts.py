"""Test helpers for generating synthetic text and reading the sample documents."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key _key _facts _record start count part node _spans label home".split()
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuéñß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns named after the internal columns and ``extra_names`` to test name collisions."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *extra_names], lit("extra"))
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_names: str
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with extra conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3), *extra_names
    )


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_reachable_nodes(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the ``num_nodes`` nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components
