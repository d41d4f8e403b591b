"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

SIGNIFICANT_DIGITS = 9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame, expected: Iterable[tuple], exact: bool = True
) -> None:
    """Assert that the rows match ``expected``, counting duplicates and ignoring order."""
    actual_counts = _to_multiset(collect_rows(actual), exact)
    expected_counts = _to_multiset(expected, exact)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, exact: bool = True
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result.

    If ``exact`` is false, doubles may differ in their last digits to allow for summation order.
    """
    expected = run_sql(data_dir, sql)
    expected_dtypes = [
        (f.name, f.dataType.simpleString())
        for f in from_arrow_schema(expected.schema, True)
    ]
    assert _strip_decimal_precision(actual.dtypes) == _strip_decimal_precision(
        expected_dtypes
    )
    assert_same_rows(actual, collect_rows(expected), exact)


def _strip_decimal_precision(dtypes: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Strip decimal precision: Spark and DuckDB widen it differently, but agree on scale."""
    return [
        (name, re.sub(r"decimal\(\d+", "decimal(", dtype)) for name, dtype in dtypes
    ]


def _to_multiset(rows: Iterable[tuple], exact: bool) -> Counter:
    return Counter(
        tuple(_normalize_value(value, exact) for value in row) for row in rows
    )


def _normalize_value(value: object, exact: bool) -> object:
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value if exact else float(f"{value:.{SIGNIFICANT_DIGITS}g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, list):
        return tuple(_normalize_value(item, exact) for item in value)
    return value
