"""Test helpers for reading and comparing rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_rows(data_dir, table):
    """Read an input Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_dicts(df):
    """Collect the rows of ``df`` as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect the rows of ``df`` as tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(df, expected_rows):
    """Assert that ``df`` contains exactly the expected tuples, including duplicates, in any order."""
    actual, expected = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_tuples(df), expected_rows)
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows(df, [tuple(row.values()) for row in expected.to_pylist()])


def get_executed_plan(df):
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
