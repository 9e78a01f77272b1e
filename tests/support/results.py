"""Helpers to collect Spark and DuckDB results as Python rows and compare them as multisets."""

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tiffin.queries.expected import build_standalone_sql


def normalize_timestamps(rows: list[dict]) -> list[dict]:
    """Return the rows with timezone-aware timestamps converted to naive UTC."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def collect_dicts(df: DataFrame) -> list[dict]:
    return normalize_timestamps(df.toArrow().to_pylist())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns))),
        key=nulls_first,
    )


def nulls_first(values) -> list[tuple]:
    """Return a nulls-first sort key for a sequence of values."""
    return [(value is not None, value) for value in values]


class Database:
    """An in-memory DuckDB database with a view for each Parquet table in a directory."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_glob}'"
            )

    def run(self, statement: str) -> list[dict]:
        cursor = self.connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return normalize_timestamps(
            [dict(zip(columns, row)) for row in cursor.fetchall()]
        )

    def query(self, sql: str) -> list[dict]:
        """Run SQL that may use the shared views and macros."""
        return self.run(build_standalone_sql(sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets on the columns of ``expected``, with a tolerance for floats."""
    columns = list((expected or actual or [{}])[0])
    float_cols = [
        name
        for name in columns
        if any(isinstance(row[name], float) for row in expected)
    ]
    exact_cols = [name for name in columns if name not in float_cols]

    actual_counts, expected_counts = (
        Counter(tuple(row[name] for name in exact_cols) for row in rows)
        for rows in (actual, expected)
    )
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    assert (len(missing), len(extra)) == (
        0,
        0,
    ), f"columns {exact_cols}\nmissing {missing[:3]}\nsurplus {extra[:3]}"

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: nulls_first(
                row[name] for name in [*exact_cols, *float_cols]
            ),
        )

    for name in float_cols:
        for left, right in zip(sort_rows(actual), sort_rows(expected)):
            assert left[name] == right[name] or math.isclose(
                left[name], right[name], rel_tol=1e-9
            ), (left, right)
