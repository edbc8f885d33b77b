"""Helpers for comparing query results, ignoring row order."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error rarely affects the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [round(value, 6) if isinstance(value, float) else 0 for value in row],
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}: {left[:5]} / {right[:5]}"
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_is_close, left_row, right_row)
        ), f"{left_row} instead of {right_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame has the same columns and rows as the reference SQL query."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, collect_rows(expected))
