"""Helpers for order-insensitive comparison of result rows, with a floating-point tolerance."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from operator import itemgetter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from arborline.definitions import build_query

Rows = list[dict[str, Any]]


def rows_of(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query_name: str, **table_overrides: Rows) -> Rows:
    """Run one of the library's reference SQL queries in DuckDB, optionally overriding input tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in table_overrides:
                conn.register(
                    path.stem,
                    pa.Table.from_pylist(
                        table_overrides[path.stem], pq.read_schema(path)
                    ),
                )
            else:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(build_query(query_name)).to_arrow_table().to_pylist()


def without(rows: Iterable[dict], *columns: str) -> Rows:
    return [
        {column: value for column, value in row.items() if column not in columns}
        for row in rows
    ]


def only(rows: Iterable[dict], *columns: str) -> Rows:
    return [{column: row[column] for column in columns} for row in rows]


def group_rows_by(rows: Iterable[dict], *columns: str) -> dict[Any, Rows]:
    """Group rows by the given columns. The key is a scalar for one column and a tuple for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def _sort_key(value: Any) -> Any:
    """Build a key that sorts by exact values first, so floating-point noise cannot change which rows are paired."""
    exact_values, float_values = [], []

    def visit(node: Any) -> None:
        if isinstance(node, dict | list | tuple):
            for child in (
                [node[key] for key in sorted(node)] if isinstance(node, dict) else node
            ):
                visit(child)
        elif isinstance(node, float) and math.isfinite(node):
            float_values.append(node)
        else:
            exact_values.append(
                repr(node.timestamp() if isinstance(node, datetime) else node)
            )

    visit(value)
    return exact_values, float_values


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(
            _is_close(a[key], b[key], tolerance) for key in a
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(*pair, tolerance) for pair in zip(a, b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    tolerance: float = 1e-9,
) -> None:
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)
