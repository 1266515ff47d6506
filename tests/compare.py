"""Compare Spark results with expected rows, or with the result of an equivalent DuckDB query."""

import math
from collections.abc import Iterable

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from stillshelf.sources.schemas import INPUT_TABLES


def collect_rows(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in table.toArrow().columns)))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error rarely affects the order."""
    exact_values = tuple(
        repr(None) if isinstance(v, float | list) else str(v) for v in row
    )
    return exact_values, tuple(v if isinstance(v, float) else -math.inf for v in row)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    table: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, with doubles within a relative ``tolerance``."""
    actual = sorted(collect_rows(table), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(table: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(sql, data_dir)
    assert table.columns == columns, f"got {table.columns}, expected {columns}"
    assert_rows_equal(table, expected)


def pairwise_auc(scores: Iterable[float], labels: Iterable[bool]) -> float | None:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    scores = np.array(list(scores), float)
    labels = np.array(list(labels), bool)
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    if not positives.size or not negatives.size:
        return None
    return float(((positives > negatives) + (positives == negatives) / 2).mean())
