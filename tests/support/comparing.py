"""Order-insensitive result comparisons with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from streetledger.specifications import load_specification

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Execute SQL in DuckDB over the tables in ``data_dir`` and return the connection for fetching results."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection.execute(statement)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, using Arrow to preserve timezone-naive timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().simpleString()


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def get_sort_key(row: Sequence) -> tuple[str, list[float]]:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(
        rows, key=lambda row: ([value is None for value in row], get_sort_key(row))
    )


def _values_match(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11) if both_floats else a == b


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(collect_tuples(actual))
    expected_rows = _sort_rows(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_specification(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a result matches the columns, types and rows of the named SQL specification."""
    expected = run_sql(data_dir, load_specification(name))
    expected_dtypes = [
        (column, _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for column, dtype, *_ in expected.description
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} is not {expected_dtypes}"
    assert_same_rows(actual, expected.fetchall())
