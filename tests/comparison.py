"""Helpers for comparing actual and expected query results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.datasets import DATASETS
from wardlens.queries import statements

RowsLike = DataFrame | pa.Table | Iterable[Sequence]

TABLES = ["raw_files", *(dataset.extract_name for dataset in DATASETS)]
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on the tables in `data_dir`; return the schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statements.expand_sql(sql))
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the schema and rows match the reference SQL, including row order for reports."""
    result = _as_arrow(result)
    columns, expected = run_sql(data_dir, f"SELECT * FROM {name}")
    fields = from_arrow_schema(result.schema)
    assert [(field.name, field.dataType.simpleString()) for field in fields] == columns
    assert_same_rows(result, expected, ordered=name.startswith("report_"))


def assert_same_rows(
    actual: RowsLike, expected: RowsLike, ordered: bool = False
) -> None:
    """Assert that the rows match, with a float tolerance of 1e-9. Order is ignored by default."""
    actual = _as_tuples(actual)
    expected = _as_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_values_match, row, expected_row))
        )
        assert (
            matches
        ), f"got {row}, expected {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _as_tuples(rows: RowsLike) -> list[tuple]:
    return (
        rows_of(rows)
        if isinstance(rows, DataFrame | pa.Table)
        else list(map(tuple, rows))
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [float if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]
