"""Helpers for comparing Spark results with DuckDB query results on the same dataset."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pennant.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the dataset's tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two row lists are equal as multisets, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), (got, wanted)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_order
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error cannot misalign rows."""
    exact_values = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
