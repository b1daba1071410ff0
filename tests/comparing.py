"""Helpers for comparing Spark and DuckDB results by column name, type and value."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import SCHEMAS


def run_sql(data_dir: Path, sql: str, *extra_tables: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in (*SCHEMAS, *extra_tables):
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _values_match(value, wanted) -> bool:
    """Compare values, tolerating rounding error in ratios and means but not in epoch seconds."""
    if isinstance(value, float) and isinstance(wanted, float):
        return isclose(value, wanted, rel_tol=2e-16, abs_tol=1e-10)
    return value == wanted


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))
