"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    column_order = sorted(
        range(len(columns)), key=lambda i: table.schema[i].type == pa.float64()
    )

    def sort_key(row: tuple) -> list[str]:
        cells = (row[i] for i in column_order)
        return [
            f"{cell + 0.0:.6e}" if isinstance(cell, float) else repr(cell)
            for cell in cells
        ]

    return sorted(zip(*columns), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_timestamps_to_utc(table: pa.Table) -> pa.Table:
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                i, field.name, table[i].cast(pa.timestamp("us", "UTC"))
            )
    return table


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    tables = [
        _normalize_timestamps_to_utc(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    ]
    actual_fields, expected_fields = (
        [(field.name, field.type.id) for field in table.schema] for table in tables
    )
    assert (
        actual_fields == expected_fields
    ), f"columns differ:\n{tables[0].schema}\n\n{tables[1].schema}"
    actual_rows, expected_rows = map(_sorted_rows, tables)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, frame.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
