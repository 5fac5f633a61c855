"""Compare a Spark result with what DuckDB computes from the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    exact_indices = [
        i
        for i, field in enumerate(actual.schema)
        if not pa.types.is_floating(field.type)
    ]
    sort_indices = exact_indices + [
        i for i in range(actual.num_columns) if i not in exact_indices
    ]

    def sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
        )

    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, got, wanted)
        ), f"{actual.column_names}\n got {got}\n not {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return got == wanted
