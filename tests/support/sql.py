"""Helpers to run the reference SQL definitions on DuckDB and compare results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from loanbook.definitions import get_definition_sql
from tests.support.rows import FILE_SCHEMAS


def run_reference_query(input_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the delivery files in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in FILE_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(get_definition_sql(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _get_exact_values(table.drop_columns(float_columns))
        for table in (actual, expected)
    )
    missing = Counter(expected_rows) - Counter(actual_rows)
    extra = Counter(actual_rows) - Counter(expected_rows)
    assert (
        not missing and not extra
    ), f"missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    for name in float_columns:
        approx_values = (
            None if value is None else pytest.approx(value, rel=1e-9)
            for value in expected[name].to_pylist()
        )
        assert dict(zip(actual_rows, actual[name].to_pylist())) == dict(
            zip(expected_rows, approx_values)
        )


def _get_exact_values(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))
