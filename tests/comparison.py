"""Helpers for comparing a DataFrame with a DuckDB query over the same tables."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.sources.datasets import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(column.name, _type_name(column.type)) for column in table.schema]


def _type_name(data_type: pa.DataType):
    if pa.types.is_timestamp(data_type):
        return "timestamp" if data_type.tz else "timestamp_ntz"
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _type_name(field.type)) for field in data_type]
    return str(data_type)


def _rows(table: pa.Table) -> Counter:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return Counter(
        zip(*[map(_normalize_value, column.to_pylist()) for column in columns])
    )


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
