"""Helpers for building small tables and comparing results with DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymark import model
from tallymark.jobs import load_sql

TABLES = {table.name: table for table in (*model.STRICT.tables, *model.STAGING_TABLES)}


def sample_dir(scale: str) -> str:
    """A folder of sample tables. The calling test is skipped if there are none."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, using the named table's schema.

    Tuples may omit trailing columns. Decimal columns accept plain numbers.
    """
    schema = to_arrow_schema(TABLES[name].schema)
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for record in records:
        for column, value in record.items():
            if value is not None and pa.types.is_decimal(schema.field(column).type):
                record[column] = Decimal(str(value))
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **table_rows: Iterable[Sequence | dict]) -> str:
    """Write all twelve tables as Parquet and return the directory. Omitted tables are empty."""
    assert table_rows.keys() <= TABLES.keys()
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, table_rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples in result order, converting decimals to floats.

    Return scalars instead of tuples if exactly one column is requested.
    """
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns or df.columns).collect()
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map ``key``, which must be unique, to one column's value or a tuple of several."""
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name not in exact_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def assert_matches_sql(result: DataFrame | pa.Table, job: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(result, connection.sql(load_sql(job)).to_arrow_table())


@contextmanager
def configured(spark: SparkSession, options: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
