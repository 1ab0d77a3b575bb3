"""Shared test helpers for input data, DuckDB queries, failure injection and result comparison."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error

from reelrank.plans.sql import equivalent_queries, with_shared_subqueries
from reelrank.sources.schemas import INPUT_SCHEMAS

SQL = equivalent_queries()

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Append one Parquet file to each given table under `folder` and return the folder path."""
    for name, table in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid4().hex}.parquet")
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_reference_sql(plan_name: str, data_dir: str) -> pa.Table:
    """Run a plan's reference SQL in DuckDB to get its expected result."""
    return connect_duckdb(data_dir).sql(SQL[plan_name]).to_arrow_table()


def query_duckdb(data_dir: str, query: str, **extra_tables: pa.Table) -> list[tuple]:
    """Run a DuckDB query over the input tables, the shared subqueries and `extra_tables`."""
    connection = connect_duckdb(data_dir)
    for name, table in extra_tables.items():
        connection.register(name, table)
    return connection.sql(with_shared_subqueries(query)).fetchall()


@contextmanager
def stopped_after(table: str, writes: int = 1) -> Iterator[None]:
    """Inject a failure after the given number of writes to `table` and assert the block raises."""
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if f"/{table}/" in path:
            written_paths.append(path)
            if len(written_paths) == writes:
                raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            yield


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(raise_error(concat(lit("unreadable "), F.hash("*"))).isNull())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (_to_sorted_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null() == expected.is_null(), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual) == pc.list_value_length(expected), name
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()) == expected.cast(pa.int64()), f"{name} differs"
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, f"type of {name} differs"
        values = (array.fill_null(0).to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual == expected, f"{name} differs: {actual.diff(expected)[:500]}"
