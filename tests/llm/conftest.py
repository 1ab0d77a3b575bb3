"""Input data fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import write_tables


@pytest.fixture(scope="session")
def folder_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes tables, with conflicting columns added, to a new directory."""

    def write_inputs(**tables: pa.Table) -> str:
        extended_tables = {
            name: with_conflicting_columns(table) for name, table in tables.items()
        }
        return write_tables(tmp_path_factory.mktemp("corpus"), extended_tables)

    return write_inputs


@pytest.fixture(scope="session")
def frame_of(
    spark: SparkSession, folder_with: Callable[..., str]
) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that adds conflicting columns to a table or ``make_documents`` rows."""

    def make_df(rows: pa.Table | list[tuple]) -> DataFrame:
        table = rows if isinstance(rows, pa.Table) else make_documents(rows)
        return spark.read.parquet(f"{folder_with(rows=table)}/rows.parquet")

    return make_df


@pytest.fixture(params=["odd", "sample", "empty"])
def corpus(request: pytest.FixtureRequest, small_dir: str) -> pa.Table:
    """Run a test on the edge-case, sample and empty corpora."""
    if request.param == "sample":
        return pq.read_table(f"{small_dir}/documents.parquet")
    return make_edge_case_documents() if request.param == "odd" else make_documents([])
