"""Tests for document database sync, using a fake connector that stores one JSON file per id."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from reelrank.jobs import predictions
from reelrank.jobs.load import load_ratings
from reelrank.jobs.sync import pull_ratings, push_run, push_table
from reelrank.plans.inputs import exported_ratings, saved_params
from reelrank.sources.documents import CONTAINERS, DocumentDatabase, DocumentFolder
from reelrank.sources.inputs import read_table
from reelrank.sources.schemas import PREDICTIONS, RATINGS
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def connector(spark):
    class JsonReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.folder = Path(options["root"], options["collection"])
            self.fields = schema.names

        def read(self, partition):
            for file in self.folder.glob("*.json"):
                yield tuple(map(json.loads(file.read_text()).get, self.fields))

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            for row in iterator:
                (self.folder / f"{row.id}.json").write_text(json.dumps(row.asDict()))
            return WriterCommitMessage()

    class FilePerDocument(DataSource):
        def reader(self, schema):
            return JsonReaderWriter(self.options, schema)

        def writer(self, schema, overwrite):
            return JsonReaderWriter(self.options, schema)

    spark.dataSource.register(FilePerDocument)
    return FilePerDocument.name()


@pytest.fixture
def database(connector, tmp_path):
    return DocumentDatabase(connector, options={"root": str(tmp_path)})


def test_push_table_writes_only_changed_documents(spark, store, database, tmp_path):
    initial_rows = [("1", [7, 8], [4.5, 2.0], "a"), ("2", [8, 7], [3.0, 1.0], "a")]
    store.predictions.replace(
        spark.createDataFrame(initial_rows, PREDICTIONS).coalesce(1)
    )
    assert push_table(store, database, "predictions") == 2
    updated_rows = [("1", [7, 8], [4.5, 2.0], "b"), ("2", [7], [5.0], "b")]
    store.predictions.upsert(
        spark.createDataFrame(updated_rows, PREDICTIONS).coalesce(1)
    )
    assert push_table(store, database, "predictions") == 1
    document = json.loads((tmp_path / "predicted-ratings" / "2.json").read_text())
    assert document == {"id": "2", "movieIds": [7], "predictedRatings": [5.0]}


def test_push_run_writes_only_its_predictions_without_reading_database(
    spark, odd_dir, store, database, monkeypatch
):
    monkeypatch.delattr(DocumentDatabase, "read")
    predictions.import_predictions(
        store, read_table(spark, odd_dir, "stored_predictions")
    )
    ratings_df = exported_ratings(spark, odd_dir)
    params = saved_params(spark, odd_dir)
    predictions.update_all_predictions(store, ratings_df, params, run_id="all")
    assert (
        push_run(store, database, "all")
        == ratings_df.select("user_id").distinct().count()
    )
    requests_df = predictions.build_user_requests(spark, ["2"])
    predictions.update_user_predictions(
        store, ratings_df, params, requests_df, run_id="one"
    )
    assert push_run(store, database, "one") == 1


def test_replaying_old_run_does_not_overwrite_newer_data(spark, store, tmp_path):
    sink = DocumentFolder(str(tmp_path / "documents"))
    rows_by_run = {"old": [(1, 1, 3.0, 5), (1, 2, 3.0, 5)], "new": [(1, 2, 4.0, 6)]}
    for run_id, rows in rows_by_run.items():
        load_ratings(
            store, spark.createDataFrame(rows, RATINGS).coalesce(1), run_id=run_id
        )
        assert push_run(store, sink, run_id) == len(rows)
    push_run(store, sink, "old")
    synced_df = sink.read(spark, CONTAINERS["ratings"]).select("id", "rating")
    assert collect_sorted_rows(synced_df) == [("1-1", 3.0), ("1-2", 4.0)]
    assert collect_sorted_rows(sink.read(spark, CONTAINERS["movies"])) == []


def test_pull_merges_ratings_with_and_without_timestamps(
    spark, store, database, tmp_path
):
    existing_rows = [(1, movie_id, 3.0, 50) for movie_id in (1, 2, 3)]
    load_ratings(store, spark.createDataFrame(existing_rows, RATINGS).coalesce(1))
    documents = [
        {"movieId": 1, "rating": 1.0, "ratedAt": 40},
        {"movieId": 2, "rating": 3.0},
        {"movieId": 3, "rating": 5.0},
        {"movieId": 4, "rating": 9.0, "ratedAt": 60},
    ]
    (tmp_path / "ratings").mkdir()
    for index, document in enumerate(documents):
        (tmp_path / "ratings" / f"{index}.json").write_text(
            json.dumps({"userId": 1, **document})
        )
    assert pull_ratings(store, database, now=99) == 1
    merged_df = store.ratings.read().select("id", "rating", "rated_at")
    assert collect_sorted_rows(merged_df) == [
        ("1-1", 3.0, 50),
        ("1-2", 3.0, 50),
        ("1-3", 5.0, 99),
    ]


def test_repr_omits_connection_options():
    # The key is a dummy value, not a real credential.
    assert "made-up" not in repr(DocumentDatabase("any", options={"key": "made-up"}))
