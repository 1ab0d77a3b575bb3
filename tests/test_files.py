"""Tests for CSV inputs, upload folders, snapshots, the parameter file and saved models."""

import pytest

from reelrank.model import ModelParams
from reelrank.plans import catalogue, ratings
from reelrank.plans.inputs import saved_model
from reelrank.session import overridden
from reelrank.sources import models
from reelrank.sources.csv_files import (
    CsvSnapshot,
    read_csv_snapshot,
    read_upload_folder,
)
from reelrank.sources.inputs import read_csv_or_parquet
from tests.support import assert_same_rows, collect_sorted_rows, stopped_after


def write_files(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(folder)


def test_csv_columns_are_read_by_position_as_strings(spark, tmp_path):
    files = {
        "links.csv": "x,y,z\n1,0012,\n",
        "movies.csv": 'a,b,c\n1,"One, ""Two""",Drama\n',
    }
    folder = write_files(tmp_path, files)
    assert collect_sorted_rows(read_csv_or_parquet(spark, folder, "links")) == [
        ("1", "0012", None)
    ]
    assert collect_sorted_rows(read_csv_or_parquet(spark, folder, "movies")) == [
        ("1", 'One, "Two"', "Drama")
    ]


def test_load_ratings_drops_malformed_csv_rows(spark, tmp_path):
    csv_text = "u,m,r,t\n5000000000,2,3.5,10\n5000000000,2,1.0,20\n1,,3.0,1\n1,x,3.0,1\n1,3,9,1\n"
    ratings_df = ratings.load_ratings(
        spark, write_files(tmp_path, {"ratings.csv": csv_text})
    )
    assert collect_sorted_rows(ratings_df) == [("5000000000-2", 5_000_000_000, 2, 1.0)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 400)]
    folder = write_files(
        tmp_path, {"a/ratings.csv": "\n".join(lines) + "\n", "a/notes.txt": "x"}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_upload_folder(spark, folder)
    assert collect_sorted_rows(lines_df.select("line_no", "raw_line")) == list(
        enumerate(lines, 1)
    )


def test_upload_plans_accept_a_folder_of_files(spark, tmp_path):
    files = {
        "uploads/1/ratings.csv": 'header\n1,2,3.5,4\n1,"2,3,4\n',
        "uploads/1/movies.csv": "header\n7,Seven,Drama\n",
        "uploads/2/links.csv": "header\r\n7,007,\r\n",
    }
    folder = write_files(tmp_path, files)
    assert collect_sorted_rows(
        ratings.read_rating_files(spark, folder).drop("file_name")
    ) == [(2, 1, 2, 3.5, 4)]
    catalogue_df = catalogue.read_catalogue_files(spark, folder)
    assert collect_sorted_rows(catalogue_df) == [("7", "Seven", "Drama", "007", None)]


def test_csv_snapshot_write_replaces_previous_snapshot(spark, tmp_path):
    schema = "id string, title string"
    snapshot = CsvSnapshot(spark, str(tmp_path))
    write_files(tmp_path, {"neighbour.csv": "id\n7"})
    with pytest.raises(FileNotFoundError):
        read_csv_snapshot(spark, snapshot.folder, schema)
    for rows in ([("1", "old"), ("2", "old")], [("1", ""), ("3", None)]):
        snapshot.write(spark.createDataFrame(rows, schema).coalesce(1))
    assert collect_sorted_rows(read_csv_snapshot(spark, snapshot.folder, schema)) == [
        ("1", ""),
        ("3", None),
    ]
    raw_df = spark.read.csv(snapshot.folder, header=True, recursiveFileLookup=True)
    assert collect_sorted_rows(raw_df.select("id")) == [("1",), ("3",)]
    assert (tmp_path / "neighbour.csv").exists()


def test_params_file_has_header_and_single_row(spark, tmp_path):
    path = tmp_path / "params.csv"
    for params in (ModelParams(10, 5, 1.0), ModelParams(20, 15, 0.25)):
        models.write_params_file(spark, str(path), params)
    assert path.read_text() == "Rank,MaxIter,RegParam\n20,15,0.25\n"
    assert models.read_params_file(spark, str(path)) == ModelParams(20, 15, 0.25)


@pytest.mark.parametrize(
    "body", ["", "10,5,0.1\n10,5,0.2", "ten,5,0.1", "10,0,0.1", "10,5,NaN"]
)
def test_invalid_params_file_is_rejected(spark, tmp_path, body):
    write_files(tmp_path, {"params.csv": f"Rank,MaxIter,RegParam\n{body}"})
    with pytest.raises(ValueError, match="parameters"):
        models.read_params_file(spark, str(tmp_path / "params.csv"))


def test_partially_saved_model_is_not_loaded(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "model")
    model = saved_model(spark, odd_dir)
    params = (3, 2, 0.5)
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, folder)
    models.save_model(model, ModelParams(*params), folder)
    with stopped_after("model"):
        models.save_model(model, ModelParams(9, 9, 9.0), folder)
    assert models.load_model_params(spark, folder) == ModelParams(*params)
    assert_same_rows(models.load_model(spark, folder).sides(), model.sides())
