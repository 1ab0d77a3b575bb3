"""Persistence for models and the hyperparameter file."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from reelrank.model import FactorModel, ModelParams
from reelrank.sources.filesystem import exists, write_text
from reelrank.sources.schemas import ESTIMATED_VECTORS
from reelrank.sources.table import Table
from reelrank.sources.versions import (
    FULL,
    list_committed_versions,
    get_latest_version_number,
    new_version_path,
)

# The columns of the parameter file.
PARAMS_HEADER = "Rank,MaxIter,RegParam"
_PARAMS_SCHEMA = "Rank int, MaxIter int, RegParam double"


def parse_params(params_df: DataFrame) -> ModelParams:
    """Parse the rank, max iterations and regularization parameter from a single-row DataFrame.

    Raises:
        ValueError: If there is not exactly one row, or a value is missing or not positive.
    """
    rows = params_df.take(2)
    if len(rows) != 1:
        raise ValueError("The model parameters must be exactly one row")
    return ModelParams(*rows[0])


def read_params_file(spark: SparkSession, path: str) -> ModelParams:
    """Read the parameters from a CSV file or a folder of CSV part files."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no parameter file at {path}")
    return parse_params(spark.read.csv(path, _PARAMS_SCHEMA, header=True))


def write_params_file(spark: SparkSession, path: str, params: ModelParams) -> None:
    """Write the parameters as a single CSV row with a header."""
    write_text(spark, path, f"{PARAMS_HEADER}\n{','.join(map(str, astuple(params)))}\n")


def save_model(
    model: FactorModel, params: ModelParams, folder: str, tag: str = ""
) -> None:
    """Atomically save the user factors, movie factors and parameters as a new model version.

    Earlier versions are retained. A save with a ``tag`` is idempotent.
    """
    spark = model.users.sparkSession
    if tag and list_model_paths(spark, folder, tag):
        return
    path = new_version_path(
        folder,
        get_latest_version_number(list_committed_versions(spark, folder)) + 1,
        FULL,
        tag,
    )
    model.users.write.parquet(f"{path}/users")
    model.movies.write.parquet(f"{path}/movies")
    write_params_file(spark, f"{path}/params.csv", params)
    write_text(spark, f"{path}/_SUCCESS", "")


def list_model_paths(spark: SparkSession, folder: str, tag: str = "") -> list[str]:
    """Return the paths of the committed models, oldest first, optionally filtered by ``tag``."""
    return [
        version.path
        for version in list_committed_versions(spark, folder)
        if tag in ("", version.tag)
    ]


def load_model(spark: SparkSession, folder: str, tag: str = "") -> FactorModel:
    """Load the latest model in a folder, or the one saved with ``tag``."""
    return _read_model(spark, _get_latest_model_path(spark, folder, tag))


def load_model_params(spark: SparkSession, folder: str, tag: str = "") -> ModelParams:
    """Load the parameters of the latest model in a folder, or of the one saved with ``tag``."""
    return _read_model_params(spark, _get_latest_model_path(spark, folder, tag))


def restore_previous_model(spark: SparkSession, folder: str) -> None:
    """Roll back to the previous model by saving it again as a new version."""
    paths = list_model_paths(spark, folder)
    if len(paths) < 2:
        raise FileNotFoundError(f"{folder} holds no earlier model")
    save_model(
        _read_model(spark, paths[-2]), _read_model_params(spark, paths[-2]), folder
    )


def get_estimated_vectors_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of estimated vectors for movies missing from the latest model.

    The vectors are valid only for that model, so they are stored in its version folder.
    """
    return Table(
        spark, f"{_get_latest_model_path(spark, folder)}/estimates", ESTIMATED_VECTORS
    )


def load_extended_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the latest model in a folder and add its estimated vectors to the movie factors."""
    model = load_model(spark, folder)
    estimates_df = get_estimated_vectors_table(spark, folder).read()
    trained_factors_df, estimated_factors_df = (
        df.select("movie_id", "features") for df in (model.movies, estimates_df)
    )
    return FactorModel(model.users, trained_factors_df.union(estimated_factors_df))


def _get_latest_model_path(spark: SparkSession, folder: str, tag: str = "") -> str:
    paths = list_model_paths(spark, folder, tag)
    if not paths:
        raise FileNotFoundError(f"{folder} holds no saved model")
    return paths[-1]


def _read_model(spark: SparkSession, path: str) -> FactorModel:
    return FactorModel(
        spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies")
    )


def _read_model_params(spark: SparkSession, path: str) -> ModelParams:
    return read_params_file(spark, f"{path}/params.csv")
