"""Input loaders and store setup shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.predictions import import_predictions
from reelrank.model import FactorModel, ModelParams
from reelrank.operators.ratings import get_latest_ratings, build_keyed_ratings
from reelrank.sources.inputs import read_csv_or_parquet, read_table, read_tables
from reelrank.sources.models import parse_params, save_model
from reelrank.sources.scratch import materialize, create_scratch_folder
from reelrank.store import Store


def exported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie from the export."""
    return get_latest_ratings(read_table(spark, data_dir, "ratings"))


def written_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest exported ratings, without timestamps, for plans that reuse them."""
    return materialize(exported_ratings(spark, data_dir).drop("rated_at"), "ratings")


def saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the model from ``user_factors`` and ``movie_factors``."""
    return FactorModel(*read_tables(spark, data_dir, "user_factors", "movie_factors"))


def saved_params(spark: SparkSession, data_dir: str) -> ModelParams:
    """Load hyperparameters from ``model_params``, which may be the CSV file written by tuning."""
    return parse_params(read_csv_or_parquet(spark, data_dir, "model_params"))


def empty_store(spark: SparkSession) -> Store:
    """Create an empty store that lasts for the lifetime of the application."""
    return Store(spark, create_scratch_folder(spark, "store"))


def store_with(
    spark: SparkSession,
    data_dir: str,
    *,
    movies: bool = False,
    ratings: bool = False,
    predictions: bool = False,
    model: bool = False,
) -> Store:
    """Create a store seeded with the selected tables from the input directory."""
    store = empty_store(spark)
    if movies:
        store.movies.replace(read_table(spark, data_dir, "stored_movies"))
    if ratings:
        store.ratings.replace(
            build_keyed_ratings(read_table(spark, data_dir, "ratings"))
        )
    if predictions:
        import_predictions(store, read_table(spark, data_dir, "stored_predictions"))
    if model:
        save_model(
            saved_model(spark, data_dir),
            saved_params(spark, data_dir),
            store.model_folder,
        )
    return store
