"""Plans for average movie ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.averages import apply_feed, running_averages, update_averages
from reelrank.operators.averages import average_history, compare_averages
from reelrank.operators.offsets import adjusted_means
from reelrank.plans.inputs import exported_ratings, store_with
from reelrank.sources.inputs import read_table


def update_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each rated movie's average and rating count, and return the movies table."""
    store = store_with(spark, data_dir, movies=True)
    update_averages(store, exported_ratings(spark, data_dir))
    return store.movies.read()


def incremental_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare movie statistics before and after applying the daily feed to the running totals."""
    store = store_with(spark, data_dir, ratings=True)
    previous_averages = running_averages(store)
    apply_feed(store, read_table(spark, data_dir, "rating_feed"))
    return compare_averages(previous_averages, running_averages(store))


def daily_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's point-in-time average for every day it was rated."""
    return average_history(read_table(spark, data_dir, "ratings"))


def rating_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie averages adjusted for user bias and rating count, and adjusted user means."""
    return adjusted_means(exported_ratings(spark, data_dir))
