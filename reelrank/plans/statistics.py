"""Plans that compute descriptive statistics for the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import statistics
from reelrank.operators.catalogue import join_movie_links
from reelrank.operators.components import find_connected_components
from reelrank.operators.ratings import get_latest_ratings, filter_valid_ratings
from reelrank.plans.inputs import exported_ratings
from reelrank.sources.inputs import read_table, read_tables


def rating_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and movies, and the predictions in a full refresh."""
    return statistics.compute_matrix_size(exported_ratings(spark, data_dir))


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating histogram, median and spread."""
    return statistics.compute_movie_distributions(exported_ratings(spark, data_dir))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's rating activity and bias relative to the averages of their movies."""
    return statistics.build_user_profiles(exported_ratings(spark, data_dir))


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated stored movies per genre, among those with at least 20 ratings."""
    movies = read_table(spark, data_dir, "stored_movies")
    return statistics.get_top_movies_by_genre(exported_ratings(spark, data_dir), movies)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies missing from the store and flag those in the next catalogue load."""
    return statistics.find_missing_movies(
        get_latest_ratings(*read_tables(spark, data_dir, "ratings", "rating_feed")),
        read_table(spark, data_dir, "stored_movies"),
        join_movie_links(*read_tables(spark, data_dir, "movies", "links")),
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and pairs by month to track rating matrix growth."""
    return statistics.estimate_monthly_reach(read_table(spark, data_dir, "ratings"))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the user-movie graph; predictions across them are unreliable."""
    return find_connected_components(
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )
