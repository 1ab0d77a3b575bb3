"""Plans for top-k lists: movies per user, users per movie, and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.predictions import update_recommendations
from reelrank.operators import neighbours, recommendations, scoring
from reelrank.operators.co_ratings import similar_by_ratings
from reelrank.operators.liked_together import recommend_by_likes
from reelrank.operators.ordering import LIST_LENGTH
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.plans.inputs import (
    empty_store,
    exported_ratings,
    saved_model,
    saved_params,
    written_ratings,
)
from reelrank.sources.inputs import read_table, read_tables


def top_movies_per_user(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` predictions, which need far less storage than the full set."""
    return scoring.with_predicted_rating(
        scoring.get_top_movies(saved_model(spark, data_dir), k)
    )


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top ten movies without scoring the whole catalogue."""
    return recommendations.get_approx_top_movies(saved_model(spark, data_dir))


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model, then save and return each user's top ten unrated stored movies."""
    store = empty_store(spark)
    params = saved_params(spark, data_dir)
    movies = read_table(spark, data_dir, "stored_movies")
    update_recommendations(store, written_ratings(spark, data_dir), movies, params)
    return store.recommendations.read()


def because_you_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user by co-occurring likes, each with its seed movie."""
    return recommend_by_likes(written_ratings(spark, data_dir))


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most-rated unseen movies to users with ratings but no model factors."""
    return recommendations.recommend_popular_for_new_users(
        filter_valid_ratings(*read_tables(spark, data_dir, "ratings", "rating_feed")),
        *read_tables(spark, data_dir, "user_factors", "stored_movies"),
    )


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten users by predicted score, excluding those who have rated it."""
    valid_ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    return scoring.get_top_users(saved_model(spark, data_dir), valid_ratings)


def similar_movies_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest stored movies in factor space, for 'more like this' lists."""
    movie_factors, movies = read_tables(
        spark, data_dir, "movie_factors", "stored_movies"
    )
    return neighbours.similar_movies(movie_factors, movies)


def similar_movies_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies by co-ratings. No model is required."""
    return similar_by_ratings(exported_ratings(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours in factor space."""
    return neighbours.similar_users(read_table(spark, data_dir, "user_factors"))
