"""Plans that predict from the saved model without refitting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.functions.ratings import RATING_KEY_COLUMNS, shown_rating
from reelrank.jobs.predictions import publish_predictions
from reelrank.operators import score_profiles, scoring
from reelrank.plans.inputs import empty_store, saved_model
from reelrank.sources.inputs import read_table


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a ranked list of all movies for each user and return the predictions table."""
    store = empty_store(spark)
    publish_predictions(store, saved_model(spark, data_dir))
    return store.predictions.read().drop("run_id")


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction row for every user-movie pair, for use in joins and exports."""
    return scoring.predict_all_pairs(saved_model(spark, data_dir))


def score_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every movie for each user who requested a refresh."""
    requests = read_table(spark, data_dir, "refresh_requests")
    return scoring.rank_predictions(
        scoring.filter_to_requested_users(saved_model(spark, data_dir), requests)
    )


def score_feed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-movie pair in the feed, flagging users and movies missing from the model."""
    pairs = (
        read_table(spark, data_dir, "rating_feed")
        .select(RATING_KEY_COLUMNS)
        .dropna()
        .distinct()
    )
    scored = scoring.score_pairs(pairs, saved_model(spark, data_dir))
    return scored.withColumn("predicted_rating", shown_rating(col("score")))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's top-ten appearances, mean prediction and frequency of clamped scores."""
    return score_profiles.compute_exposure(saved_model(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per movie, to distinguish divisive movies from well-liked ones."""
    return score_profiles.estimate_score_quantiles(saved_model(spark, data_dir))
