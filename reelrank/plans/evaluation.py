"""Plans for train/test splitting and model evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import evaluation
from reelrank.operators.fitting import fit_model
from reelrank.operators.ratings import get_latest_ratings, filter_valid_ratings
from reelrank.operators.split import assign_split, baseline_errors, segment_summary
from reelrank.plans.inputs import (
    exported_ratings,
    saved_model,
    saved_params,
    written_ratings,
)
from reelrank.sources.inputs import read_table, read_tables
from reelrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest ratings 70/30 into train and test, and assign folds to the training rows."""
    return assign_split(exported_ratings(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test set sizes, counting cold-start test rows separately."""
    return segment_summary(split_ratings(spark, data_dir))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of three mean baselines that a fitted model should outperform."""
    return baseline_errors(split_ratings(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set and predict the test ratings, excluding cold starts."""
    split = materialize(split_ratings(spark, data_dir), "split")
    result = evaluation.hold_out(split, saved_params(spark, data_dir))
    logger.info("Held-out RMSE %s; %d cold starts dropped", result.rmse, result.dropped)
    return result.predictions


def forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's new ratings with predictions from a model fitted on the export."""
    training = written_ratings(spark, data_dir)
    feed_ratings = get_latest_ratings(read_table(spark, data_dir, "rating_feed"))
    model = fit_model(training, saved_params(spark, data_dir))
    return evaluation.predict_later_ratings(model, training, feed_ratings)


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error on the feed, grouped by users' prior rated-movie count."""
    export, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    model = saved_model(spark, data_dir)
    return evaluation.errors_by_activity(
        get_latest_ratings(feed), filter_valid_ratings(export), model
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top ten from the saved model against the movies they later liked."""
    export, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    model = saved_model(spark, data_dir)
    return evaluation.list_quality(
        model, filter_valid_ratings(export), get_latest_ratings(feed)
    )
