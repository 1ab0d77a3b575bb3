"""Streaming queries over rating events from the web application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import RATING_FIELDS, is_valid_rating
from reelrank.functions.times import SECONDS_PER_DAY, received_on
from reelrank.jobs.averages import (
    book_changes,
    publish_running_averages,
    running_averages,
)
from reelrank.model import FactorModel
from reelrank.operators.ratings import build_keyed_ratings, filter_valid_ratings
from reelrank.operators.scoring import score_pairs
from reelrank.sources.scratch import materialize
from reelrank.sources.versions import make_step_tag
from reelrank.store import Store
from reelrank.streaming.batches import DeliveryLog, start_stream
from reelrank.streaming.standing import track_rating_changes, estimate_num_state_groups

MAX_DELAY_SECONDS = SECONDS_PER_DAY

_AVERAGES_STREAM_NAME = "live-averages"


def upsert_ratings(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``store.ratings`` and count valid and invalid rows in ``store.feed_ledger``.

    Each micro-batch writes only its own latest rating per key and never reads the table.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        store.ratings.upsert(build_keyed_ratings(batch_df), tag)
        counts = batch_df.groupBy(received_on().alias("received_on")).agg(
            count_if(is_valid_rating()).alias("valid_rows"),
            count_if(~is_valid_rating()).alias("invalid_rows"),
        )
        store.feed_ledger.upsert(counts, tag)

    return start_stream(feed, store, "ratings", process_batch, interval)


def update_averages(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``store.ratings`` and the statistics in ``store.movies``.

    Stored ratings are loaded into Spark's keyed state once, after which each micro-batch touches
    only the state groups of its own rows. The state is rebuilt from the table if another job has
    written ratings since the last run, or if the ratings need more state groups. Do not run this
    alongside ``upsert_ratings``: both write the ratings table.
    """
    num_groups = estimate_num_state_groups(
        running_averages(store).agg(F.sum("num_of_ratings")).first()[0] or 0
    )
    stream_name = make_step_tag(
        _AVERAGES_STREAM_NAME,
        f"from-{store.ratings.version(ignored_run=_AVERAGES_STREAM_NAME)}-in-{num_groups}",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # A replayed batch must be evaluated to commit its state, even if it writes nothing.
        book_changes(store, materialize(batch_df, "changes"), tag)
        publish_running_averages(store)

    store.starting_ratings.replace(
        store.ratings.read().select(RATING_FIELDS), stream_name
    )
    publish_running_averages(store)
    changes = track_rating_changes(
        store.starting_ratings.stream_of(stream_name),
        filter_valid_ratings(feed),
        num_groups,
    )
    return start_stream(changes, store, stream_name, process_batch, interval)


def track_prediction_errors(
    feed: DataFrame, model: FactorModel, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Sum prediction errors on deduplicated valid ratings by day in ``store.daily_errors``."""
    delivery_log = DeliveryLog(store.scored_ratings_log)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        error_totals = (
            score_pairs(delivery_log.add(batch_df, tag), model)
            .groupBy(received_on().alias("received_on"))
            .agg(
                expr("count(score) AS scored"),
                expr("count_if(score IS NULL) AS cold"),
                expr("sum(pow(score - rating, 2)) AS squared"),
                expr("sum(abs(score - rating)) AS absolute"),
            )
        )
        store.daily_errors.upsert(error_totals, tag)

    return start_stream(
        feed.filter(is_valid_rating()), store, "errors", process_batch, interval
    )


def daily_errors(store: Store) -> DataFrame:
    """Return daily RMSE, MAE and cold-start counts from the ``track_prediction_errors`` totals."""
    return store.daily_errors.read().selectExpr(
        "received_on",
        "scored",
        "cold",
        "sqrt(try_divide(squared, scored)) AS rmse",
        "try_divide(absolute, scored) AS mae",
    )


def count_hourly_votes(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate deduplicated on-time ratings by movie and hour into ``store.hourly_votes``.

    Lateness depends only on a rating's event and ingestion times, so files may arrive in any order.
    """
    delivery_log = DeliveryLog(store.counted_votes_log)
    hour_start = expr(
        "timestamp_seconds(rated_at - pmod(rated_at, 3600)) AS hour_start"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        aggregations = count("*").alias("votes"), F.sum("rating").alias("rating_sum")
        by_hour = delivery_log.add(batch_df, tag).groupBy("movie_id", hour_start)
        store.hourly_votes.upsert(by_hour.agg(*aggregations), tag)

    votes = feed.filter(is_valid_rating() & _is_on_time()).select(RATING_FIELDS)
    return start_stream(votes, store, "hourly-votes", process_batch, interval)


def hourly_votes(store: Store) -> DataFrame:
    """Return votes and mean rating per movie and hour from the ``count_hourly_votes`` totals."""
    return store.hourly_votes.read().selectExpr(
        "movie_id", "hour_start", "votes", "rating_sum / votes AS mean_rating"
    )


def quarantine_untimely_ratings(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the valid rows that ``count_hourly_votes`` skips to ``store.untimely_ratings``."""
    untimely_ratings = feed.filter(is_valid_rating() & ~_is_on_time())
    return start_stream(
        untimely_ratings, store, "untimely", store.untimely_ratings.upsert, interval
    )


def _is_on_time() -> Column:
    received_seconds = unix_seconds("received_at")
    return col("rated_at").between(
        received_seconds - MAX_DELAY_SECONDS, received_seconds
    )
