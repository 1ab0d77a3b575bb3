"""Operators on the web app's refresh requests (``request_id``, ``user_ref``, ``requested_at``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

from reelrank.functions.times import MICROS_PER_SECOND
from reelrank.operators.joins import join_aggregate
from reelrank.sources.scratch import materialize

BURST_GAP_SECONDS = 600
LOOKBACK_SECONDS = 3_600

_PRECEDING_ROWS = Window.unboundedPreceding, -1


def request_totals(requests: DataFrame) -> DataFrame:
    """Return the sum of ``requests`` and the latest ``last_requested_at`` for each ``id``."""
    return requests.groupBy("id").agg(
        F.sum("requests").alias("requests"),
        F.max("last_requested_at").alias("last_requested_at"),
    )


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Group each user's distinct requests into sessions split at gaps over ``BURST_GAP_SECONDS``."""
    single_request_sessions = requests.filter("user_ref IS NOT NULL").selectExpr(
        "user_ref",
        "requested_at AS first_at",
        "requested_at AS last_at",
        "1L AS requests",
    )
    return merge_bursts(single_request_sessions)


def merge_bursts(pieces: DataFrame) -> DataFrame:
    """Merge each user's sessions (bursts) that overlap or are at most ``BURST_GAP_SECONDS`` apart.

    Partial sessions that start in the same gap-sized time bucket always belong together, so they
    are pre-aggregated. The window then processes at most 144 rows per user per day.
    """
    gap_micros = BURST_GAP_SECONDS * MICROS_PER_SECOND
    session_aggs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
    )
    start_micros = unix_micros("first_at")
    user_window = Window.partitionBy("user_ref").orderBy("first_at")
    max_previous_end = F.max(unix_micros("last_at")).over(
        user_window.rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        pieces.groupBy(
            "user_ref", (start_micros - pmod(start_micros, gap_micros)).alias("slot")
        )
        .agg(*session_aggs)
        .withColumn("after_gap", start_micros - max_previous_end > gap_micros)
        .withColumn("burst", count_if("after_gap").over(user_window))
        .groupBy("user_ref", "burst")
        .agg(*session_aggs)
        .drop("burst")
    )


def compute_recent_activity(requests: DataFrame, votes: DataFrame) -> DataFrame:
    """Summarise the user's ratings in the ``LOOKBACK_SECONDS`` up to each distinct request.

    ``votes`` must have ``user_ref``, ``movie_id`` and ``received_at``. A range join would pair
    every request of a hot user with every vote in that hour. Instead, this keeps a running count
    of each user's recently rated movies and looks it up at each request's timestamp.
    """
    lookback_micros = LOOKBACK_SECONDS * MICROS_PER_SECOND
    requests = requests.withColumn("instant", unix_micros("requested_at"))
    votes = _filter_by_time_bucket(
        votes, "received_at", requests, "requested_at", slots_apart=-1
    )
    votes = materialize(
        votes.withColumn("instant", unix_micros("received_at")), "votes"
    )
    events = (
        _build_recency_deltas(votes, lookback_micros)
        .unionByName(votes.selectExpr("user_ref", "instant", "instant AS voted"), True)
        .unionByName(requests.select("user_ref", "instant").dropna(), True)
        .groupBy("user_ref", "instant")
        .agg(expr("coalesce(sum(change), 0) AS change"), F.max("voted").alias("voted"))
    )
    return requests.join(
        _compute_running_aggregates(events), ["user_ref", "instant"], "left"
    ).selectExpr(
        "request_id",
        "user_ref",
        "coalesce(recent_movies, 0) AS movies_rated",
        "if(recent_movies > 0, timestamp_micros(last_voted), NULL) AS last_received_at",
    )


def find_affected_requests(requests: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the requests whose ``compute_recent_activity`` result may change due to ``votes``.

    The result can include a few false positives.
    """
    return _filter_by_time_bucket(
        requests, "requested_at", votes, "received_at", slots_apart=1
    )


def _filter_by_time_bucket(
    df: DataFrame,
    time_column: str,
    other_df: DataFrame,
    other_time_column: str,
    slots_apart: int,
) -> DataFrame:
    """Keep rows matching ``other_df`` on user and time bucket, or that bucket + ``slots_apart``."""

    def bucket(column: str) -> Column:
        return floor(unix_seconds(column) / LOOKBACK_SECONDS)

    candidate_buckets = explode(
        array(bucket(other_time_column), bucket(other_time_column) + slots_apart)
    )
    join_keys = other_df.select("user_ref", candidate_buckets.alias("slot")).distinct()
    bucketed_df = df.withColumn("slot", bucket(time_column))
    return join_aggregate(bucketed_df, join_keys, ["user_ref", "slot"]).select(
        df.columns
    )


def _build_recency_deltas(votes: DataFrame, lookback_micros: int) -> DataFrame:
    """Emit a ``change`` of +1 when a movie enters a user's lookback window and -1 when it leaves."""
    previous_end = lag("ends").over(
        Window.partitionBy("user_ref", "movie_id").orderBy("ends")
    )
    return (
        votes.groupBy(
            "user_ref", "movie_id", expr(f"instant - pmod(instant, {lookback_micros})")
        )
        .agg(
            F.min("instant").alias("begins"),
            (F.max("instant") + lookback_micros + 1).alias("ends"),
        )
        .withColumn("begins", greatest("begins", previous_end))
        .selectExpr("user_ref", "stack(2, begins, 1, ends, -1) AS (instant, change)")
    )


def _compute_running_aggregates(events: DataFrame) -> DataFrame:
    """Compute the running sum of ``change`` and running maximum of ``voted`` per user.

    Both are computed within each minute and then across minutes, which mitigates skew by spreading
    a hot user over many tasks.
    """
    events = events.withColumn("minute", expr(f"instant div {60 * MICROS_PER_SECOND}"))
    minute_window = Window.partitionBy("user_ref", "minute").orderBy("instant")
    prior_window = (
        Window.partitionBy("user_ref").orderBy("minute").rowsBetween(*_PRECEDING_ROWS)
    )
    prior_aggregates = (
        events.groupBy("user_ref", "minute")
        .agg(F.sum("change").alias("change"), F.max("voted").alias("voted"))
        .select(
            "user_ref",
            "minute",
            coalesce(F.sum("change").over(prior_window), lit(0)).alias(
                "carried_movies"
            ),
            F.max("voted").over(prior_window).alias("carried_vote"),
        )
    )
    return events.join(prior_aggregates, ["user_ref", "minute"]).select(
        "user_ref",
        "instant",
        (F.sum("change").over(minute_window) + col("carried_movies")).alias(
            "recent_movies"
        ),
        greatest(F.max("voted").over(minute_window), "carried_vote").alias(
            "last_voted"
        ),
    )
