"""Streaming queries over refresh requests from the web application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import id_as_string, is_valid_rating
from reelrank.jobs.predictions import upsert_prediction_lists
from reelrank.model import FactorModel
from reelrank.operators.matrix.tiles import as_vectors
from reelrank.operators.requests import (
    sessionize_requests,
    compute_recent_activity,
    request_totals,
    find_affected_requests,
)
from reelrank.operators.scoring import (
    filter_to_requested_users,
    build_lists_from_grid,
    build_user_movie_grid,
)
from reelrank.sources.scratch import materialize
from reelrank.store import Store
from reelrank.streaming.batches import DeliveryLog, start_stream


def serve_requests(
    requests: DataFrame, model: FactorModel, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert requested users' predictions from a saved model; count requests in ``served_users``."""
    delivery_log = DeliveryLog(store.served_requests_log)
    grid = build_user_movie_grid(model)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_requests = delivery_log.add(batch_df, tag)
        user_vectors = as_vectors(
            materialize(filter_to_requested_users(model, new_requests).users, "users"),
            "user_id",
        )
        upsert_prediction_lists(
            store, build_lists_from_grid(grid.with_left(user_vectors)), tag
        )
        known_user_ids = user_vectors.select(id_as_string("id").alias("id"))
        request_counts = new_requests.selectExpr(
            "user_ref id", "1L requests", "requested_at last_requested_at"
        )
        store.served_users.upsert(
            request_totals(request_counts).join(known_user_ids, "id", "semi"), tag
        )

    return start_stream(requests, store, "refresh", process_batch, interval)


def track_bursts(
    requests: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each user's refresh requests into ``store.request_bursts``.

    Each micro-batch sessionizes only its own requests. The table merges the result with existing
    sessions, so a late request can extend a session or merge two.
    """
    delivery_log = DeliveryLog(store.burst_requests_log)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        store.request_bursts.upsert(
            sessionize_requests(delivery_log.add(batch_df, tag)), tag
        )

    return start_stream(requests, store, "bursts", process_batch, interval)


def match_ratings(
    requests: DataFrame, feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Track the user's ratings in the hour before each request in ``store.request_activity``.

    Data on either stream may arrive arbitrarily late. Each micro-batch computes activity for new
    requests and recomputes it for existing requests that its new ratings may affect.
    """
    request_log = DeliveryLog(store.matched_requests_log)
    vote_log = DeliveryLog(store.matched_votes_log)
    votes = feed.filter(is_valid_rating()).select(
        id_as_string("user_id").alias("user_ref"), "movie_id", "received_at"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        pending_requests = request_log.add(
            batch_df.filter("request_id IS NOT NULL").select(requests.columns), tag
        )
        new_votes = vote_log.add(
            batch_df.filter("request_id IS NULL").select(votes.columns), tag
        )
        if request_log.batches() > 1:
            candidate_requests = request_log.on(vote_log.days_of(new_votes, shift=1))
            affected_requests = find_affected_requests(candidate_requests, new_votes)
            pending_requests = materialize(
                pending_requests.unionByName(affected_requests).distinct(), "requests"
            )
        candidate_votes = vote_log.on(request_log.days_of(pending_requests, shift=-1))
        store.request_activity.upsert(
            compute_recent_activity(pending_requests, candidate_votes), tag
        )

    events = requests.unionByName(votes, allowMissingColumns=True)
    return start_stream(events, store, "activity", process_batch, interval)
