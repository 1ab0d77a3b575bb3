"""Plans that run a streaming query over all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.averages import STATISTICS
from reelrank.plans.inputs import empty_store, saved_model, store_with
from reelrank.sources.inputs import read_table, stream_table
from reelrank.streaming import deliveries, ratings, requests
from reelrank.streaming.batches import await_all


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed and return the latest valid rating per user and movie."""
    store = empty_store(spark)
    ratings.upsert_ratings(
        stream_table(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.ratings.read()


def stream_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed stored movie statistics from the export and update them incrementally from the feed."""
    store = store_with(spark, data_dir, movies=True, ratings=True)
    ratings.update_averages(
        stream_table(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.movies.read().select("id", "title", *STATISTICS)


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's daily errors and cold starts on the feed, to decide when to refit."""
    store = empty_store(spark)
    feed = stream_table(spark, data_dir, "rating_feed")
    ratings.track_prediction_errors(
        feed, saved_model(spark, data_dir), store
    ).awaitTermination()
    return ratings.daily_errors(store)


def stream_movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly ratings per movie, quarantining rows that are future-dated or over a day late."""
    store = empty_store(spark)
    feed = stream_table(spark, data_dir, "rating_feed")
    await_all(
        ratings.count_hourly_votes(feed, store),
        ratings.quarantine_untimely_ratings(feed, store),
    )
    return ratings.hourly_votes(store)


def stream_user_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve refresh requests and return each requester's prediction list and request count."""
    store = empty_store(spark)
    refresh_requests = stream_table(spark, data_dir, "refresh_requests")
    requests.serve_requests(
        refresh_requests, saved_model(spark, data_dir), store
    ).awaitTermination()
    return store.predictions.read().drop("run_id").join(store.served_users.read(), "id")


def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's refresh requests into bursts; one refresh per burst would suffice."""
    store = empty_store(spark)
    refresh_requests = stream_table(spark, data_dir, "refresh_requests")
    requests.track_bursts(refresh_requests, store).awaitTermination()
    return store.request_bursts.read()


def stream_request_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to their user's ratings in the prior hour; unmatched requests are redundant."""
    store = empty_store(spark)
    refresh_requests = stream_table(spark, data_dir, "refresh_requests")
    feed = stream_table(spark, data_dir, "rating_feed")
    requests.match_ratings(refresh_requests, feed, store).awaitTermination()
    return store.request_activity.read()


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded ratings files and return the accepted and rejected line counts per file."""
    store = empty_store(spark)
    lines = stream_table(spark, data_dir, "upload_lines")
    deliveries.ingest_rating_files(lines, store).awaitTermination()
    return store.upload_ledger.read()


def stream_poster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest poster per movie from the stream of scraped pages."""
    store = empty_store(spark)
    pages = stream_table(spark, data_dir, "title_pages")
    deliveries.track_posters(
        pages, read_table(spark, data_dir, "links"), store
    ).awaitTermination()
    return store.posters.read()
