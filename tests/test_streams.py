"""Streaming results match batch results across micro-batch boundaries, restarts and a crash."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import now

from reelrank.jobs.load import load_ratings
from reelrank.plans import streams
from reelrank.session import overridden
from reelrank.sources.inputs import read_table, stream_table
from reelrank.sources.schemas import RATINGS
from reelrank.streaming import standing
from reelrank.streaming.batches import DeliveryLog
from reelrank.streaming.ratings import count_hourly_votes, hourly_votes, update_averages
from tests.odd_tables import odd_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    stopped_after,
    write_tables,
)

NUM_CHUNKS = 3


@pytest.fixture
def replay(spark, odd_dir, store, tmp_path, monkeypatch):
    """Run a plan on the same store after each input chunk, then check the final result.

    The second run is interrupted mid-batch, right after it writes the ``fail_after`` table.
    """
    monkeypatch.setattr(streams, "empty_store", lambda _spark: store)
    monkeypatch.setattr(streams, "store_with", lambda *_args, **_tables: store)

    def run(plan, fail_after: str, **streamed_tables: pa.Table):
        input_dir = tmp_path / "input"
        write_tables(
            input_dir,
            {
                name: table
                for name, table in odd_tables().items()
                if name not in streamed_tables
            },
        )
        for chunk_index in range(NUM_CHUNKS):
            write_tables(
                input_dir,
                {
                    name: get_chunk(table, chunk_index)
                    for name, table in streamed_tables.items()
                },
            )
            if chunk_index == 1:
                with stopped_after(fail_after):
                    plan(spark, str(input_dir))
            else:
                result_df = plan(spark, str(input_dir))
        assert_same_rows(result_df, run_reference_sql(plan.__name__, odd_dir))

    return run


def get_chunk(table, chunk_index):
    chunk_size = -(-table.num_rows // NUM_CHUNKS)
    return table.slice(chunk_index * chunk_size, chunk_size)


def get_unordered_tables(*names):
    return {name: odd_tables()[name] for name in names}


def test_ratings_upsert_matches_batch_and_records_row_counts(replay, store, odd_dir):
    replay(
        streams.stream_ratings_upsert,
        "feed_ledger",
        **get_unordered_tables("rating_feed"),
    )
    valid_count = len(query_duckdb(odd_dir, "FROM valid_feed SELECT 1"))
    total_count = len(odd_tables()["rating_feed"])
    counts_df = store.feed_ledger.read().groupBy().sum("valid_rows", "invalid_rows")
    assert collect_sorted_rows(counts_df) == [(valid_count, total_count - valid_count)]


def test_rating_averages_match_batch(replay, spark, store, odd_dir):
    load_ratings(store, read_table(spark, odd_dir, "ratings"))
    store.movies.replace(read_table(spark, odd_dir, "stored_movies"))
    replay(
        streams.stream_rating_averages, "ratings", **get_unordered_tables("rating_feed")
    )


def test_averages_read_stored_ratings_only_on_state_initialization(
    spark, store, tmp_path
):
    def process_rating(*rating):
        feed_df = spark.createDataFrame([rating], RATINGS).withColumn(
            "received_at", now()
        )
        feed_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/rating_feed.parquet"
        )
        query = update_averages(
            stream_table(spark, str(tmp_path), "rating_feed"), store
        )
        query.awaitTermination()
        return (
            query.lastProgress["numInputRows"],
            store.movies.read().first().avg_rating,
        )

    def batch_load_ratings(user_ids, rating):
        rows = [(user_id, 7, rating, 10) for user_id in user_ids]
        load_ratings(store, spark.createDataFrame(rows, RATINGS).coalesce(1))

    store.movies.replace(spark.sql("SELECT '7' AS id"))
    batch_load_ratings(range(4), 1.0)
    assert process_rating(0, 7, 5.0, 11) == (5, 2.0)
    store.ratings.compact()
    assert process_rating(1, 7, 5.0, 11) == (1, 3.0)
    batch_load_ratings([4], 0.5)
    assert process_rating(4, 7, 3.0, 11) == (8, 3.0)


def averages_after(spark, store, folder, num_users, rating, at):
    """Stream one rating per user; return the state row count, average rating and rating count."""
    column_exprs = ("id user_id", "7L movie_id", f"{rating}D rating", f"{at}L rated_at")
    feed_df = spark.range(num_users).selectExpr(*column_exprs, "now() received_at")
    feed_df.coalesce(1).write.mode("append").parquet(f"{folder}/rating_feed.parquet")
    query = update_averages(stream_table(spark, str(folder), "rating_feed"), store)
    query.awaitTermination()
    [state_metrics] = query.lastProgress["stateOperators"]
    movie = store.movies.read().first()
    return state_metrics["numRowsTotal"], movie.avg_rating, movie.num_of_ratings


def test_averages_bucket_users_by_state_key_and_rebucket_on_growth(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(standing, "_MIN_GROUPS", 1)
    store.movies.replace(spark.sql("SELECT '7' AS id"))
    assert averages_after(spark, store, tmp_path, 24_000, rating=1, at=10) == (
        1,
        1.0,
        24_000,
    )
    assert averages_after(spark, store, tmp_path, 12_000, rating=5, at=11) == (
        8,
        3.0,
        24_000,
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, store, odd_dir, tmp_path):
    for chunk_index in range(NUM_CHUNKS):
        write_tables(
            tmp_path,
            {"rating_feed": get_chunk(odd_tables()["rating_feed"], chunk_index)},
        )
    with overridden(spark, {"spark.reelrank.batch_bytes": 1}):
        feed_df = stream_table(spark, str(tmp_path), "rating_feed")
    count_hourly_votes(feed_df, store).awaitTermination()
    assert store.hourly_votes.version() == NUM_CHUNKS
    assert_same_rows(
        hourly_votes(store), run_reference_sql("stream_movie_activity", odd_dir)
    )


def test_late_rows_scan_only_matching_day_partitions(spark, store):
    def make_ratings_df(days):
        return spark.createDataFrame(
            [(1, 1, 3.0, day * 86_400) for day in days], RATINGS
        )

    log = DeliveryLog(store.counted_votes_log)
    log.add(make_ratings_df(range(-1, 9)), "first")
    log.add(make_ratings_df([]), "empty")
    store.counted_votes_log.compact()
    late_df = make_ratings_df([-1, 8, 9])
    scanned_partitions = {
        Path(file).parent.name for file in log.on(log.days_of(late_df)).inputFiles()
    }
    assert scanned_partitions == {"part=-1", "part=8"}
    assert collect_sorted_rows(log.add(late_df, "late")) == collect_sorted_rows(
        make_ratings_df([9])
    )


def test_prediction_errors_match_batch(replay):
    replay(
        streams.stream_prediction_error,
        "daily_errors",
        **get_unordered_tables("rating_feed"),
    )


def test_hourly_votes_match_batch_and_quarantine_late_or_future_rows(
    replay, store, odd_dir
):
    newest_first = odd_tables()["rating_feed"].sort_by([("received_at", "descending")])
    replay(streams.stream_movie_activity, "hourly_votes", rating_feed=newest_first)
    late_or_future_sql = """SELECT user_id, movie_id, rating, rated_at FROM valid_feed
        WHERE floor(epoch(received_at)) - rated_at NOT BETWEEN 0 AND 86400"""
    assert collect_sorted_rows(
        store.untimely_ratings.read().drop("received_at")
    ) == sorted(query_duckdb(odd_dir, late_or_future_sql))


def test_user_refresh_matches_batch(replay):
    replay(
        streams.stream_user_refresh,
        "predictions",
        **get_unordered_tables("refresh_requests"),
    )


def test_request_bursts_match_batch(replay):
    replay(
        streams.stream_request_bursts,
        "request_bursts",
        **get_unordered_tables("refresh_requests"),
    )


def test_request_rating_join_matches_batch(replay):
    streamed_tables = get_unordered_tables("refresh_requests", "rating_feed")
    replay(streams.stream_request_ratings, "matched_votes_log", **streamed_tables)


def test_uploaded_files_match_batch_and_quarantine_invalid_lines(
    replay, store, odd_dir
):
    replay(
        streams.stream_rating_files,
        "uploaded_ratings",
        **get_unordered_tables("upload_lines"),
    )
    assert_same_rows(
        store.uploaded_ratings.read(), run_reference_sql("read_rating_files", odd_dir)
    )
    rejected_sql = """SELECT file_name, line_no, raw_line, reason FROM upload_records
        WHERE kind = 'ratings' AND reason NOT NULL"""
    assert collect_sorted_rows(store.quarantine.read()) == sorted(
        query_duckdb(odd_dir, rejected_sql)
    )


def test_poster_links_match_batch(replay):
    replay(
        streams.stream_poster_links, "posters", **get_unordered_tables("title_pages")
    )
