"""Tests for batch jobs against a store: idempotency, incremental loads and failure recovery."""

from math import nan, nextafter

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from reelrank.functions.posters import MovieSite
from reelrank.jobs import load, posters
from reelrank.jobs.predictions import import_predictions
from reelrank.session import overridden
from reelrank.sources.downloads import fetch_text
from reelrank.sources.inputs import read_table, read_tables
from reelrank.sources.schemas import CATALOGUE, INPUT_SCHEMAS, RATINGS
from tests.support import (
    query_duckdb,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    stopped_after,
    make_failing_df,
    write_tables,
)

BOTH_AVERAGES = "SELECT movie_id, avg_rating, num_of_ratings FROM both_averages"


def test_deduplicates_by_latest_timestamp_then_highest_rating_at_boundary_values(
    spark, store
):
    max_long = 2**63 - 1
    next_rating = nextafter(0.5, 1)
    rows = [
        (1, 1, 5.0, max_long - 1),
        (1, 1, 0.5, max_long),
        (2, 1, 0.5, max_long),
        (2, 1, next_rating, max_long),
    ]
    rows += [
        (3, 1, 5.0, -max_long - 1),
        (3, 1, 1.0, -max_long),
        (4, 1, 1.0, -1),
        (4, 1, 2.0, -1),
    ]
    for ordered_rows in (rows, rows[::-1]):
        load.load_ratings(
            store,
            spark.createDataFrame(ordered_rows, RATINGS).coalesce(1),
            replace=True,
        )
        actual = collect_sorted_rows(store.ratings.read().select("id", "rating"))
        assert actual == [
            ("1-1", 0.5),
            ("2-1", next_rating),
            ("3-1", 1.0),
            ("4-1", 2.0),
        ]


def test_ratings_upsert_is_order_independent_and_idempotent(spark, odd_dir, store):
    export_df, feed_df = read_tables(spark, odd_dir, "ratings", "rating_feed")
    invalid_counts = [
        load.load_ratings(store, batch_df) for batch_df in (feed_df, export_df, feed_df)
    ]
    stored_df = store.ratings.read().select("user_id", "movie_id", "rating", "rated_at")
    assert collect_sorted_rows(stored_df) == sorted(
        query_duckdb(odd_dir, "FROM current_both")
    )
    assert invalid_counts[1] == export_df.count() - len(
        query_duckdb(odd_dir, "FROM valid_export")
    )


def test_nan_is_invalid_even_when_omitted_from_parquet_statistics(
    spark, store, tmp_path
):
    data = {
        "user_id": [1, 2],
        "movie_id": [1, 1],
        "rating": [3.0, nan],
        "rated_at": [5, 5],
    }
    folder = write_tables(tmp_path, {"ratings": pa.table(data)})
    assert load.load_ratings(store, read_table(spark, folder, "ratings")) == 1
    assert collect_sorted_rows(store.ratings.read().select("id")) == [("1-1",)]


def test_invalid_rows_are_counted_when_nothing_is_written(spark, store):
    raw_df = spark.createDataFrame([(1, 1, 9.0, 5), (1, 2, 3.0, 5)], RATINGS).coalesce(
        1
    )
    assert load.load_ratings(store, raw_df.filter("movie_id = 1")) == 1
    assert [load.load_ratings(store, raw_df, run_id="twice") for _ in range(2)] == [
        1,
        1,
    ]


def test_load_ratings_evolves_schema_for_new_column(spark, store):
    load.load_ratings(
        store, spark.createDataFrame([(1, 1, 3.0, 5), (1, 2, 3.0, 5)], RATINGS)
    )
    update_df = spark.createDataFrame(
        [(1, 2, 4.0, 6, "phone")], f"{RATINGS}, device string"
    )
    load.load_ratings(store, update_df)
    stored_df = store.ratings.read().select("id", "rating", "device")
    assert collect_sorted_rows(stored_df) == [("1-1", 3.0, None), ("1-2", 4.0, "phone")]


def test_quarantine_uploads_is_idempotent(spark, odd_dir, store):
    for _ in range(2):
        load.quarantine_uploads(store, read_table(spark, odd_dir, "upload_lines"))
    assert_same_rows(
        store.quarantine.read(), run_reference_sql("quarantine_upload_lines", odd_dir)
    )


def test_restarted_movie_load_does_not_reread_pages(spark, odd_dir, store):
    movies_df, links_df, pages_df = read_tables(
        spark, odd_dir, "movies", "links", "title_pages"
    )
    store.movies.replace(read_table(spark, odd_dir, "stored_movies"))
    with stopped_after("enriched_movies"):
        load.load_movies(store, movies_df, links_df, pages_df, run_id="monday")
    load.load_movies(
        store, movies_df, links_df, make_failing_df(pages_df), run_id="monday"
    )
    load.load_movies(store, movies_df, links_df, pages_df, run_id="tuesday")
    assert_same_rows(store.movies.read(), run_reference_sql("load_movies", odd_dir))


def test_initial_load_recovers_from_interruption_after_each_write(
    spark, odd_dir, store
):
    inputs = read_tables(spark, odd_dir, "movies", "links", "title_pages", "ratings")
    for table_name in ("enriched_movies", "movies", "ratings", "movies"):
        with stopped_after(table_name):
            load.initial_load(store, *inputs)
    assert_same_rows(
        load.initial_load(store, *inputs), run_reference_sql("initial_load", odd_dir)
    )
    assert (store.movies.version(), store.ratings.version()) == (2, 1)
    expected_sql = """SELECT DISTINCT id, avg_rating, num_of_ratings
        FROM movies JOIN links USING (id) LEFT JOIN export_averages ON id = movie_id::VARCHAR"""
    stored_df = store.movies.read().select("id", "avg_rating", "num_of_ratings")
    assert collect_sorted_rows(stored_df) == sorted(query_duckdb(odd_dir, expected_sql))


def test_initial_load_rejects_store_in_use(spark, odd_dir, store):
    load.load_ratings(store, read_table(spark, odd_dir, "rating_feed"))
    inputs = read_tables(spark, odd_dir, "movies", "links", "title_pages", "ratings")
    with pytest.raises(FileExistsError, match="in use"):
        load.initial_load(store, *inputs)
    assert (store.movies.version(), store.ratings.version()) == (0, 1)


def test_feed_key_lookup_scans_stored_ratings_once(spark, odd_dir, store):
    export_df, feed_df = read_tables(spark, odd_dir, "ratings", "rating_feed")
    for run_id, batch_df in (("base", export_df), ("pending", feed_df)):
        load.load_ratings(store, batch_df, run_id=run_id)
    keys_df = feed_df.select("user_id", "movie_id").distinct()
    matched_df = store.ratings.look_up(keys_df)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            matched_df._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("base.load-ratings")
            == 1
        )
    assert_same_rows(
        matched_df,
        store.ratings.read().join(keys_df, keys_df.columns).select(matched_df.columns),
    )


def test_scrape_downloads_pages_only_for_missing_posters(spark, store):
    site = MovieSite("site:", r"poster-\w+")
    movies_df = spark.createDataFrame(
        [(movie_id, "Title", None) for movie_id in "123"], INPUT_SCHEMAS["movies"]
    )
    links_df = movies_df.select("id", concat(lit("00"), "id").alias("imdbid")).coalesce(
        1
    )
    load.load_movies(
        store, movies_df.coalesce(1), links_df, store.title_pages.read(), site
    )
    # Stubbed responses: on the first run, one request fails and another returns an error page.
    first_responses = {"site:001/": "poster-one", "site:003/": "try again later"}
    retry_responses = {
        "site:001/": "poster-again",
        "site:002/": "poster-two",
        "site:003/": "poster-three",
    }
    for responses in (first_responses, retry_responses):
        posters.scrape_posters(
            store, movies_df.coalesce(1), links_df, site, 2, responses.get
        )
    actual = collect_sorted_rows(store.movies.read().select("id", "poster_link"))
    assert actual == [("1", "poster-one"), ("2", "poster-two"), ("3", "poster-three")]
    assert store.title_pages.read().count() == 5


@pytest.mark.parametrize(
    ("name", "expected"), [("page", "caf\ufffd"), ("absent", None)]
)
def test_fetch_text_returns_decoded_text_or_none(tmp_path, name, expected):
    (tmp_path / "page").write_bytes(b"caf\xe9")
    assert fetch_text((tmp_path / name).as_uri()) == expected
