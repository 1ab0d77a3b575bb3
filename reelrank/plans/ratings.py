"""Plans that load ratings and report on excluded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.ratings import RATING_KEY_COLUMNS, RATING_FIELDS
from reelrank.jobs import load
from reelrank.operators import ratings
from reelrank.plans.inputs import empty_store, store_with
from reelrank.sources.inputs import read_csv_or_parquet, read_table, read_uploads


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the store and return one valid, keyed rating per user and movie."""
    store = empty_store(spark)
    load.load_ratings(store, read_csv_or_parquet(spark, data_dir, "ratings"))
    return store.ratings.read().select("id", *RATING_KEY_COLUMNS, "rating")


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the ratings table and return each row with its merge ``outcome``."""
    store = store_with(spark, data_dir, ratings=True)
    previous_ratings = store.ratings.read()
    load.load_ratings(store, read_table(spark, data_dir, "rating_feed"))
    merged = ratings.classify_merge_outcomes(previous_ratings, store.ratings.read())
    return merged.select("id", *RATING_FIELDS, "outcome")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty store and return the number of rows read and written per stage."""
    table_names = ("movies", "links", "title_pages", "ratings")
    sources = (read_csv_or_parquet(spark, data_dir, name) for name in table_names)
    return load.initial_load(empty_store(spark), *sources)


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the uploaded ratings files and log the rejected line count."""
    accepted, _ = load.read_uploaded_ratings(read_uploads(spark, data_dir))
    return accepted


def quarantine_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all uploads and return the quarantined lines with their rejection reasons."""
    store = empty_store(spark)
    load.quarantine_uploads(store, read_uploads(spark, data_dir))
    return store.quarantine.read()


def load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the uploaded ratings files and return the ratings table."""
    store = empty_store(spark)
    load.load_uploads(store, read_uploads(spark, data_dir))
    return store.ratings.read()


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate, superseded and retained rows in the export and the feed."""
    sources = {
        name: read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    }
    return ratings.count_rows_by_outcome(sources)


def rating_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating keys that still conflict after dropping duplicates, and the retained rating."""
    return ratings.find_key_conflicts(read_table(spark, data_dir, "ratings"))
