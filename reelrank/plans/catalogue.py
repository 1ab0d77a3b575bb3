"""Plans for the movie catalogue and its posters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import load
from reelrank.jobs import posters as poster_jobs
from reelrank.operators import catalogue, posters, uploads
from reelrank.operators.averages import STATISTICS
from reelrank.plans.inputs import store_with
from reelrank.sources.csv_files import CsvSnapshot, read_csv_snapshot
from reelrank.sources.inputs import (
    read_csv_or_parquet,
    read_table,
    read_tables,
    read_uploads,
)
from reelrank.sources.schemas import CATALOGUE


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source movies enriched with links, years and posters, and return the movies table."""
    store = store_with(spark, data_dir, movies=True)
    movies, links = (
        read_csv_or_parquet(spark, data_dir, name) for name in ("movies", "links")
    )
    load.load_movies(store, movies, links, read_table(spark, data_dir, "title_pages"))
    return store.movies.read()


def read_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the distinct records of the uploaded movies and links files."""
    return uploads.build_uploaded_catalogue(read_uploads(spark, data_dir))


def audit_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source ids that a join would drop, duplicate or match to another movie's poster."""
    return catalogue.audit_delivery(*read_tables(spark, data_dir, "movies", "links"))


def split_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source title into name and year using two rules, and flag whether they agree."""
    return catalogue.compare_year_rules(read_table(spark, data_dir, "movies"))


def extract_poster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first poster URL and the number of candidates from each scraped page."""
    return posters.extract_poster_candidates(read_table(spark, data_dir, "title_pages"))


def poster_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the title pages the scraper still needs to fetch, with the reason for each."""
    return posters.build_fetch_queue(
        *read_tables(spark, data_dir, "movies", "links", "title_pages")
    )


def backfill_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing posters from scraped pages and return all movies with a ``filled`` flag."""
    store = store_with(spark, data_dir, movies=True)
    links, pages = read_tables(spark, data_dir, "links", "title_pages")
    backfilled = poster_jobs.backfill_posters(store, links, pages).selectExpr(
        "id", "true AS filled"
    )
    return store.movies.read().join(backfilled, "id", "left").fillna({"filled": False})


def checkpoint_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a CSV snapshot of the stored movies, which avoids re-scraping posters."""
    snapshot = CsvSnapshot(spark)
    snapshot.write(read_table(spark, data_dir, "stored_movies").drop(*STATISTICS))
    return read_csv_snapshot(spark, snapshot.folder, CATALOGUE)
