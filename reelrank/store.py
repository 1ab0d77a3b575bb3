"""Tables maintained by the batch and streaming jobs, under one root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from reelrank.functions.ratings import RATING_KEY_COLUMNS
from reelrank.functions.times import day_number
from reelrank.operators.posters import best_posters
from reelrank.operators.ratings import latest_ratings
from reelrank.operators.requests import merge_bursts, request_totals
from reelrank.operators.uploads import LINE_KEY
from reelrank.sources import schemas
from reelrank.sources.table import CombineFunction, Table

# Spark reads up to 4,096 rows of a row group at once. Each row holds predictions for the whole
# catalogue, so row groups must be small for a batch to fit in a task's memory.
_LONG_LIST_WRITE_OPTIONS = {
    "parquet.block.size": str(2 * 1024**2),
    "compression": "zstd",
}


def new_run_id() -> str:
    """Generate a random ID for a run that is not meant to be resumed."""
    return f"run-{uuid4().hex[:12]}"


class Store:
    """All tables of one rating service. Each table's folder is created on its first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.params_file = f"{self.root}/model_params.csv"
        self.model_folder = f"{self.root}/model"
        self.candidate_folder = f"{self.root}/candidate_models"
        table = self._table
        sum_table = self._sums
        log_table = self._log

        # Serving tables for the web application. A rating's id encodes its user and movie, so
        # ratings are keyed on that pair, which is faster to join on.
        self.movies = table("movies", schemas.STORED_MOVIES, ["id"])
        self.ratings = table(
            "ratings", schemas.KEYED_RATINGS, RATING_KEY_COLUMNS, latest_ratings
        )
        self.predictions = table(
            "predictions", schemas.PREDICTIONS, ["id"], options=_LONG_LIST_WRITE_OPTIONS
        )
        self.recommendations = table(
            "recommendations", schemas.RECOMMENDATIONS, ["user_id"]
        )

        # Batch job state persisted between runs.
        self.enriched_movies = table("enriched_movies", schemas.CATALOGUE, ["id"])
        self.title_pages = table("title_pages", schemas.TITLE_PAGES)
        self.rating_totals = sum_table(
            "rating_totals", schemas.RATING_TOTALS, "movie_id"
        )
        self.refit_progress = table("refit_progress", schemas.REFIT_PROGRESS)
        self.model_comparisons = table("model_comparisons", schemas.MODEL_COMPARISONS)
        self.quarantine = table("quarantine", schemas.QUARANTINE, LINE_KEY)

        # Streaming output tables.
        self.uploaded_ratings = table("uploaded_ratings", schemas.UPLOADED_RATINGS)
        self.upload_ledger = sum_table(
            "upload_ledger", schemas.UPLOAD_LEDGER, "file_name"
        )
        self.feed_ledger = sum_table("feed_ledger", schemas.FEED_LEDGER, "received_on")
        self.daily_errors = sum_table(
            "daily_errors", schemas.DAILY_ERRORS, "received_on"
        )
        self.posters = table("posters", schemas.POSTERS, ["id"], best_posters)
        self.served_users = table(
            "served_users", schemas.SERVED_USERS, ["id"], request_totals
        )
        self.request_bursts = table(
            "request_bursts", schemas.BURSTS, ["user_ref"], merge_bursts
        )
        self.request_activity = table(
            "request_activity", schemas.REQUEST_ACTIVITY, ["request_id"]
        )
        self.hourly_votes = sum_table(
            "hourly_votes", schemas.HOURLY_VOTES, "movie_id", "hour_start"
        )
        self.untimely_ratings = table("untimely_ratings", schemas.RATING_FEED)

        # Streaming state used to detect rating updates and redelivered rows.
        self.starting_ratings = table("starting_ratings", schemas.RATINGS)
        received_at = unix_seconds("received_at")
        requested_at = unix_seconds("requested_at")
        self.scored_ratings_log = log_table(
            "scored_ratings_log", schemas.RATING_FEED, received_at
        )
        self.counted_votes_log = log_table(
            "counted_votes_log", schemas.RATINGS, col("rated_at")
        )
        self.served_requests_log = log_table(
            "served_requests_log", schemas.REFRESH_REQUESTS, requested_at
        )
        self.burst_requests_log = log_table(
            "burst_requests_log", schemas.REFRESH_REQUESTS, requested_at
        )
        self.matched_requests_log = log_table(
            "matched_requests_log", schemas.REFRESH_REQUESTS, requested_at
        )
        self.matched_votes_log = log_table(
            "matched_votes_log", schemas.VOTES, received_at
        )

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        combine: CombineFunction | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Table:
        """Return a table under this store's root; see ``Table`` for the arguments."""
        return Table(self.spark, f"{self.root}/{name}", schema, key, combine, options)

    def tables(self) -> dict[str, Table]:
        """Return the store's tables by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def _log(self, name: str, schema: str, epoch_seconds: Column) -> Table:
        """Return an append-only table partitioned by the UTC day of ``epoch_seconds``."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, part=day_number(epoch_seconds)
        )

    def _sums(self, name: str, schema: str, *key: str) -> Table:
        """Return a table that merges upserts by summing the non-key columns per key."""
        return self._table(name, schema, key, partial(_sum_by_key, key))


def _sum_by_key(key: Sequence[str], rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in rows.columns if name not in key)
    return rows.groupBy(*key).agg(*sum_exprs)
