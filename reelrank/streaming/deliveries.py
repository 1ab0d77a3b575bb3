"""Streaming ingestion of file-based inputs: uploaded ratings and fetched title pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.posters import DEFAULT_SITE, MovieSite
from reelrank.operators.posters import get_latest_movie_posters
from reelrank.operators.uploads import (
    get_accepted_ratings,
    build_file_ledger,
    get_rejected_ratings,
)
from reelrank.store import Store
from reelrank.streaming.batches import start_stream


def ingest_rating_files(
    lines_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Route lines to ``uploaded_ratings`` or ``quarantine``, and update ``upload_ledger``."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        store.uploaded_ratings.upsert(get_accepted_ratings(batch_df), tag)
        store.quarantine.upsert(get_rejected_ratings(batch_df), tag)
        store.upload_ledger.upsert(
            build_file_ledger(batch_df, store.uploaded_ratings.written_by(tag)), tag
        )

    return start_stream(lines_df, store, "uploads", process_batch, interval)


def track_posters(
    pages_df: DataFrame,
    links_df: DataFrame,
    store: Store,
    site: MovieSite = DEFAULT_SITE,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each fetched movie's latest poster into ``store.posters``.

    A failed fetch never overwrites an existing poster.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        store.posters.upsert(get_latest_movie_posters(batch_df, links_df, site), tag)

    return start_stream(pages_df, store, "posters", process_batch, interval)
