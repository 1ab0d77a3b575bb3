"""Distributed download of title pages on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.sources.schemas import TITLE_PAGES

TIMEOUT_SECONDS = 20

FetchFunction = Callable[[str], str | None]


def fetch_text(url: str) -> str | None:
    """Return the response body of a URL as text, or ``None`` if the request fails."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.read().decode(errors="replace")
    except (OSError, HTTPException, ValueError):
        return None


def download_pages(
    urls_df: DataFrame, max_connections: int, fetch: FetchFunction = fetch_text
) -> DataFrame:
    """Download each ``url``, at most ``max_connections`` at a time; failures have null ``html``."""

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                html = pa.array([fetch(url)], pa.string())
                fetched_at = datetime.now(UTC)
                yield pa.record_batch(
                    {"url": [url], "html": html, "fetched_at": [fetched_at]}
                )

    return (
        urls_df.select("url")
        .repartition(max_connections, "url")
        .mapInArrow(download_partition, TITLE_PAGES)
    )
