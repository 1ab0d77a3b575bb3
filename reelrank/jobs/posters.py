"""Backfill missing posters for stored movies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.functions.posters import DEFAULT_SITE, MovieSite
from reelrank.functions.shards import shard
from reelrank.limits import parts_needed
from reelrank.operators.posters import build_fetch_queue, fill_missing_posters
from reelrank.sources.downloads import FetchFunction, download_pages, fetch_text
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.store import Store, new_run_id

DEFAULT_CONNECTIONS = 8
PAGES_PER_CONNECTION_AND_WRITE = 500


def backfill_posters(
    store: Store, links: DataFrame, pages: DataFrame, site: MovieSite = DEFAULT_SITE
) -> DataFrame:
    """Fill missing posters from downloaded pages, then upsert and return only the changed rows."""
    run_id = new_run_id()
    store.movies.upsert(
        fill_missing_posters(store.movies.read(), links, pages, site), run_id
    )
    return store.movies.written_by(run_id)


def scrape_posters(
    store: Store,
    movies: DataFrame,
    links: DataFrame,
    site: MovieSite = DEFAULT_SITE,
    connections: int = DEFAULT_CONNECTIONS,
    fetch: FetchFunction = fetch_text,
) -> DataFrame:
    """Download pages that still lack a poster, run the backfill and return the updated movies.

    Pages are committed in batches as they are downloaded. After a failure, the next call resumes
    with the remaining pages, including those that could not be fetched.
    """
    with scratch_scope(store.spark):
        queue = materialize(
            build_fetch_queue(movies, links, store.title_pages.read(), site), "queue"
        )
        num_batches = parts_needed(
            queue.count(), connections * PAGES_PER_CONNECTION_AND_WRITE
        )
        for batch_index in range(num_batches):
            urls = queue.filter(shard("url", num_batches) == batch_index)
            store.title_pages.upsert(download_pages(urls, connections, fetch))
    return backfill_posters(store, links, store.title_pages.read(), site)
