"""Map stream names to their streaming queries and input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.posters import MovieSite
from reelrank.sources.inputs import read_csv_or_parquet, stream_table
from reelrank.sources.models import load_extended_model
from reelrank.store import Store
from reelrank.streaming import deliveries, ratings, requests

STREAMS = (
    "ratings",
    "averages",
    "errors",
    "hourly-votes",
    "refresh",
    "bursts",
    "activity",
    "uploads",
    "posters",
)


def start_named_stream(
    name: str,
    store: Store,
    folder: str,
    site: MovieSite,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start one of ``STREAMS`` on the tables in ``folder``, using the store's model for scoring."""
    read_stream = partial(
        stream_table, store.spark, folder, files_per_batch=files_per_batch
    )
    read_ratings = partial(read_stream, "rating_feed")
    read_requests = partial(read_stream, "refresh_requests")
    get_model = partial(load_extended_model, store.spark, store.model_folder)
    match name:
        case "ratings":
            return [ratings.upsert_ratings(read_ratings(), store, interval)]
        case "averages":
            return [ratings.update_averages(read_ratings(), store, interval)]
        case "errors":
            return [
                ratings.track_prediction_errors(
                    read_ratings(), get_model(), store, interval
                )
            ]
        case "hourly-votes":
            return [
                ratings.count_hourly_votes(read_ratings(), store, interval),
                ratings.quarantine_untimely_ratings(read_ratings(), store, interval),
            ]
        case "refresh":
            return [
                requests.serve_requests(read_requests(), get_model(), store, interval)
            ]
        case "bursts":
            return [requests.track_bursts(read_requests(), store, interval)]
        case "activity":
            return [
                requests.match_ratings(read_requests(), read_ratings(), store, interval)
            ]
        case "uploads":
            return [
                deliveries.ingest_rating_files(
                    read_stream("upload_lines"), store, interval
                )
            ]
        case "posters":
            links = read_csv_or_parquet(store.spark, folder, "links")
            return [
                deliveries.track_posters(
                    read_stream("title_pages"), links, store, site, interval
                )
            ]
    raise ValueError(f"There is no stream named {name!r}")
