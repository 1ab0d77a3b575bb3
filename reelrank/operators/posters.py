"""Extract poster URLs from crawled title pages.

Pages are by far the widest rows in the data. Every operator here extracts the poster during the
scan to avoid shuffling the page HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from reelrank.functions.posters import (
    DEFAULT_SITE,
    UNKNOWN_POSTER,
    MovieSite,
    poster_or_unknown,
)
from reelrank.operators.joins import join_aggregate, semi_join
from reelrank.sources.scratch import materialize


def extract_poster_candidates(
    pages: DataFrame, site: MovieSite = DEFAULT_SITE
) -> DataFrame:
    """Return the first poster URL and the number of distinct poster URLs in each page snapshot."""
    return pages.select("url", "fetched_at", site.all_posters().alias("found")).select(
        "url",
        "fetched_at",
        poster_or_unknown(get("found", 0)).alias("poster_link"),
        coalesce(array_size(array_distinct("found")), lit(0)).alias("candidates"),
    )


def get_latest_page_posters(
    pages: DataFrame, site: MovieSite = DEFAULT_SITE
) -> DataFrame:
    """Return the ``poster`` from the latest snapshot of each ``url``, or null if it has none.

    Timestamp ties are broken by the lexicographically greatest HTML. The HTML is compared only
    for the few pages whose tied snapshots have different posters.
    """
    snapshots = pages.select(
        "url",
        unix_micros("fetched_at").alias("instant"),
        site.first_poster().alias("poster"),
    )
    newest_first = (-col("instant")).alias("age")
    latest = materialize(
        snapshots.groupBy("url")
        .agg(
            F.max(struct("instant", "poster")).alias("highest"),
            F.min(struct(newest_first, "poster")).alias("lowest"),
        )
        .selectExpr(
            "url",
            "timestamp_micros(highest.instant) AS fetched_at",
            "highest.poster",
            "highest.poster <=> lowest.poster AS settled",
        ),
        "latest-captures",
    )
    conflicting_keys = latest.filter("NOT settled").select("url", "fetched_at")
    resolved_posters = (
        semi_join(pages, conflicting_keys)
        .groupBy("url")
        .agg(F.max("html").alias("html"))
        .select("url", site.first_poster().alias("poster"))
    )
    return (
        latest.filter("settled").select("url", "poster").unionByName(resolved_posters)
    )


def build_page_urls(links: DataFrame, site: MovieSite = DEFAULT_SITE) -> DataFrame:
    """Return the distinct, non-null pairs of movie ``id`` and page ``url``."""
    return links.select("id", site.page_url().alias("url")).dropna().distinct()


def best_posters(found: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest ``poster_link`` per key, the greatest on ties. Null timestamps rank last."""
    latest = F.max(struct("fetched_at", "poster_link"))
    return found.groupBy(key).agg(
        latest["poster_link"].alias("poster_link"),
        latest["fetched_at"].alias("fetched_at"),
    )


def get_latest_movie_posters(
    pages: DataFrame, links: DataFrame, site: MovieSite = DEFAULT_SITE
) -> DataFrame:
    """Return each crawled movie's latest poster across all its pages, with the fetch time.

    A later snapshot without a poster, such as an error page, does not overwrite an earlier poster.
    """
    posters = pages.select(
        "url", "fetched_at", site.first_poster().alias("poster")
    ).select(
        "url",
        poster_or_unknown(col("poster")).alias("poster_link"),
        when(isnotnull("poster"), col("fetched_at")).alias("fetched_at"),
    )
    return best_posters(
        join_aggregate(
            build_page_urls(links, site), best_posters(posters, "url"), "url"
        )
    )


def fill_missing_posters(
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    site: MovieSite = DEFAULT_SITE,
) -> DataFrame:
    """Backfill missing posters from crawled pages and return only the updated movies."""
    movies_without_poster = movies.filter(
        poster_or_unknown(col("poster_link")) == UNKNOWN_POSTER
    )
    posters = get_latest_movie_posters(pages, links, site).filter(
        "fetched_at IS NOT NULL"
    )
    return (
        movies_without_poster.drop("poster_link")
        .join(posters, "id")
        .select(movies.columns)
    )


def build_fetch_queue(
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    site: MovieSite = DEFAULT_SITE,
) -> DataFrame:
    """Return the page URLs of ``movies`` that have no poster in any snapshot, with the reason."""
    required_urls = (
        join_aggregate(
            build_page_urls(links, site), movies.select("id").distinct(), "id"
        )
        .groupBy("url")
        .agg(count("*").alias("movie_count"))
    )
    fetch_history = (
        pages.select(
            "url",
            "fetched_at",
            col("html").rlike(site.poster_pattern).alias("has_poster"),
            (col("html") != "").alias("has_html"),
        )
        .groupBy("url")
        .agg(
            bool_or("has_poster").alias("done"),
            bool_or("has_html").alias("has_html"),
            count_distinct("fetched_at").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    reason = (
        when(isnull("attempts"), "never_fetched")
        .when(col("has_html"), "no_poster")
        .otherwise("no_html")
    )
    return (
        required_urls.join(fetch_history, "url", "left")
        .filter("done IS NOT TRUE")
        .select(
            "url", reason.alias("reason"), "movie_count", "attempts", "last_fetched_at"
        )
        .fillna({"attempts": 0})
    )
