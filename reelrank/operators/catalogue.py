"""Build the movie catalogue by joining incoming movies to their links, and audit that join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reelrank.functions.posters import DEFAULT_SITE, MovieSite, poster_or_unknown
from reelrank.functions.ratings import id_as_string
from reelrank.functions.titles import split_year_by_position, split_year
from reelrank.operators.joins import join_aggregate
from reelrank.operators.posters import get_latest_page_posters


def join_movie_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join movies to links, keeping the max (``title``, ``genres``) and ``imdbid`` per id.

    Both sides are deduplicated first, so conflicting versions of an id cannot fan out the join.
    """
    deduped_movies = movies.groupBy("id").agg(
        F.max(struct("title", "genres")).alias("version")
    )
    deduped_links = links.groupBy("id").agg(F.max("imdbid").alias("imdbid"))
    return deduped_movies.join(deduped_links, "id").select("id", "version.*", "imdbid")


def enriched_movies(
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    site: MovieSite = DEFAULT_SITE,
) -> DataFrame:
    """Convert incoming movies to the store's schema.

    The release year is split from the title, and the poster is taken from the latest page.
    """
    title, released = split_year(col("title"))
    return (
        join_movie_links(movies, links)
        .withColumn("url", site.page_url())
        .join(get_latest_page_posters(pages, site), "url", "left")
        .select(
            "id",
            title.alias("title"),
            "genres",
            released.alias("released"),
            poster_or_unknown(col("poster")).alias("poster_link"),
        )
    )


def filter_stored_movies(
    df: DataFrame, movies: DataFrame, id_column: str = "movie_id"
) -> DataFrame:
    """Keep the rows whose movie exists in the stored ``movies``."""
    return with_stored_title(df, movies, id_column).drop("title")


def with_stored_title(
    df: DataFrame, movies: DataFrame, id_column: str = "movie_id"
) -> DataFrame:
    """Add ``title`` from the stored ``movies``, dropping unmatched rows."""
    titles = movies.select(col("id").alias("stored_id"), "title")
    return df.join(titles, id_as_string(id_column) == col("stored_id")).drop(
        "stored_id"
    )


def compare_year_rules(movies: DataFrame) -> DataFrame:
    """Compare pattern-based and position-based year parsing for each distinct title."""
    title, released = split_year(col("raw_title"))
    sliced_title, year = split_year_by_position(col("raw_title"))
    return (
        movies.select("id", col("title").alias("raw_title"))
        .distinct()
        .withColumns(
            {
                "title": title,
                "released": released,
                "cut_title": sliced_title,
                "cut_year": year,
            }
        )
        .withColumn("agree", expr("title <=> cut_title AND released <=> cut_year"))
    )


def audit_delivery(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Find ids that an inner join would drop or fan out, or that share a page with another id."""
    links = links.filter("id IS NOT NULL")
    shared_pages = (
        links.groupBy("imdbid")
        .agg((F.min("id") < F.max("id")).alias("shares_page"))
        .filter("shares_page")
    )
    link_rows = join_aggregate(
        links.distinct(), shared_pages, "imdbid", "left"
    ).selectExpr("id", "true AS is_link", "shares_page")
    movie_rows = (
        movies.filter("id IS NOT NULL").distinct().selectExpr("id", "false AS is_link")
    )
    return (
        link_rows.unionByName(movie_rows, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("count_if(NOT is_link) AS movie_versions"),
            expr("count_if(is_link) AS link_versions"),
            expr("count_if(NOT is_link) * count_if(is_link) AS joined_rows"),
            expr("count_if(shares_page) > 0 AS shares_page"),
        )
        .filter("joined_rows != 1 OR shares_page")
    )
