"""Load the movie catalogue and ratings into the store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, expr, lit

from reelrank.functions.posters import DEFAULT_SITE, MovieSite
from reelrank.functions.ratings import RATING_FIELDS, is_valid_rating
from reelrank.jobs.averages import AVERAGES_STEP, update_averages
from reelrank.operators.catalogue import enriched_movies
from reelrank.operators.ratings import build_keyed_ratings
from reelrank.operators.uploads import (
    get_accepted_ratings,
    get_rejected_lines,
    get_rejected_ratings,
)
from reelrank.sources.versions import make_step_tag
from reelrank.store import Store, new_run_id

INITIAL_LOAD = "initial-load"
MOVIES_STEP = "load-movies"

logger = logging.getLogger(__name__)


def load_movies(
    store: Store,
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    site: MovieSite = DEFAULT_SITE,
    run_id: str = "",
) -> None:
    """Upsert a catalogue batch into the movies table, with null rating statistics.

    The enriched batch is staged first so that a restart does not parse the pages again.
    """
    tag = make_step_tag(run_id or new_run_id(), MOVIES_STEP)
    if not store.enriched_movies.has(tag):
        store.enriched_movies.replace(enriched_movies(movies, links, pages, site), tag)
    staged_df = store.enriched_movies.written_by(tag)
    store.movies.upsert(
        staged_df.selectExpr(
            "*", "double(NULL) AS avg_rating", "int(NULL) AS num_of_ratings"
        ),
        tag,
    )


def load_ratings(
    store: Store, raw_df: DataFrame, replace: bool = False, run_id: str = ""
) -> int:
    """Upsert raw ratings into the ratings table, or overwrite it; return the invalid row count.

    An upsert never replaces a newer rating with an older one, so batches may arrive out of order
    or more than once. Columns beyond the four rating fields are also stored.
    """
    write = store.ratings.replace if replace else store.ratings.upsert
    tag = make_step_tag(
        run_id or new_run_id(), "replace-ratings" if replace else "load-ratings"
    )
    is_resumed = store.ratings.has(tag)
    observation = Observation()
    invalid_metric = count_if(~is_valid_rating()).alias("invalid")
    write(build_keyed_ratings(raw_df.observe(observation, invalid_metric)), tag)
    # The metric is collected during the write, unless that is skipped or Spark prunes it as empty.
    was_observed = not is_resumed and not store.ratings.written_by(tag).isEmpty()
    invalid_count = (
        observation.get if was_observed else raw_df.agg(invalid_metric).first()
    )["invalid"]
    logger.info("Kept %d invalid rows out of the ratings table", invalid_count)
    return invalid_count


def initial_load(
    store: Store,
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    ratings: DataFrame,
    site: MovieSite = DEFAULT_SITE,
) -> DataFrame:
    """Populate an empty store with movies, ratings and averages; return row counts per stage.

    Rerunning resumes an interrupted load and leaves a completed one unchanged.

    Raises:
        FileExistsError: If the load is incomplete and other jobs have written movies or ratings.
    """
    movies_tag, ratings_tag, averages_tag = (
        make_step_tag(INITIAL_LOAD, step)
        for step in (MOVIES_STEP, "ratings", AVERAGES_STEP)
    )
    in_use = any(table.version(INITIAL_LOAD) for table in (store.movies, store.ratings))
    if in_use and not store.movies.has(averages_tag):
        raise FileExistsError(
            f"{store.root} is in use; load movies and ratings into it instead"
        )
    load_movies(store, movies, links, pages, site, INITIAL_LOAD)
    store.ratings.replace(build_keyed_ratings(ratings), ratings_tag)
    current_ratings = store.ratings.written_by(ratings_tag)
    update_averages(store, current_ratings, INITIAL_LOAD)
    return (
        _stage_report("movies", movies, store.movies.written_by(movies_tag))
        .union(_stage_report("ratings", ratings, current_ratings))
        .union(
            _stage_report(
                "averages", current_ratings, store.movies.written_by(averages_tag)
            )
        )
    )


def read_uploaded_ratings(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid lines of uploaded ratings files as typed rows, and the rejected count."""
    rejected_count = get_rejected_ratings(lines).count()
    logger.info("Rejected %d lines of the uploaded ratings files", rejected_count)
    return get_accepted_ratings(lines), rejected_count


def quarantine_uploads(store: Store, lines: DataFrame) -> None:
    """Upsert the rejected lines of uploaded files into the quarantine table, without duplicates."""
    store.quarantine.upsert(get_rejected_lines(lines))


def load_uploads(store: Store, lines: DataFrame) -> None:
    """Upsert the valid lines of uploaded ratings files and quarantine all rejected lines."""
    quarantine_uploads(store, lines)
    store.ratings.upsert(
        build_keyed_ratings(get_accepted_ratings(lines).select(RATING_FIELDS))
    )


def _stage_report(stage: str, input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    flagged_df = input_df.selectExpr("true AS was_read").union(
        output_df.selectExpr("false")
    )
    return flagged_df.agg(
        lit(stage).alias("stage"),
        expr("count_if(was_read) AS rows_read"),
        expr("count_if(NOT was_read) AS rows_written"),
    )
