"""Build top-k movie recommendations for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from reelrank.functions.ratings import RATING_KEY_COLUMNS
from reelrank.model import FactorModel
from reelrank.operators.catalogue import filter_stored_movies, with_stored_title
from reelrank.operators.matrix.approximate import approximate_matches
from reelrank.operators.matrix.tiles import as_vectors
from reelrank.operators.ordering import (
    LIST_LENGTH,
    top_per_group,
    with_global_row_number,
)
from reelrank.operators.scoring import with_predicted_rating, get_top_movies
from reelrank.sources.scratch import materialize


def get_top_unseen_movies(
    model: FactorModel, seen: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` stored movies by score, excluding those they have rated."""
    catalogue_model = FactorModel(
        model.users, filter_stored_movies(model.movies, movies)
    )
    return with_predicted_rating(
        with_stored_title(get_top_movies(catalogue_model, k, seen), movies)
    )


def get_approx_top_movies(
    model: FactorModel, k: int = LIST_LENGTH, recall: float = 0.97
) -> DataFrame:
    """Approximate ``get_top_movies`` by scoring each user against a subset of the catalogue."""
    users = as_vectors(model.users, "user_id")
    movies = as_vectors(model.movies, "movie_id")
    matches = approximate_matches(users, movies, k, recall)
    return matches.toDF("user_id", "place", "movie_id", "score")


def recommend_popular_for_new_users(
    valid_ratings: DataFrame,
    known_users: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the ``k`` most rated, unseen stored movies for each rater not in ``known_users``.

    A user who has rated n of the ranked movies needs only the top n + k as candidates. The cost
    therefore scales with the ratings rather than users times movies, and no list is truncated.
    """
    pairs = valid_ratings.select(RATING_KEY_COLUMNS).distinct()
    rater_counts = pairs.groupBy("movie_id").agg(count("*").alias("raters"))
    ranked_movies = with_global_row_number(
        with_stored_title(rater_counts, movies), desc("raters"), "movie_id"
    )
    movie_ranks = ranked_movies.select("movie_id", "position")
    new_user_pairs = pairs.join(known_users, "user_id", "left_anti")
    already_rated = materialize(
        new_user_pairs.join(movie_ranks, "movie_id", "left"), "new-users"
    )
    candidates = (
        already_rated.groupBy("user_id")
        .agg((count("position") + k).alias("depth"))
        .selectExpr("user_id", "explode(sequence(1, depth)) AS position")
        .join(already_rated, ["user_id", "position"], "left_anti")
    )
    return (
        top_per_group(candidates, "user_id", ["position"], k)
        .join(ranked_movies, "position")
        .select("user_id", "place", "movie_id", "title", "raters")
    )
