"""Summary statistics for the rating matrix, its movies and its users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from reelrank.functions.aggregates import average_rating, exact_sum
from reelrank.functions.ratings import RATING_KEY_COLUMNS, id_as_string
from reelrank.functions.times import is_plausible_time, utc_day
from reelrank.functions.titles import parse_genres
from reelrank.operators.joins import join_aggregate, join_materialized
from reelrank.operators.ordering import LIST_LENGTH, top_per_group, with_running_total
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.sizes import count_ratings_by_side
from reelrank.sources.scratch import materialize

HALF_STARS = range(1, 11)
MIN_CHART_RATINGS = 20

# 2^15 HyperLogLog registers give a standard error of 0.6 %.
_SKETCH_BITS = 15


def compute_matrix_size(current_ratings: DataFrame) -> DataFrame:
    """Return one row with the rating matrix's shape; ``cells`` is the size of a full refresh."""
    ratings_per_user = when(col("side") == "user", col("rating_count"))
    ratings_per_movie = when(col("side") == "movie", col("rating_count"))
    num_cells = count(ratings_per_user) * count(ratings_per_movie)
    return count_ratings_by_side(current_ratings).agg(
        coalesce(F.sum(ratings_per_user), lit(0)).alias("rating_count"),
        count(ratings_per_user).alias("user_count"),
        count(ratings_per_movie).alias("movie_count"),
        num_cells.alias("cells"),
        try_divide(F.sum(ratings_per_user), num_cells).alias("density"),
        F.max(ratings_per_user).alias("max_per_user"),
        F.max(ratings_per_movie).alias("max_per_movie"),
    )


def compute_movie_distributions(current_ratings: DataFrame) -> DataFrame:
    """Compute each movie's half-star histogram, exact median and population standard deviation.

    All three are derived from the vote count per distinct rating. The running total is computed
    over sorted ranges, so even a movie with very many distinct ratings is not sent to one task.
    """
    rating, votes = col("rating"), col("votes")
    vote_counts = current_ratings.groupBy("movie_id", "rating").agg(
        count("*").alias("votes")
    )
    running_totals = with_running_total(vote_counts, "votes", "movie_id", "rating")
    movie_stats = running_totals.groupBy("movie_id").agg(
        F.min(col("running") - votes).alias("before"),
        F.sum(votes).alias("total"),
        (F.sum(rating * votes) / F.sum(votes)).alias("mean"),
    )
    joined = join_aggregate(running_totals, movie_stats, "movie_id")
    cumulative_counts = joined.withColumn("up_to", expr("running - before"))
    histogram = (
        expr(f"sum(if(floor(rating * 2) = {bucket}, votes, 0))")
        for bucket in HALF_STARS
    )
    lower_median = F.min(when(expr("up_to * 2 >= total"), rating))
    upper_median = F.min(when(expr("up_to * 2 > total"), rating))
    variance = F.sum(votes * F.pow(rating - col("mean"), 2)) / F.sum(votes)
    return cumulative_counts.groupBy("movie_id").agg(
        F.sum(votes).alias("num_of_ratings"),
        array(*histogram).alias("histogram"),
        ((lower_median + upper_median) / 2).alias("median_rating"),
        when(count("*") > 1, sqrt(variance)).otherwise(0.0).alias("spread"),
    )


def build_user_profiles(current_ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, average, range and latest rating time.

    ``expected_rating`` is what the user would average by giving each movie its mean rating.
    """
    current_ratings = materialize(current_ratings, "ratings")
    movie_means = current_ratings.groupBy("movie_id").agg(
        avg("rating").alias("movie_mean")
    )
    return (
        join_materialized(current_ratings, movie_means, "movie_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("num_of_ratings"),
            average_rating().alias("avg_rating"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
            avg("movie_mean").alias("expected_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def get_top_movies_by_genre(
    current_ratings: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
    min_ratings: int = MIN_CHART_RATINGS,
) -> DataFrame:
    """Return the top ``k`` stored movies per genre by mean rating.

    Movies with fewer than ``min_ratings`` ratings are excluded.
    """
    movie_stats = (
        current_ratings.groupBy("movie_id")
        .agg(
            count("*").alias("num_of_ratings"),
            average_rating().alias("avg_rating"),
            (exact_sum(col("rating")) / count("*")).alias("mean"),
        )
        .filter(col("num_of_ratings") >= min_ratings)
    )
    genres = movies.select(
        "id", "title", explode(parse_genres(col("genres"))).alias("genre")
    )
    candidates = movie_stats.join(genres, id_as_string("movie_id") == col("id"))
    order = [desc("mean"), desc("num_of_ratings"), "movie_id"]
    return top_per_group(candidates, "genre", order, k).select(
        "genre", "place", "movie_id", "title", "num_of_ratings", "avg_rating"
    )


def find_missing_movies(
    current_ratings: DataFrame, stored: DataFrame, deliverable: DataFrame
) -> DataFrame:
    """Return rated movies missing from the store, flagging those with an ``id`` in ``deliverable``."""
    movie_stats = current_ratings.groupBy("movie_id").agg(
        count("*").alias("num_of_ratings"),
        average_rating().alias("avg_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return (
        movie_stats.withColumn("id", id_as_string("movie_id"))
        .join(stored, "id", "left_anti")
        .join(deliverable.selectExpr("id", "true AS deliverable"), "id", "left")
        .fillna({"deliverable": False})
        .drop("id")
    )


def estimate_monthly_reach(raw_ratings: DataFrame) -> DataFrame:
    """Estimate the cumulative distinct users, movies and user-movie pairs for each UTC month.

    A single pass builds mergeable HyperLogLog sketches per month. There are at most 1,560
    plausible months, so the running union stays small regardless of the input size.
    """
    rated_at = col("rated_at")
    sketch_inputs = {
        "users_so_far": col("user_id"),
        "movies_so_far": col("movie_id"),
        "pairs_so_far": xxhash64(*RATING_KEY_COLUMNS),
    }
    sketches = (
        hll_sketch_agg(ids, _SKETCH_BITS).alias(name)
        for name, ids in sketch_inputs.items()
    )
    monthly_sketches = (
        filter_valid_ratings(raw_ratings)
        .filter(is_plausible_time(rated_at))
        .groupBy(trunc(utc_day(rated_at), "month").alias("month_start"))
        .agg(count("*").alias("row_count"), *sketches)
    )
    monthly_columns = ["month_start", "row_count", "active_users"]
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("month_start")
    )
    return (
        monthly_sketches.withColumn("active_users", hll_sketch_estimate("users_so_far"))
        .unpivot(monthly_columns, list(sketch_inputs), "kind", "sketch")
        .withColumn("estimate", hll_sketch_estimate(cumulative_sketch))
        .groupBy(monthly_columns)
        .pivot("kind", list(sketch_inputs))
        .max("estimate")
    )
