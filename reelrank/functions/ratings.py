"""The rating scale and expressions for rating validation, keys, rounding and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    isnan,
    least,
    lit,
    rint,
    when,
)

# The range of ratings that the web application accepts and displays.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Ratings at or above this threshold count as likes.
MIN_LIKED_RATING = 4.0

RATING_KEY_COLUMNS = ["user_id", "movie_id"]
RATING_FIELDS = [*RATING_KEY_COLUMNS, "rating", "rated_at"]


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a value is within the rating range. False for NaN and infinities."""
    return rating.between(MIN_RATING, MAX_RATING)


def is_complete() -> Column:
    """Check whether all four rating fields are non-null."""
    return expr(" AND ".join(f"{col_name} IS NOT NULL" for col_name in RATING_FIELDS))


def is_valid_rating() -> Column:
    """Check whether a row is complete and its rating is in range. Never null."""
    return is_complete() & is_in_rating_range(col("rating"))


def id_as_string(col_name: str) -> Column:
    """Cast a numeric id to a decimal string for comparison with string ids.

    Spark would implicitly cast the string instead: '042' would match 42, and 'tmp-42' would fail.
    """
    return col(col_name).cast("string")


def id_as_long(col_name: str) -> Column:
    """Parse a string id as a long; null unless it round-trips through ``id_as_string``."""
    numeric_id = col(col_name).try_cast("bigint")
    return when(numeric_id.cast("string") == col(col_name), numeric_id)


def rating_id() -> Column:
    """Build the rating key, ``<user_id>-<movie_id>``."""
    return concat(id_as_string("user_id"), lit("-"), id_as_string("movie_id"))


def round_to_one_decimal(score: Column) -> Column:
    """Cast a score to double and round it half-even to one decimal.

    ``rint`` is a machine instruction, whereas ``bround`` allocates a BigDecimal for every value.
    """
    return rint(score.cast("double") * 10) / 10


def is_number(score: Column) -> Column:
    """Check whether a score is neither null nor NaN."""
    return score.isNotNull() & ~isnan(score)


def shown_rating(score: Column) -> Column:
    """Round a score to one decimal and clamp it to the scale for display; null for null or NaN."""
    clamped = least(
        greatest(round_to_one_decimal(score), lit(MIN_RATING)), lit(MAX_RATING)
    )
    return when(is_number(score), clamped)


def cold_start_status(
    is_known_user: Column, is_known_movie: Column, warm_status: str = "scored"
) -> Column:
    """Return ``warm_status`` if the model has both user and movie, else the cold-start type."""
    return (
        when(is_known_user & is_known_movie, warm_status)
        .when(is_known_movie, "cold_user")
        .when(is_known_user, "cold_movie")
        .otherwise("cold_both")
    )
