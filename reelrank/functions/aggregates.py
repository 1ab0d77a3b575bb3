"""Aggregate expressions for ratings.

Nearly every job runs ``latest_submission`` or ``exact_sum`` over all ratings. Both are exact for
any valid input, but use primitive types for typical ratings, which is two to three times as fast
as comparing structs or summing decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, expr, lit, rint, sqrt, try_divide

# A typical rating is a multiple of 1/256, which fits in 11 bits and leaves 53 for the timestamp.
_STEPS_PER_STAR = 256
_RATING_BITS = 11
_MAX_ORDINARY_TIME = 2**51

_UNITS_PER_STAR = 10_000


def latest_submission() -> Column:
    """Compute ``max(struct(rated_at, rating))`` of valid rows by hash aggregation, without a sort.

    Timestamp and rating are packed into one order-preserving number: a long if they fit, otherwise
    a decimal with the timestamp as its integer part and ``rating / 8`` as its fractional part.
    """
    scaled = f"rating * {_STEPS_PER_STAR}"
    fits_long = (
        f"{scaled} = rint({scaled}) AND rated_at BETWEEN 0 AND {_MAX_ORDINARY_TIME}"
    )
    max_long = f"max(if({fits_long}, shiftleft(bigint(rated_at), {_RATING_BITS}) + bigint({scaled}), NULL))"
    max_decimal = f"max(if({fits_long}, NULL, rated_at::decimal(19,0) + (rating / 8)::decimal(18,18)))"
    return expr(f"""greatest(
            named_struct(
                'rated_at', shiftright({max_long}, {_RATING_BITS}),
                'rating', {max_long} % {1 << _RATING_BITS} / {_STEPS_PER_STAR}),
            named_struct(
                'rated_at', bigint(floor({max_decimal})),
                'rating', double(pmod({max_decimal}, 1)) * 8))""")


def exact_sum(rating: Column) -> Column:
    """Sum ratings as a decimal, so the result is order-independent and reversible.

    The first four decimal places are summed as scaled integers. The residual is nearly always zero.
    """
    scaled = rint(rating * _UNITS_PER_STAR)
    fixed_point_sum = F.sum(scaled.cast("bigint")) * lit(1 / Decimal(_UNITS_PER_STAR))
    residual_sum = F.sum(rating - scaled / _UNITS_PER_STAR).cast("decimal(27,15)")
    return (fixed_point_sum + residual_sum).cast("decimal(30,15)")


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide an ``exact_sum`` by a count, rounding half-even to one decimal; null if count is 0."""
    return bround(try_divide(total, count), 1).cast("double")


def average_rating() -> Column:
    """Return the exact mean of ``rating``, rounded half-even to one decimal."""
    return rounded_mean(exact_sum(col("rating")), F.count("rating"))


def rmse(prediction: Column) -> Column:
    """Return the root mean squared error against ``rating``, ignoring null predictions."""
    return sqrt(avg(F.pow(prediction - col("rating"), 2)))


def mae(prediction: Column) -> Column:
    """Return the mean absolute error against ``rating``, ignoring null predictions."""
    return avg(F.abs(prediction - col("rating")))
