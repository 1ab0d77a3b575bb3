"""Arithmetic on factor vectors stored in array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    lit,
    size,
    sqrt,
    zip_with,
)


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns; null if either is null.

    The sum is unrolled because higher-order functions do not support whole-stage codegen.
    """
    terms = (
        f" + double({left}[{index}]) * double({right}[{index}])"
        for index in range(length)
    )
    return expr(f"if({left} IS NULL OR {right} IS NULL, NULL, 0D{''.join(terms)})")


def norm(vector: Column) -> Column:
    """Return the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def l2_normalize(vector: Column) -> Column:
    """Scale a non-zero vector to unit length.

    The norm is repeated into an array because the lambda would recompute it for every element.
    """
    return zip_with(
        vector, array_repeat(norm(vector), size(vector)), lambda x, n: x / n
    )
