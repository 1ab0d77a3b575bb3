"""The matrix factorization model and its hyperparameters."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

DEFAULT_SEED = 12345
SIDES = ("user", "movie")


@dataclass(frozen=True, order=True)
class ModelParams:
    """Hyperparameters for alternating least squares (ALS).

    Attributes:
        factor_rank: Number of latent factors per vector.
        max_iter: Number of iterations; each updates both the user and movie factors.
        reg_param: L2 regularization strength, scaled by each vector's rating count.
    """

    factor_rank: int
    max_iter: int
    reg_param: float

    def __post_init__(self) -> None:
        if not all(
            value is not None and 0 < value < math.inf for value in astuple(self)
        ):
            raise ValueError(f"Model parameters must be positive and finite: {self}")


class Trial(NamedTuple):
    """Hyperparameters and floating-point precision for a fit run one iteration at a time."""

    factor_rank: int
    reg_param: float
    dtype: type = np.float64


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors, whose dot product is the predicted score for a pair.

    Attributes:
        users: ``user_id`` and ``features``. Fitted models also include each ``rating_count``.
        movies: The same columns, keyed by ``movie_id``. All vectors have the same length.
    """

    users: DataFrame
    movies: DataFrame

    def sides(self) -> DataFrame:
        """Union all vectors into one DataFrame keyed by ``side`` ('user' or 'movie') and ``id``."""
        users, movies = (
            vectors.select(lit(side).alias("side"), "*").withColumnRenamed(
                f"{side}_id", "id"
            )
            for side, vectors in zip(SIDES, (self.users, self.movies))
        )
        return users.unionByName(movies)


def vector_length(vectors: DataFrame) -> int:
    """Return the dimension of the ``features`` vectors, or 0 if the DataFrame is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 0
