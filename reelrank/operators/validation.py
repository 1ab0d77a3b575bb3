"""Hyperparameter tuning: grid search with cross-validation, and learning curves."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import batched, product
from statistics import fmean

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide

from reelrank.limits import Limits, parts_needed
from reelrank.model import DEFAULT_SEED, ModelParams, Trial
from reelrank.operators.als.blocks import RatingBlocks
from reelrank.operators.als.fit import Fit
from reelrank.session import overridden
from reelrank.sources.scratch import materialize, scratch_scope

CURVE_ITERATIONS = 25
PARALLEL_FOLDS = 3

# Single precision halves shuffle size, and is safe once regularization dominates rounding error.
_SINGLE_PRECISION_FROM = 0.01
# An iteration's shuffle files are never reused, and accumulate if left to garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter search grid, with 5 x 5 x 5 combinations by default."""

    factor_ranks: Sequence[int] = (10, 20, 30, 40, 50)
    max_iters: Sequence[int] = (5, 10, 15, 20, 25)
    reg_params: Sequence[float] = (0.1, 0.25, 0.5, 1.0, 1.5)

    def __post_init__(self) -> None:
        if not self.combinations():
            raise ValueError("The grid needs at least one value for each parameter")

    def combinations(self) -> list[ModelParams]:
        """Return the distinct parameter combinations in ascending order."""
        values = product(self.factor_ranks, self.max_iters, map(float, self.reg_params))
        return sorted({ModelParams(*combination) for combination in values})

    def trials(self) -> list[Trial]:
        """Return one trial per rank and ``reg_param``; the longest fit covers all ``max_iters``."""
        rank_reg_pairs = sorted(
            {(params.factor_rank, params.reg_param) for params in self.combinations()}
        )
        return [
            Trial(
                rank,
                reg_param,
                np.float32 if reg_param >= _SINGLE_PRECISION_FROM else np.float64,
            )
            for rank, reg_param in rank_reg_pairs
        ]


DEFAULT_GRID = ParamGrid()


def cross_validate(
    training: DataFrame,
    grid: ParamGrid,
    num_folds: int,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FOLDS,
) -> dict[ModelParams, float | None]:
    """Return each combination's RMSE on the held-out ``fold``, averaged across folds.

    The default grid takes 75 trials instead of 375 fits, and the trials of a fold share the cached
    ratings and every shuffle. Up to ``parallelism`` folds run concurrently. Folds with only
    cold-start ratings are excluded from the average, which is ``None`` if no folds remain.

    ``training`` is read several times, so it should be materialized.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    spark = training.sparkSession
    cores_per_fold = parts_needed(
        spark.sparkContext.defaultParallelism, min(num_folds, parallelism)
    )

    @inheritable_thread_target(spark)
    def evaluate_fold(fold: int) -> dict[ModelParams, float]:
        ratings = training.withColumn("is_train", col("fold") != fold)
        with scratch_scope(spark), RatingBlocks(
            ratings, cores_per_fold, long_tasks=True
        ) as blocks:
            return (
                _compute_holdout_errors(blocks, grid, seed)
                if blocks.sizes.ratings
                else {}
            )

    with overridden(spark, _SHUFFLE_CLEANUP_CONF), ThreadPoolExecutor(
        parallelism
    ) as pool:
        fold_errors = [
            errors for errors in pool.map(evaluate_fold, range(num_folds)) if errors
        ]
    return {
        params: fmean(errors[params] for errors in fold_errors) if fold_errors else None
        for params in grid.combinations()
    }


def compute_learning_curve(
    split: DataFrame,
    params: ModelParams,
    iterations: int = CURVE_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the ``is_train`` rows and return the loss, train RMSE and test RMSE per iteration."""
    loss = F.sum("train_error") + params.reg_param * F.sum("squared_lengths")
    with RatingBlocks(materialize(split, "split")) as blocks:
        initial_fit = Fit(
            blocks, [Trial(params.factor_rank, params.reg_param)]
        ).start_at_random(seed)
        iteration_errors = [
            fit.errors().withColumn("round_no", lit(iteration))
            for iteration, fit in initial_fit.iterations(iterations)
        ]
        history = (
            reduce(DataFrame.union, iteration_errors)
            .groupBy("round_no")
            .agg(
                try_divide(loss, F.sum("train_count")).alias("loss"),
                _rmse("train").alias("train_rmse"),
                _rmse("test").alias("test_rmse"),
                F.sum("test_count").alias("test_pairs"),
            )
        )
        return materialize(history, "history")


def _compute_holdout_errors(
    blocks: RatingBlocks, grid: ParamGrid, seed: int
) -> dict[ModelParams, float]:
    """Compute holdout RMSEs, batching trials so their movie factors fit the broadcast limit."""
    values_per_trial = blocks.sizes.movies * max(grid.factor_ranks)
    batch_size = max(1, Limits.of(blocks.spark).broadcast_values // values_per_trial)
    errors = {}
    for trials in batched(grid.trials(), batch_size):
        for iteration, fit in (
            Fit(blocks, trials).start_at_random(seed).iterations(max(grid.max_iters))
        ):
            if iteration in grid.max_iters:
                rmse_by_trial = (
                    fit.errors()
                    .groupBy("trial")
                    .agg(_rmse("test").alias("rmse"))
                    .dropna()
                )
                for trial_index, rmse in rmse_by_trial.collect():
                    trial = trials[trial_index]
                    errors[
                        ModelParams(trial.factor_rank, iteration, trial.reg_param)
                    ] = rmse
    return errors


def _rmse(split_name: str) -> Column:
    return sqrt(try_divide(F.sum(f"{split_name}_error"), F.sum(f"{split_name}_count")))
