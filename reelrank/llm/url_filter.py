"""Allow or block URLs: explicit rules first, then logistic regression on character n-grams.

Rows are processed with built-in Spark functions only. The model is a fixed-length vector embedded
in the query plan as a literal, so classification is a single scan with no join or shuffle.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelrank.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)
HASH_SLOTS = 1 << 16

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LBFGS_HISTORY_SIZE = 10
_GRADIENT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash slot, followed by the intercept.

    Positive weights increase the probability of blocking.
    """

    weights: np.ndarray

    def margin(self, features: Column) -> Column:
        """Return the log odds that a URL with these features should be blocked."""
        weights = _array_literal(self.weights, "double")
        total = aggregate(features, lit(0.0), lambda acc, slot: acc + weights[slot])
        return total * _feature_value(features) + float(self.weights[-1])


def train_url_model(
    examples: DataFrame,
    reg_param: float = 1e-4,
    max_iter: int = 25,
    max_examples: int = 200_000,
) -> UrlModel:
    """Fit a model to ``url`` and the boolean label ``blocked``, with L2 penalty ``reg_param``.

    Duplicates and rows with nulls are dropped. Larger inputs are sampled by hash down to
    ``max_examples`` rows. With no training examples, every URL scores 0.5.
    """
    sample = examples.select("url", "blocked").dropna().distinct()
    sample = sample.orderBy(xxhash64("url", "blocked"), "url", "blocked").limit(
        max_examples
    )
    featurized = sample.select(
        _features(*_host_and_path()).alias("features"),
        when(col("blocked"), 1.0).otherwise(-1.0).alias("sign"),
    )
    with scratch_scope(examples.sparkSession):
        train_df, slots = _compact_feature_indices(
            materialize(featurized, "url-examples")
        )
        count = max(train_df.count(), 1)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _loss_and_gradient(train_df, UrlModel(params))
            l2_gradient = reg_param * params
            return (
                loss / count + l2_gradient @ params / 2,
                gradient / count + l2_gradient,
            )

        weights = np.zeros(HASH_SLOTS + 1)
        weights[[*slots, HASH_SLOTS]] = _minimize(
            objective, np.zeros(len(slots) + 1), max_iter
        )
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The host follows the first ``://`` and has A-Z lower-cased; the path stops at ``?`` or ``#``.
    Both are empty if the ``url`` is null or has no ``://``.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to ``allow`` or ``block``.
    Rules also match subdomains. The longest match takes precedence, with ties broken by code point
    order. If no rule matches, ``rule`` is null and the URL is blocked when its ``score``, the
    predicted probability, exceeds ``threshold``.
    """
    host, path = _host_and_path()
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    featurized = parsed.withColumns(
        {
            "features": _features(col("host"), col("path")),
            "fit": _matching_rule(rules or {}),
        }
    )
    scored = featurized.withColumn("score", _logistic(model.margin(col("features"))))
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "score")


def _host_and_path() -> tuple[Column, Column]:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _matching_rule(rules: Mapping[str, str]) -> Column:
    cases = []
    for rule, verdict in sorted(
        rules.items(), key=lambda item: (-len(item[0]), item[0])
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"Rule {rule} must {ALLOW} or {BLOCK}, not {verdict}")
        host, slash, path = rule.partition("/")
        in_domain = (col("host") == host) | col("host").endswith(f".{host}")
        outcome = struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
        cases.append(when(in_domain & col("path").startswith(slash + path), outcome))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _features(host: Column, path: Column) -> Column:
    """Return the distinct hash slots of the URL's character n-grams.

    Host and path share one feature space, so weights learned from either apply to both.
    """
    ngrams = [
        # A lookahead finds overlapping n-grams in one pass, regardless of URL length.
        regexp_extract_all(_normalize_url_part(part), lit(f"(?=(.{{{length}}}))"))
        for part in (host, path)
        for length in GRAM_LENGTHS
    ]
    return array_distinct(
        transform(concat(*ngrams), lambda g: pmod(F.hash(g), HASH_SLOTS))
    )


def _normalize_url_part(part: Column) -> Column:
    """Lowercase the text and delimit each alphanumeric token with single spaces."""
    return regexp_replace(
        concat(lit(" "), lower(part), lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def _feature_value(features: Column) -> Column:
    """Return the per-feature value that gives the feature vector unit L2 norm."""
    return 1 / sqrt(greatest(size(features), lit(1)))


def _logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build an array from one constant-folded string; ``lit`` would make a JVM call per value."""
    serialized = ",".join(repr(value) if value else "0" for value in values.tolist())
    return split(lit(serialized), ",").cast(f"array<{element_type}>")


def _compact_feature_indices(examples: DataFrame) -> tuple[DataFrame, list[int]]:
    """Reindex features to only the slots in use, which keeps each iteration's query plan small.

    The training set is bounded, so it is coalesced to one partition to avoid a shuffle per
    iteration.
    """
    slots = sorted(
        slot for (slot,) in examples.select(explode("features")).distinct().collect()
    )
    indices = _array_literal(np.searchsorted(slots, np.arange(HASH_SLOTS)), "int")
    reindexed = examples.withColumn(
        "features", transform("features", lambda slot: indices[slot])
    )
    return materialize(reindexed, "url-examples").coalesce(1), slots


def _loss_and_gradient(
    examples: DataFrame, model: UrlModel
) -> tuple[float, np.ndarray]:
    """Sum the loss and gradient over all examples in one job, using an extra slot for the loss."""
    signed_margin = col("agreement")
    intercept_slot = len(model.weights) - 1
    scored = examples.withColumn(
        "agreement", col("sign") * model.margin(col("features"))
    )
    slope = -col("sign") * _logistic(-signed_margin)
    loss = greatest(-signed_margin, lit(0.0)) + log1p(exp(-F.abs(signed_margin)))
    feature_grads = array_repeat(
        slope * _feature_value(col("features")), size("features")
    )
    terms = scored.select(
        concat("features", lit([intercept_slot, intercept_slot + 1])).alias("slot"),
        concat(feature_grads, array(slope, loss)).alias("term"),
    )
    sums = np.zeros(intercept_slot + 2)
    by_slot = (
        terms.select(inline(arrays_zip("slot", "term"))).groupBy("slot").sum("term")
    )
    for slot, total in by_slot.collect():
        sums[slot] = total
    return sums[-1], sums[:-1]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize with L-BFGS, halving and retrying any step that does not reduce the objective."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        next_value, next_gradient = objective(params + step)
        if next_value >= value:
            step = step / 2
            continue
        history.append((step, next_gradient - gradient))
        params = params + step
        value = next_value
        gradient = next_gradient
        step = -_times_inverse_hessian(gradient, history)
    return params


def _times_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
