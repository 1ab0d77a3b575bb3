"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

A source upsampled to 1.4 times its word count contributes every document once, plus a second copy
with probability 0.4. With independent sampling, the deviation from the target would grow with the
square root of the source size. The pivotal method (Deville and Tillé, 1998) instead pairs two
documents and randomly transfers expected word count between them until one has an inclusion
probability of 0 or 1. This preserves each document's expectation and the pair's total. The
unresolved document is paired with the next, first within small groups and then up a tree of groups,
until one unresolved document remains per source.

Only built-in Spark functions are used, and the tree reduction shuffles word counts, never text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelrank.functions.shards import shard
from reelrank.limits import parts_needed
from reelrank.llm.columns import text_hash, word_count
from reelrank.llm.decisions import replicate_rows, resample_documents
from reelrank.operators.ordering import with_global_row_number
from reelrank.sources.scratch import materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixSettings:
    """Mixture size and sampling settings.

    Attributes:
        budget: Target word count as a multiple of the total input word count.
        max_copies: Maximum number of copies per document, which also caps each source's target.
        fan_in: Average number of documents per group in the tree reduction.
        seed: Random seed. The same seed and rows give the same mixture regardless of partitioning.
    """

    budget: float = 1.5
    max_copies: int = 2
    fan_in: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                f"Need budget >= 0, max_copies >= 1 and fan_in >= 2: {self}"
            )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_global_row_number(
        docs.select("source").distinct(), col("source").asc_nulls_last()
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([*map(float, cycle)])[cycle_index].alias("weight")
    )


def plan_mixture(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the number of ``copies`` of each input row to include in the mixture.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source, and sources without a
    positive weight get no copies. The budget is allocated in proportion to weight, and any excess
    over a source's ``max_copies`` cap is redistributed to the others. Each source deviates from its
    target by at most half the word count of one of its documents.

    The output also includes ``doc_id``, ``source``, ``size`` in words, and the source's
    ``source_size`` and ``target``. Copies are split as evenly as possible across rows with the same
    ID, source and text. Copy counts are rounded down for documents with no words.
    """
    rows = replicate_rows(_allocate_copies(docs, weights, settings), "repeats")
    copies_per_row = expr("(copies + copy) div repeats").alias("copies")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", copies_per_row
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample documents to the copy counts from ``plan_mixture``, leaving their contents intact."""
    allocations = _allocate_copies(docs, weights, settings)
    decisions = allocations.select(
        struct(*_DOCUMENT_KEY_COLUMNS).alias("key"), "repeats", "copies"
    )
    return resample_documents(docs, struct("doc_id", "source", text_hash()), decisions)


def _allocate_copies(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each distinct document's input count (``repeats``) and output count (``copies``)."""
    doc_sizes = docs.select("doc_id", "source", text_hash(), word_count().alias("size"))
    distinct_docs = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats")), "sizes"
    )
    distinct_docs = distinct_docs.withColumn("origin", struct("source"))
    targets = _compute_source_targets(distinct_docs, weights, settings)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "repeats"
    )
    sampling_hash = xxhash64(lit(settings.seed), *_DOCUMENT_KEY_COLUMNS)
    unresolved = distinct_docs.join(targets, "origin").select(
        sampling_hash.alias("lot"),
        *_DOCUMENT_KEY_COLUMNS,
        *("size", "repeats", "source_size", "target"),
        floor(expected_copies).alias("copies"),
        ((expected_copies - floor(expected_copies)) * col("size")).alias("mass"),
        shard(sampling_hash, col("groups")).alias("group"),
    )
    groups = targets.agg(F.max("groups")).first()[0] or 1
    return _round_hierarchically(unresolved, groups, settings.fan_in)


def _compute_source_targets(
    distinct_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's word count, target word count and number of leaf groups."""
    source_sizes = distinct_docs.groupBy("origin").agg(
        expr("sum(size * repeats)").alias("source_size"),
        ceil(count("*") / settings.fan_in).alias("groups"),
    )
    positive_weights = weights.filter("weight > 0").groupBy(
        struct("source").alias("origin")
    )
    weighted = source_sizes.join(
        positive_weights.agg(F.max("weight").cast("double").alias("weight")),
        "origin",
        "left",
    )
    sources = materialize(weighted.fillna({"weight": 0.0}), "sources")
    cap = col("source_size") * float(settings.max_copies)
    target = least(
        col("weight") * _words_per_weight(sources, cap, settings.budget), cap
    )
    return sources.select("origin", "source_size", "groups", target.alias("target"))


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute the words allocated per unit of weight using the water-filling algorithm.

    The rate increases until the uncapped sources use all of the budget left by the capped ones.
    """
    rate = 0.0
    while True:
        is_capped = col("weight") * rate > cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_rate = sources.agg(try_divide(remaining_budget, uncapped_weight)).first()[
            0
        ]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _round_hierarchically(unresolved: DataFrame, groups: int, fan_in: int) -> DataFrame:
    """Round each row's ``mass`` (expected words from an extra copy) to zero or one extra copy."""
    resolved: list[DataFrame] = []
    while True:
        rounded = materialize(
            _round_within_groups(unresolved, len(resolved)), "rounding"
        )
        resolved.append(rounded.filter(col("mass").isNull()))
        unresolved = rounded.filter(col("mass").isNotNull())
        if groups == 1:
            break
        unresolved = unresolved.withColumn("group", (col("group") / fan_in).cast("int"))
        groups = parts_needed(groups, fan_in)
    rounded_residuals = unresolved.withColumn(
        "copies", expr("copies + int(2 * mass > size)")
    )
    return reduce(DataFrame.unionByName, resolved, rounded_residuals)


def _round_within_groups(rows: DataFrame, level: int) -> DataFrame:
    """Resolve all but one row per group. Only the unresolved row keeps a non-null ``mass``."""
    members = col("members")
    grouped = rows.groupBy("source", "group").agg(
        sort_array(collect_list(struct(*rows.columns))).alias("members")
    )
    initial_state = _sampling_state(
        lit(0), members[0]["mass"], array().cast("array<int>")
    )
    candidate_indices = F.slice(sequence(lit(0), size(members)), 2, size(members) - 1)
    final_state = aggregate(
        candidate_indices,
        initial_state,
        lambda acc, idx: _pivotal_sampling_step(members, acc, idx, level),
    )
    # Zip the final state with the members so it is evaluated once per group, not once per row.
    zipped = arrays_zip(
        members, array_repeat(final_state, size(members)).alias("outcome")
    )
    exploded = grouped.select(posexplode(zipped).alias("place", "entry"))
    return (
        exploded.select("entry.members.*", "entry.outcome", "place")
        .withColumn(
            "copies", expr("copies + int(array_contains(outcome.taken, place))")
        )
        .withColumn("mass", expr("if(place = outcome.holder, outcome.mass, NULL)"))
        .select(rows.columns)
    )


def _sampling_state(pivot_idx: Column, mass: Column, selected: Column) -> Column:
    """Build the accumulator: the unresolved member's index, its mass, and the selected indices."""
    return struct(
        pivot_idx.alias("holder"), mass.alias("mass"), selected.alias("taken")
    )


def _pivotal_sampling_step(
    members: Column, state: Column, candidate_idx: Column, level: int
) -> Column:
    """Randomly transfer mass between two members, preserving the expected mass of each."""
    pivot_idx = state["holder"]
    selected = state["taken"]
    total_mass = state["mass"] + members[candidate_idx]["mass"]
    max_mass = least(total_mass, members[pivot_idx]["size"])
    min_mass = greatest(total_mass - members[candidate_idx]["size"], lit(0.0))
    uniform_draw = (
        shiftrightunsigned(xxhash64(members[candidate_idx]["lot"], lit(level)), 11)
        / 2.0**53
    )
    pivot_receives = uniform_draw * (max_mass - min_mass) < state["mass"] - min_mass

    def transfer_mass(to_idx: Column, from_idx: Column) -> Column:
        capacity = members[to_idx]["size"]
        updated_selected = when(capacity > 0, array_append(selected, to_idx)).otherwise(
            selected
        )
        overflow_state = _sampling_state(
            from_idx, total_mass - capacity, updated_selected
        )
        return when(total_mass >= capacity, overflow_state).otherwise(
            _sampling_state(to_idx, total_mass, selected)
        )

    return when(pivot_receives, transfer_mass(pivot_idx, candidate_idx)).otherwise(
        transfer_mass(candidate_idx, pivot_idx)
    )
