"""Source mixing matches reference targets and samples documents without size bias."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from reelrank.llm import plans
from reelrank.llm.mixing import MixSettings, cyclic_weights, mix_sources, plan_mixture
from tests.llm.corpus import split_words
from tests.support import collect_sorted_rows


def compute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name for name, weight in weights.items() if scale * weight > 2 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(scale * weights.pop(name), 2 * sizes[name])
    return targets


def test_source_sizes_are_within_tolerance_of_targets(spark, corpus, folder_with):
    result = plans.source_mixing(spark, folder_with(documents=corpus)).collect()
    input_rows = [
        (r["doc_id"], r["source"], len(split_words(r["text"])))
        for r in corpus.to_pylist()
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in result) == Counter(
        input_rows
    )
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for (_, source, size), count in Counter(input_rows).items():
        sizes[source] += size * count
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_targets(sizes)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in targets
    )


def test_deep_tree_sampling_is_on_budget_unbiased_and_partition_independent(frame_of):
    docs = frame_of(
        [(doc_id, "word " * (1, 5, 40)[doc_id % 3]) for doc_id in range(3000)]
    )
    settings = MixSettings(budget=1.3, fan_in=8)
    weights = cyclic_weights(docs)
    planned_rows = collect_sorted_rows(
        plan_mixture(docs, weights, settings).select("doc_id", "size", "copies")
    )
    copies_by_size = defaultdict(list)
    for _, size, num_copies in planned_rows:
        copies_by_size[size].append(num_copies)
    assert (
        abs(
            sum(size * sum(counts) for size, counts in copies_by_size.items())
            - 1.3 * 46_000
        )
        <= 20
    )
    assert [sum(counts) / 1000 for counts in copies_by_size.values()] == pytest.approx(
        [1.3] * 3, abs=0.05
    )
    repartitioned_df = plan_mixture(docs.repartition(5), weights, settings)
    assert (
        collect_sorted_rows(repartitioned_df.select("doc_id", "size", "copies"))
        == planned_rows
    )


def test_mixture_repeats_whole_rows_and_skips_unweighted_sources(frame_of):
    weighted_rows = [
        (1, "a b", "en", None),
        (1, "a b", "de", None),
        (None, None, None, None),
    ]
    docs = frame_of([*weighted_rows, (2, "c d e f", "en", "other")])
    weights = docs.filter("source IS NULL").select("source", lit(1).alias("weight"))
    assert collect_sorted_rows(mix_sources(docs, weights)) == collect_sorted_rows(
        frame_of(weighted_rows * 2)
    )


def test_heavily_duplicated_input_meets_target(frame_of):
    docs = frame_of([(7, "a b c")] * 9000)
    weights = cyclic_weights(docs)
    settings = MixSettings(budget=1.25)
    planned_df = plan_mixture(docs, weights, settings)
    assert collect_sorted_rows(planned_df.groupBy("copies").count()) == [
        (1, 6750),
        (2, 2250),
    ]
    assert mix_sources(docs, weights, settings).count() == 11_250
