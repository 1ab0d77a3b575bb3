"""Check repetition metrics against a Python reference and quality rules on synthetic text."""

from collections import Counter

import pyarrow.parquet as pq

from reelrank.llm import plans
from reelrank.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.corpus import generate_text, split_words
from tests.support import collect_sorted_rows


def get_covered_positions(words, ngram_size, with_first):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
    starts = [
        i
        for i, g in enumerate(ngrams)
        if counts[g] > 1 and (with_first or i > first_index[g])
    ]
    return {start + offset for start in starts for offset in range(ngram_size)}


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(get_covered_positions(words, 3, with_first=True))
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
        "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))),
        **{
            f"dup_{n}gram_chars": sum(
                len(words[i]) for i in get_covered_positions(words, n, with_first=False)
            )
            for n in QualityRules().max_dup_ngram_chars
        },
    }


def test_metrics_match_reference(spark, corpus, folder_with):
    result = plans.quality_rules(spark, folder_with(documents=corpus)).collect()
    expected = [
        reference_metrics(row["doc_id"], row["text"]) for row in corpus.to_pylist()
    ]
    actual = [tuple(row[name] for name in reference_metrics(0, "")) for row in result]
    assert Counter(actual) == Counter(tuple(row.values()) for row in expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_each_rule_rejects_with_expected_reason(frame_of):
    phrase = " ".join(f"word{n}" for n in range(15))
    cases = [
        (None, generate_text(0, 50)),
        ("too_short", generate_text(1, 49)),
        (None, f"{phrase} {generate_text(2, 30)} {phrase}".replace("word", "")),
        ("repeated_words", f"{phrase} {generate_text(3, 29)} {phrase}"),
        (
            "repeated_lines",
            "\n".join(f"{generate_text(n, 9)}\n{'z' * 60}" for n in range(9)),
        ),
        (
            "repeated_10grams",
            " ".join(f"{generate_text(n, 46)} {phrase}" for n in range(9)),
        ),
        ("symbols", generate_text(4, 80).replace(" ", " | ")),
    ]
    docs = frame_of([(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            assess_quality(docs).select("doc_id", "reason")
        )
    ]
    assert reasons == [reason for reason, _ in cases]
    assert collect_sorted_rows(filter_by_quality(docs)) == collect_sorted_rows(
        docs.filter("doc_id IN (0, 2)")
    )


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    assessed = plans.quality_rules(spark, medium_dir).filter("n_words >= 50").toArrow()
    joined_rows = assessed.join(labels, "doc_id", join_type="inner").to_pylist()
    assert sum(row["kept"] == row["quality"] for row in joined_rows) >= 0.99 * len(
        joined_rows
    )
