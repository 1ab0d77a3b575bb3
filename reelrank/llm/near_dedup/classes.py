"""Group near-duplicate documents into classes and keep one representative per class."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    struct,
)

from reelrank.llm.arrays import sliced_udf
from reelrank.llm.columns import sanitized_text, row_key
from reelrank.llm.decisions import resample_documents, join_decisions
from reelrank.llm.near_dedup.buckets import find_duplicate_roots, filter_shared_buckets
from reelrank.llm.near_dedup.sketches import (
    SKETCH_SCHEMA,
    NearSettings,
    pack_words,
    sketch_texts,
)
from reelrank.operators.graphs import with_root
from reelrank.operators.joins import join_aggregate
from reelrank.sources.scratch import materialize


def near_duplicate_classes(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for every input row.

    A class is a connected component of near-duplicate pairs, as defined by ``NearSettings``. Its id
    is its smallest ``doc_id``, and that document is kept. Null ids sort last, and ties are broken
    by text hash. Duplicate rows count toward the class size and get identical results. All texts
    with no words, including nulls, form a single class.
    """
    members = _assign_classes(docs, settings)
    return join_aggregate(members, _summarize_classes(members), "root").selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id", "class_size", "key = keeper AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Return each class's representative row unchanged, exactly once even if it is duplicated."""
    members = _assign_classes(docs, settings)
    representatives = _summarize_classes(members).select(col("keeper").alias("key"))
    row_counts = (
        join_aggregate(members, representatives, "key", "semi").groupBy("key").count()
    )
    decisions = materialize(
        row_counts.selectExpr("key", "count AS repeats", "1 AS copies"), "keepers"
    )
    return resample_documents(docs, row_key(), decisions)


def _assign_classes(docs: DataFrame, settings: NearSettings) -> DataFrame:
    """Map each row's ``key`` to the ``root`` of its class.

    Exact duplicates are collapsed into one node before any comparison. Packed word hashes are
    computed only for texts that share a bucket with another text.
    """
    sketch = sliced_udf(partial(sketch_texts, settings=settings), SKETCH_SCHEMA)(
        sanitized_text()
    )
    sketched = docs.select(row_key().alias("key"), sketch.alias("sketch"))
    sketches = materialize(sketched.select("key", "sketch.*"), "sketches")
    deduplicated = sketches.dropDuplicates(["digest"]).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize(deduplicated, "distinct-texts")
    memberships = filter_shared_buckets(
        nodes.select(explode("buckets").alias("bucket"), "node", "size")
    )

    candidates = nodes.join(
        memberships.select("node").distinct(), "node", "semi"
    ).select("key", "node")
    texts = join_decisions(
        docs.select("doc_id", "text"), row_key(), candidates, "inner"
    )
    packed = sliced_udf(pack_words, "binary")(sanitized_text()).alias("words")
    words = materialize(
        texts.select("node", "row.text").select("node", packed).distinct(), "words"
    )

    roots = find_duplicate_roots(memberships, words, settings)
    digest_roots = with_root(nodes.select("digest", "node"), roots)
    members = sketches.select("key", "digest").join(digest_roots, "digest")
    return materialize(members.select("key", "root"), "class-members")


def _summarize_classes(members: DataFrame) -> DataFrame:
    """Return the representative's key (``keeper``) and the ``class_size`` for each ``root``."""
    sort_key = struct(col("key.doc_id").isNull(), "key")
    return members.groupBy("root").agg(
        min_by("key", sort_key).alias("keeper"), count("*").alias("class_size")
    )
