"""Deduplicate lines across documents using an index that supports inserts and deletes.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lower-cased. If a key has at least
``min_length`` code points and appears in two or more documents, it is kept only in its *owner*, the
document with the smallest ``doc_id``. Keys are shuffled as 128-bit digests, so each text is
shuffled only once.

Rows with the same ``doc_id`` count as one document. Rows with a null ID are not indexed or modified.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reelrank.functions.shards import explode_shards, shard
from reelrank.limits import parts_needed
from reelrank.llm.arrays import as_struct, sliced_udf
from reelrank.llm.columns import sanitized_text
from reelrank.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from reelrank.llm.decisions import join_decisions
from reelrank.sources.scratch import materialize

_TABLES = ("holders", "shared", "filters")
_LOAD_WHEN_BUILT, _LOAD_TO_REBUILD = 0.5, 0.9


@dataclass(frozen=True)
class LineSettings:
    """Line deduplication settings. Only ``min_length`` affects results.

    Attributes:
        min_length: Minimum key length in code points. Shorter keys are never deduplicated.
        buckets: Number of buckets per cuckoo filter shard. Must be a power of two.
        task_probes: Average number of keys probed against each replica of a shard.
    """

    min_length: int = 10
    buckets: int = 1 << 13
    task_probes: int = 50_000

    def __post_init__(self) -> None:
        if self.buckets.bit_count() != 1:
            raise ValueError(f"buckets must be a power of two, not {self.buckets}")


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from line keys to documents. Updates return a new index.

    An update rewrites ``shared`` but only scans ``holders``, which is by far the largest table.
    Inserts and deletes accumulate as deltas until ``save`` compacts them, so save and reload the
    index periodically.

    Attributes:
        holders: Postings table with one row per distinct (``key``, ``doc_id``) pair.
        shared: Each ``key`` with two or more ``references``, and its ``owner``.
        filters: One cuckoo ``filter`` of shared keys per ``shard``. Most lines are not shared, so
            the filter prunes them before the join with ``shared``.
    """

    holders: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int
    settings: LineSettings

    @classmethod
    def build(
        cls, docs: DataFrame, settings: LineSettings = LineSettings()
    ) -> LineIndex:
        """Build an index from documents. An unsaved index is lost when the application ends."""
        postings = materialize(_build_postings(docs, settings), "line-holders")
        return cls._filtered(
            postings, materialize(_find_shared_keys(postings), "shared-lines"), settings
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load an index written by ``save``."""
        saved = spark.read.parquet(f"{folder}/settings").first().asDict()
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        return cls(*tables, saved.pop("shards"), LineSettings(**saved))

    def save(self, folder: str) -> None:
        """Write the index to a new folder.

        Settings are written last so that a partially written index cannot be loaded.
        """
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        metadata = {"shards": self.shards, **vars(self.settings)}
        columns = [lit(value).alias(name) for name, value in metadata.items()]
        self.holders.sparkSession.range(1).select(columns).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index that includes ``docs``. Inserts are idempotent."""
        existing = self.holders.join(_materialize_doc_ids(docs), "doc_id", "semi")
        added = _build_postings(docs, self.settings).join(
            existing, ["key", "doc_id"], "anti"
        )
        added = materialize(added, "line-holders")
        return self._recounted(self.holders.unionByName(added), added)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return a new index without ``docs``. Only the ``doc_id`` column is required.

        Lines owned by a deleted document are reassigned to the next document that contains them.
        """
        doc_ids = _materialize_doc_ids(docs)
        remaining, deleted = (
            self.holders.join(doc_ids, "doc_id", how) for how in ("anti", "semi")
        )
        return self._recounted(remaining, deleted)

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Remove shared lines owned by other documents; see ``dedup_lines``.

        Insert the documents first, or they will not count as references. To restore lines after a
        deletion, pass the original texts again.
        """
        keys_to_drop = self.losses(
            materialize(_build_postings(docs, self.settings), "line-holders")
        )
        return _with_counts(_rewrite_documents(docs, keys_to_drop, self.settings))

    def losses(self, postings: DataFrame) -> DataFrame:
        """Return each affected ``doc_id`` with its keys owned by other documents in ``lost``."""
        duplicates = (
            self._maybe_shared(postings)
            .join(self.shared, "key")
            .filter("doc_id != owner")
        )
        return duplicates.groupBy("doc_id").agg(collect_list("key").alias("lost"))

    @classmethod
    def _filtered(
        cls, postings: DataFrame, shared: DataFrame, settings: LineSettings
    ) -> LineIndex:
        """Create an index with new filters, using enough shards to fit the shared keys."""
        keys_per_shard = int(settings.buckets * SLOTS_PER_BUCKET * _LOAD_WHEN_BUILT)
        num_shards = parts_needed(shared.count(), keys_per_shard)
        empty_filters = shared.sparkSession.range(0).selectExpr(
            "0 AS shard", "binary(NULL) AS filter"
        )
        additions = shared.select("key", lit(1).alias("change"))
        return cls(
            postings, shared, empty_filters, num_shards, settings
        )._with_changed_filters(additions)

    def _recounted(self, postings: DataFrame, changed_postings: DataFrame) -> LineIndex:
        """Recompute reference counts for the changed keys and update the filters."""
        keys = materialize(changed_postings.select("key").distinct(), "changed-lines")
        recounted = _find_shared_keys(postings.join(keys, "key", "semi"))
        unchanged = self.shared.join(keys, "key", "anti")
        shared = materialize(unchanged.unionByName(recounted), "shared-lines")
        capacity = self.shards * self.settings.buckets * SLOTS_PER_BUCKET
        if shared.count() > capacity * _LOAD_TO_REBUILD:
            return self._filtered(postings, shared, self.settings)
        before, after = (
            table.join(keys, "key", "semi").select("key", lit(change).alias("change"))
            for table, change in ((self.shared, -1), (shared, 1))
        )
        changes = (
            before.union(after).groupBy("key").agg(F.sum("change").alias("change"))
        )
        return replace(self, holders=postings, shared=shared)._with_changed_filters(
            changes
        )

    def _with_changed_filters(self, changes: DataFrame) -> LineIndex:
        """Add each ``key`` to its filter if ``change`` is positive, or remove it if negative."""
        by_shard = self._located(changes.filter("change != 0")).groupBy("shard")
        filters = by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            partial(_update_filter, buckets=self.settings.buckets),
            "shard int, filter binary",
        )
        return replace(self, filters=materialize(filters, "line-filters"))

    def _located(self, keys: DataFrame) -> DataFrame:
        """Add the ``shard`` and ``hash`` columns used to look up each key in its filter."""
        return keys.withColumns(
            {"shard": shard("key", self.shards), "hash": xxhash64(lit(1), "key")}
        )

    def _maybe_shared(self, postings: DataFrame) -> DataFrame:
        """Return the postings whose key passes its cuckoo filter.

        To mitigate skew, probes are salted and shards with hot keys get more replicas.
        """
        sharded = self._located(postings)
        num_replicas = (
            ceil(count("*") / self.settings.task_probes).cast("int").alias("copies")
        )
        replica_counts = materialize(
            sharded.groupBy("shard").agg(num_replicas), "filter-demand"
        )
        salt = shard(struct("key", "doc_id"), col("copies"))
        probes = sharded.join(replica_counts, "shard").withColumn("copy", salt)
        filters = self.filters.join(replica_counts, "shard").select(
            "shard", explode_shards(col("copies")).alias("copy"), "filter"
        )
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            filters.groupBy("shard", "copy")
        )
        probe = partial(_probe_filter, buckets=self.settings.buckets)
        return cogrouped.applyInArrow(probe, postings.select("key", "doc_id").schema)


def dedup_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Return each row with deduplicated ``text``, its original ``n_lines``, and ``n_dropped``.

    Texts are split and rejoined on line feeds. A key's owner keeps every occurrence of it. Null or
    empty text counts as one empty line and is unchanged; text with every line removed becomes
    empty. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` are overwritten.
    """
    return _with_counts(_deduplicate(docs, settings))


def drop_shared_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, modifying only ``text`` and adding no counts."""
    return _deduplicate(docs, settings).select("row.*")


def _deduplicate(docs: DataFrame, settings: LineSettings) -> DataFrame:
    index = LineIndex.build(docs, settings)
    return _rewrite_documents(docs, index.losses(index.holders), settings)


def _rewrite_documents(
    docs: DataFrame, keys_to_drop: DataFrame, settings: LineSettings
) -> DataFrame:
    """Remove the given lines and return the updated ``row``, ``n_lines`` and ``n_dropped``."""

    def remove_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _remove_lines(texts, keys, settings.min_length)

    decisions = materialize(
        keys_to_drop.withColumnRenamed("doc_id", "key"), "lost-lines"
    )
    joined = join_decisions(docs, col("doc_id"), decisions, "left")
    # Only send texts with lines to remove to the Python workers.
    deduplicated = arrow_udf(remove_lines, "text string, n_dropped bigint")(
        when(col("lost").isNotNull(), sanitized_text()), "lost"
    )
    return joined.select("row", "lost", "row.text").select(
        col("row")
        .withField("text", coalesce(deduplicated["text"], "text"))
        .alias("row"),
        size(split(sanitized_text(), "\n")).cast("long").alias("n_lines"),
        deduplicated["n_dropped"].alias("n_dropped"),
    )


def _with_counts(rewritten: DataFrame) -> DataFrame:
    row = col("row")
    for name in ("n_lines", "n_dropped"):
        row = row.withField(name, col(name))
    return rewritten.select(row.alias("row")).select("row.*")


def _build_postings(docs: DataFrame, settings: LineSettings) -> DataFrame:
    keys_udf = sliced_udf(
        partial(_distinct_keys, min_length=settings.min_length), "array<binary>"
    )
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    # A plain explode would make Spark evaluate the UDF again to check for an empty array.
    exploded = docs_with_id.select(
        explode_outer(keys_udf(sanitized_text())).alias("key"), "doc_id"
    )
    return exploded.filter(col("key").isNotNull()).distinct()


def _materialize_doc_ids(docs: DataFrame) -> DataFrame:
    """Materialize the distinct IDs so Spark can tell whether they are small enough to broadcast."""
    return materialize(docs.select("doc_id").distinct(), "changed-documents")


def _find_shared_keys(postings: DataFrame) -> DataFrame:
    aggregations = [count("*").alias("references"), F.min("doc_id").alias("owner")]
    return postings.groupBy("key").agg(*aggregations).filter(col("references") > 1)


def _line_key(line: bytes, min_length: int) -> bytes | None:
    key = line.strip().lower()
    meets_min_length = len(key) >= 4 * min_length or len(key.decode()) >= min_length
    return xxh3_128_digest(key) if meets_min_length else None


def _distinct_keys(texts: pa.Array, min_length: int) -> pa.Array:
    keys = [
        list({_line_key(line, min_length) for line in text.split(b"\n")} - {None})
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(keys, pa.list_(pa.binary()))


def _remove_lines(texts: pa.Array, keys: pa.Array, min_length: int) -> pa.StructArray:
    output_texts: list[bytes | None] = [None] * len(texts)
    dropped_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid()):
        keys_to_drop, lines = set(keys[row].as_py()), texts[
            row
        ].as_buffer().to_pybytes().split(b"\n")
        retained_lines = [
            line for line in lines if _line_key(line, min_length) not in keys_to_drop
        ]
        output_texts[row], dropped_counts[row] = b"\n".join(retained_lines), len(
            lines
        ) - len(retained_lines)
    return as_struct(text=pa.array(output_texts, pa.string()), n_dropped=dropped_counts)


def _load_filter(saved: pa.Table, buckets: int) -> CuckooFilter:
    return CuckooFilter(buckets, saved["filter"][0].as_py() if len(saved) else None)


def _update_filter(changes: pa.Table, saved: pa.Table, *, buckets: int) -> pa.Table:
    if not len(changes):
        return saved
    cuckoo_filter = _load_filter(saved, buckets)
    hashes = changes["hash"].to_numpy()
    is_added = changes["change"].to_numpy() > 0
    cuckoo_filter.remove(hashes[~is_added])
    cuckoo_filter.add(hashes[is_added])
    return pa.table(
        {"shard": changes["shard"][:1], "filter": [cuckoo_filter.to_bytes()]}
    )


def _probe_filter(probes: pa.Table, saved: pa.Table, *, buckets: int) -> pa.Table:
    is_candidate = _load_filter(saved, buckets).contains(probes["hash"].to_numpy())
    return probes.select(["key", "doc_id"]).filter(is_candidate)
