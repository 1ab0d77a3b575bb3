"""Pack documents into training sequences of a fixed size by conflict-constrained best fit.

After Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only a document longer than
a sequence is cut. Pieces go, largest first, into the fullest bin that has room *and* no conflict.
Bins are kept in order of their residual room and carry bitmaps of the sources and duplicate
clusters in them; the search starts at the first bin with enough room and moves on to its
successors until the bitmaps agree.

Pieces are dealt by hash to shards of a bounded size, which are packed independently. That spreads
a hot source or cluster evenly and costs about one partly filled bin per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.shards import shard
from reelrank.limits import partitions_for, parts_needed
from reelrank.llm.columns import WORD, sanitized_text, row_key, text_hash, word_count
from reelrank.llm.decisions import replicate_rows
from reelrank.operators.joins import join_aggregate
from reelrank.sources.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "text_hash", "source", "cluster", "copy", "start", "size"]
_PLACEMENT_COLUMNS = ["bin_id", "offset"]

# A cluster with more pieces in a shard goes first. It needs that many bins whatever its size, and
# the other pieces can then fill them.
_CROWD = 32


@dataclass(frozen=True)
class PackingRules:
    """What may share a bin. Two pieces of one duplicate cluster never do.

    Attributes:
        capacity: The size of a bin.
        max_sources: Most distinct sources in a bin, which keeps its context coherent.
        apart: Pairs of sources that never share a bin. A source may be paired with itself.
        shard_pieces: Pieces that are packed together, on average.
    """

    capacity: int = 2048
    max_sources: int = 4
    apart: Sequence[tuple[str | None, str | None]] = ()
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_sources, self.shard_pieces) < 1:
            raise ValueError(
                f"capacity, max_sources and shard_pieces must be positive: {self}"
            )


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """One row per piece: ``size`` units from ``start`` of a document, at ``offset`` of ``bin_id``.

    ``size`` is a document's length, by default in words; pass a column of token counts to pack
    tokens. ``cluster`` names its near duplicates; where it is absent or null, equal texts form the
    cluster. A row also has ``doc_id``, ``text_hash``, ``source``, a hash of the ``cluster``, and
    ``copy``, which numbers repeated rows from 0: each is packed, in a bin of its own.

    Null is a source like any other. A document of size 0 or null has one row with a null bin. The
    result depends on the rows alone: ties go to the older bin.
    """
    named = (
        lit(None) if cluster is None else when(cluster.isNotNull(), xxhash64(cluster))
    )
    length = word_count() if size is None else greatest(size.cast("long"), lit(0))
    sized = docs.select(
        *("doc_id", text_hash(), "source"),
        coalesce(named, text_hash()).alias("cluster"),
        length.alias("length"),
    )
    distinct = materialize(
        sized.groupBy(sized.columns).agg(count("*").alias("repeats")), "sizes"
    )
    pieces = (
        replicate_rows(distinct, "repeats")
        .withColumn("last", expr("greatest(length - 1, 0)"))
        .withColumn("start", explode(sequence(lit(0), "last", lit(rules.capacity))))
        .withColumn("size", least(expr("length - start"), lit(rules.capacity)))
        .select(
            *_PIECE_COLUMNS,
            *(lit(None).cast("long").alias(name) for name in _PLACEMENT_COLUMNS),
        )
    )
    filled = pieces.filter("size > 0")
    shards = parts_needed(filled.count(), rules.shard_pieces)

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), rows, rules)

    packed = (
        filled.select(
            *_PIECE_COLUMNS, shard(struct(*_PIECE_COLUMNS), shards).alias("shard")
        )
        .repartition(partitions_for(docs.sparkSession, 4 * shards), "shard")
        .groupBy("shard")
        .applyInArrow(pack, pieces.schema.toNullable())
    )
    return packed.unionByName(pieces.filter("size = 0"))


def build_packed_sequences(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The sequences of a packing by words: ``bin_id``, ``size``, ``doc_ids`` and ``texts``.

    The lists are in the order of the bin. A word keeps the white space that follows it.
    """

    def cut(piece: Column) -> Column:
        own = F.slice(
            "words", (piece["start"] + 1).cast("int"), piece["size"].cast("int")
        )
        return piece.withField("text", array_join(own, ""))

    texts = docs.select(
        row_key().alias("key"), sanitized_text().alias("text")
    ).dropDuplicates(["key"])
    by_copy = pieces.filter("size > 0").groupBy(
        struct("doc_id", "text_hash").alias("key"), "copy"
    )
    wanted = by_copy.agg(
        collect_list(struct("start", "size", *_PLACEMENT_COLUMNS)).alias("pieces")
    )
    # Through a generator, a text is split once rather than once for each of its pieces.
    words = explode(array(regexp_extract_all("text", lit(rf"{WORD}\s*"), 0)))
    content = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return (
        join_aggregate(wanted, texts, "key")
        .withColumn("words", words)
        .select("key.doc_id", inline(transform("pieces", cut)))
        .groupBy("bin_id")
        .agg(F.sum("size").alias("size"), content.alias("content"))
        .selectExpr(
            "bin_id", "size", "content.doc_id AS doc_ids", "content.text AS texts"
        )
    )


def _pack_shard(shard_no: int, rows: pa.Table, rules: PackingRules) -> pa.Table:
    ties = [(name, "ascending") for name in ("cluster", *_PIECE_COLUMNS)]
    rows = rows.select(_PIECE_COLUMNS).sort_by([("size", "descending"), *ties])
    _, clusters, counts = np.unique(
        rows["cluster"], return_inverse=True, return_counts=True
    )
    order = np.argsort(counts[clusters] <= _CROWD, kind="stable")
    rows, clusters = rows.take(order), clusters[order]
    sources = rows["source"].to_pylist()
    bits = {source: 1 << number for number, source in enumerate(dict.fromkeys(sources))}
    shunned: dict[str | None, int] = defaultdict(int)
    for one, other in rules.apart:
        shunned[one] |= bits.get(other, 0)
        shunned[other] |= bits.get(one, 0)
    items = [
        (cluster, size, bits[source], shunned[source])
        for cluster, size, source in zip(
            clusters.tolist(), rows["size"].to_pylist(), sources
        )
    ]
    numbers, offsets = np.array(list(_best_fit(items, rules)), np.int64).T
    rows = rows.append_column("bin_id", pa.array(shard_no << 32 | numbers))
    return rows.append_column("offset", pa.array(offsets))


def _best_fit(
    items: Sequence[tuple[int, int, int, int]], rules: PackingRules
) -> Iterator[tuple[int, int]]:
    """The bin and offset of each (cluster number, size, source bit, bits of shunned sources)."""
    # Ascending tuples of residual room, bin number, source bitmap and cluster bitmap.
    bins: list[tuple[int, int, int, int]] = []
    opened = 0
    for cluster, run in groupby(items, key=lambda item: item[0]):
        # Bins that take from a run of one cluster sit out its rest, or each copy would pass them.
        cluster_bit, resting = 1 << cluster, []
        for _, size, source_bit, shunned in run:
            for place in range(bisect_left(bins, (size,)), len(bins)):
                room, number, sources, clusters = bins[place]
                has_conflict = clusters & cluster_bit or sources & shunned
                if (
                    not has_conflict
                    and (sources | source_bit).bit_count() <= rules.max_sources
                ):
                    del bins[place]
                    break
            else:
                room = rules.capacity
                number = opened
                sources = 0
                clusters = 0
                opened += 1
            yield number, rules.capacity - room
            if room > size:
                resting.append(
                    (room - size, number, sources | source_bit, clusters | cluster_bit)
                )
        for entry in resting:
            insort(bins, entry)
