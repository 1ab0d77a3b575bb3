"""Render conversations as chat training examples, one per participant.

In each example, the participant's turns take the assistant role and count toward the loss. Other
participants become named users, and system turns keep their role::

    <|im_start|>user name=Ada
    Shall we?<|im_end|>
    <|im_start|>assistant
    Gladly.<|im_end|>

Each conversation is shuffled and tokenized once; its examples are assembled inside the task.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.arrays import lengths_to_offsets
from reelrank.llm.columns import sanitized_text
from reelrank.operators.joins import join_aggregate
from reelrank.operators.ordering import with_global_row_number, with_running_total
from reelrank.sources.scratch import materialize

# By convention, the first id after the vocabulary is end-of-text; these tokens get the next two.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM, UNNAMED = "system", "unknown"

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_RENDERED = """part bigint, speaker string, n_turns int, text string,
    spans array<struct<start: bigint, end: bigint>>, token_ids array<int>,
    loss_mask array<boolean>"""
_TOKENS_PER_BATCH = 1 << 19

# BPE merging is quadratic in the length of an unbroken run, so long runs are tokenized in chunks.
_LONG_RUN = re.compile(r"\S{1000}|\s{1000}")


class _Segment(NamedTuple):
    text: str
    tokens: np.ndarray


def build_speaker_examples(
    turns: DataFrame,
    speaker: str = "role",
    tokenizer: str | None = None,
    max_turns: int = 512,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Build one training example per conversation and participant.

    ``turns`` must contain ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``.
    ``tokenizer`` is the path to a tiktoken rank file and defaults to ``DEFAULT_TOKENIZER`` in
    ``TOKENIZER_DIR``. Executors do not need access to the file.

    Each output row has ``conv_id``, ``part``, ``speaker``, ``n_turns``, the rendered ``text`` and
    its ``token_ids``. ``loss_mask`` and ``spans`` (code point offsets) mark the training targets:
    the speaker's messages and their end tokens. Special tokens inside a message are tokenized as
    plain text and names are percent-encoded, so neither can inject a turn.

    The ``part`` number increases after every ``max_turns`` turns and every ``max_bytes`` of text.
    Each part is rendered only for its own speakers, and turns are never split. Turns are sorted by
    number (nulls first), speaker and text; duplicate rows are preserved. A null speaker becomes
    ``unknown``, and rows with a null id form one conversation. A part with only system turns
    yields one row with a null speaker and no training targets.
    """
    path = (
        Path(tokenizer)
        if tokenizer
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    message = struct(
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNNAMED)).alias("speaker"),
        sanitized_text().alias("text"),
    )
    messages = turns.select(struct("conv_id").alias("key"), message.alias("said"))
    grouped = _with_part_number(messages, max_turns, max_bytes).groupBy(
        "key.conv_id", "part"
    )
    parts = grouped.agg(sort_array(collect_list("said")).alias("turns"))
    schema = StructType(
        [parts.schema["conv_id"], *StructType.fromDDL(_RENDERED)]
    ).toNullable()
    render = partial(
        _render_batches, ranks=path.read_bytes(), schema=to_arrow_schema(schema)
    )
    return parts.mapInArrow(render, schema)


def _with_part_number(df: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add the ``part`` column. Only long conversations go through the distributed sort."""
    sized = df.withColumn("bytes", octet_length("said.text"))
    is_long = (count("*") > max_turns) | (F.sum("bytes") > max_bytes)
    flagged = sized.groupBy("key").agg(is_long.alias("is_long"))
    long_keys = materialize(
        flagged.where("is_long").select("key"), "long-conversations"
    )
    if long_keys.isEmpty():
        return df.withColumn("part", lit(0).cast("long"))
    ranked = with_global_row_number(sized.join(long_keys, "key", "semi"), "key", "said")
    end_offsets = with_running_total(
        ranked.select("position", "key", "bytes"), "bytes", "position"
    )
    start_offsets = end_offsets.selectExpr(
        "position", "key", "running - bytes AS start"
    )
    base_offsets = start_offsets.groupBy("key").agg(
        F.min("position").alias("first"), F.min("start").alias("base")
    )
    part = expr(
        f"(position - first) div {max_turns} + (start - base) div {max_bytes} AS part"
    )
    parts = join_aggregate(start_offsets, base_offsets, "key").select("position", part)
    long_convs = ranked.join(parts, "position").select(*df.columns, "part")
    return long_convs.unionByName(
        df.join(long_keys, "key", "anti").withColumn("part", lit(0))
    )


def _render_batches(
    batches: Iterator[pa.RecordBatch], ranks: bytes, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    encoding = _load_encoding(ranks)
    examples, token_count = [], 0
    for batch in batches:
        for row_idx in range(len(batch)):
            part = batch.slice(row_idx, 1).to_pylist()[0]
            for example in _render_speaker_examples(part.pop("turns"), encoding):
                examples.append(part | example)
                token_count += len(example["token_ids"])
                if token_count >= _TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(examples, schema)
                    examples, token_count = [], 0
    if examples:
        yield pa.RecordBatch.from_pylist(examples, schema)


def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {
        TURN_START: max(ranks.values()) + 2,
        TURN_END: max(ranks.values()) + 3,
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _tokenize(text: str, encoding: tiktoken.Encoding) -> list[int]:
    offsets = [0, *(match.end() for match in _LONG_RUN.finditer(text)), len(text)]
    chunks = (
        encoding.encode_ordinary(text[start:end]) for start, end in pairwise(offsets)
    )
    return [token for chunk in chunks for token in chunk]


def _render_speaker_examples(
    turns: Sequence[Mapping], encoding: tiktoken.Encoding
) -> Iterator[dict]:
    def encode_segment(text: str, prefix: str = "", suffix: str = "") -> _Segment:
        start, end = (
            [encoding.encode_single_token(t)] if t else [] for t in (prefix, suffix)
        )
        tokens = np.array(start + _tokenize(text, encoding) + end, np.int32)
        return _Segment(prefix + text + suffix, tokens)

    speakers = [turn["speaker"] for turn in turns]
    bodies = [encode_segment(turn["text"], suffix=TURN_END) for turn in turns]
    assistant_header = encode_segment("assistant\n", TURN_START)
    newline = encode_segment("\n")
    roles = {name: f"user name={quote(name, safe='')}" for name in speakers} | {
        SYSTEM: SYSTEM
    }
    headers = {
        name: encode_segment(f"{role}\n", TURN_START) for name, role in roles.items()
    }
    for participant in sorted(set(speakers) - {SYSTEM}) or [None]:
        segments, is_target = [], []
        for name, body in zip(speakers, bodies):
            segments += [
                assistant_header if name == participant else headers[name],
                body,
                newline,
            ]
            is_target += [False, name == participant, False]
        offsets = lengths_to_offsets(
            [len(segment.text) for segment in segments]
        ).tolist()
        yield {
            "speaker": participant,
            "n_turns": len(turns),
            "text": "".join(segment.text for segment in segments),
            "spans": [(offsets[i], offsets[i + 1]) for i in np.flatnonzero(is_target)],
            "token_ids": np.concatenate([segment.tokens for segment in segments]),
            "loss_mask": np.repeat(
                is_target, [len(segment.tokens) for segment in segments]
            ),
        }
