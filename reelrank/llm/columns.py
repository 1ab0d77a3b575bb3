"""Column expressions over documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def word_count() -> Column:
    """Count the words in ``text``."""
    return regexp_count(sanitized_text(), lit(WORD)).cast("long")


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id`` but differ in content."""
    return xxhash64("text").alias("text_hash")


def row_key() -> Column:
    """Return a document join key, shared by duplicate rows. The struct makes it null-safe."""
    return struct("doc_id", text_hash())
