"""Detect near-duplicate documents with Order MinHash and verify them with banded alignment."""

from reelrank.llm.near_dedup.classes import drop_near_duplicates, near_duplicate_classes
from reelrank.llm.near_dedup.sketches import NearSettings

__all__ = ["NearSettings", "drop_near_duplicates", "near_duplicate_classes"]
