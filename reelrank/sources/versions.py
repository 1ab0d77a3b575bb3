"""Numbered version folders, so that a write never modifies files that readers are using."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from reelrank.sources.filesystem import list_committed_folders

# Alphabetical order matters: a compacted snapshot must sort after the changes with the same number.
CHANGES = "changes"
FULL = "full"

_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)\.({CHANGES}|{FULL})\.[0-9a-f]+\.([\w.-]*)", re.ASCII
)


@dataclass(frozen=True)
class Version:
    """A single write: a full snapshot (``FULL``) or only the changed rows (``CHANGES``).

    ``tag`` identifies the run or micro-batch that wrote it, so a restart can skip committed writes.
    """

    number: int
    kind: str
    tag: str
    path: str


def make_step_tag(run_id: str, step: str) -> str:
    """Return the tag for one step of a run, or an empty string if ``run_id`` is empty.

    Including the step prevents tag collisions between jobs that share a run ID.
    """
    return f"{run_id}.{step}" if run_id else ""


def list_committed_versions(
    spark: SparkSession, folder: str, known_versions: Sequence[Version] = ()
) -> list[Version]:
    """Return a folder's committed versions, oldest first. Interrupted writes are excluded.

    ``known_versions`` are assumed to be committed and are not checked again.
    """
    known_committed = {version.path.rpartition("/")[2] for version in known_versions}
    matches = filter(
        None,
        map(
            _VERSION_NAME_PATTERN.fullmatch,
            list_committed_folders(spark, folder, known_committed),
        ),
    )
    return [
        Version(int(match[1]), match[2], match[3], f"{folder}/{match[0]}")
        for match in matches
    ]


def new_version_path(folder: str, version_number: int, kind: str, tag: str = "") -> str:
    """Return a path for a new version. A random ID avoids collisions with interrupted attempts."""
    name = f"{version_number:010d}.{kind}.{uuid4().hex[:8]}.{tag or 'untagged'}"
    if not _VERSION_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A run name may hold only letters, digits and '.-_', not {tag!r}"
        )
    return f"{folder}/{name}"


def get_latest_version_number(versions: list[Version]) -> int:
    """Return the latest version number, or 0 if there are no versions."""
    return versions[-1].number if versions else 0
