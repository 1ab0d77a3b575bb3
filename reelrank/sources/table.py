"""Keyed Parquet tables with upsert support."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from reelrank.limits import Limits
from reelrank.sources.filesystem import list_matching_names
from reelrank.sources.key_filter import prefilter_by_keys
from reelrank.sources.scratch import materialize
from reelrank.sources.versions import (
    CHANGES,
    FULL,
    Version,
    list_committed_versions,
    get_latest_version_number,
    new_version_path,
)

CombineFunction = Callable[[DataFrame], DataFrame]


class Table:
    """A versioned merge-on-read Parquet table: a full snapshot plus the changes upserted since.

    An upsert writes only the rows it is given, so its cost does not depend on the table size.
    Reads join the full snapshot with the changed keys, without shuffling the snapshot as long as
    there are few. After ``Limits.pending_upserts`` upserts, the table is compacted.

    Every write goes to a new folder, so an interrupted write leaves the previous state readable,
    and a DataFrame returned by ``read`` is unaffected by later writes.

    A write with a ``tag`` is idempotent. Concurrent writers are not supported.

    Args:
        schema: Schema of the table while it is empty. Writes may add columns.
        key: Non-null columns that identify a row.
        combine: Merges the existing and new rows of each key. The result must not depend on how
            the rows are ordered or batched. By default the latest row is kept.
        options: Options for the Parquet writer.
        part: An integer expression to partition each write by, for ``read_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        combine: CombineFunction | None = None,
        options: Mapping[str, str] | None = None,
        part: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._combine = combine
        self._options = dict(options or {})
        self.part = part
        self._known: list[Version] = []
        self._part_names: dict[str, list[str]] = {}
        self._written_schemas: dict[str, StructType] = {}

    def version(self, ignored_run: str = "") -> int:
        """Return the latest version number not written by ``ignored_run``, or 0 if none exists."""
        ignored_numbers = {version.number for version in self._of_run(ignored_run)}
        return max(
            {version.number for version in self._known} - ignored_numbers, default=0
        )

    def tags(self) -> set[str]:
        """Return the tags of all committed writes."""
        return {version.tag for version in self._versions()}

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return tag in self.tags()

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the table's current state, or its state right after the write tagged ``as_of``."""
        versions = self._versions()
        if as_of:
            as_of_number = self._tagged(as_of).number
            versions = [
                version for version in versions if version.number <= as_of_number
            ]
        return self._rows(versions)

    def snapshot(self) -> DataFrame:
        """Read the current state for repeated scans, merging any pending changes only once."""
        versions = self._versions()
        df = self._rows(versions)
        return (
            materialize(df, "snapshot")
            if len(_get_active_versions(versions)) > 1
            else df
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows with these keys, filtering before merging so data is scanned once."""
        active_versions = _get_active_versions(self._versions())
        if len(active_versions) < 2 or not self._combine:
            return self._rows(active_versions).join(keys_df, self._key, "semi")
        existing_df = _union_by_name(
            self._scan(active_versions[:1]), self._scan(active_versions[1:])
        )
        return self._combine(existing_df.join(keys_df, self._key, "semi"))

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions of a table without a key. No other files are opened."""
        requested_names = {f"part={partition}" for partition in partitions}
        paths = []
        for version in _get_active_versions(self._versions()):
            if version.path not in self._part_names:
                self._part_names[version.path] = list_matching_names(
                    self._spark, version.path
                )
            matched_names = requested_names.intersection(self._part_names[version.path])
            paths += [f"{version.path}/{name}" for name in matched_names]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else self._rows([])
        )

    def written_in(self, run_id: str) -> DataFrame | None:
        """Return the current rows for all keys a run wrote, or ``None`` if it made no writes."""
        run_versions = self._of_run(run_id)
        if not run_versions:
            return None
        written_df = self._scan(run_versions)
        is_current = (
            run_versions[0].number == get_latest_version_number(self._known)
            and not self._combine
        )
        return written_df if is_current else self.look_up(written_df.select(self._key))

    def written_by(self, tag: str) -> DataFrame:
        """Read only the rows written with this tag."""
        return self._scan([self._tagged(tag)])

    def stream_of(self, tag: str) -> DataFrame:
        """Stream the rows written with this tag. They all arrive in the first micro-batch."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._tagged(tag).path
        )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._write(df, FULL, tag)

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert ``df``, which must have unique keys. If the table has no key, append it."""
        self._write(df, CHANGES, tag)
        if (
            len(_get_active_versions(self._versions()))
            > Limits.of(self._spark).pending_upserts
        ):
            self.compact()

    def upsert_and_rewrite(
        self, df: DataFrame, keys_df: DataFrame, tag: str = ""
    ) -> None:
        """Replace the rows matching ``keys_df`` with ``df`` in a new full snapshot (copy-on-write).

        Prefer this to ``upsert`` when most rows change, since readers avoid scanning stale rows.
        Keys are passed separately so that an expensive ``df`` is computed only once. Retained rows
        are identified from the keys alone, so stale rows are not shuffled just to be dropped.
        """
        existing_df = self.read()
        retained_keys_df = existing_df.select(self._key).join(
            keys_df, self._key, "left_anti"
        )
        unchanged_df = prefilter_by_keys(existing_df, retained_keys_df).join(
            keys_df, self._key, "left_anti"
        )
        self.replace(_union_by_name(df, unchanged_df), tag)

    def compact(self) -> None:
        """Merge pending changes into a new full snapshot. Safe to run with a concurrent writer."""
        versions = self._versions()
        if len(_get_active_versions(versions)) > 1:
            path = new_version_path(
                self._folder, get_latest_version_number(versions), FULL
            )
            self._save(self._rows(versions), path)

    def superseded_paths(self) -> list[str]:
        """Return the paths of versions that are no longer active, for a retention policy to expire."""
        versions = self._versions()
        return [
            version.path
            for version in versions[
                : len(versions) - len(_get_active_versions(versions))
            ]
        ]

    def _versions(self) -> list[Version]:
        self._known = list_committed_versions(self._spark, self._folder, self._known)
        return self._known

    def _of_run(self, run_id: str) -> list[Version]:
        return [
            version
            for version in self._versions()
            if version.tag.startswith(f"{run_id}.")
        ]

    def _tagged(self, tag: str) -> Version:
        for version in self._versions():
            if version.tag == tag:
                return version
        raise LookupError(f"No finished write of {self._folder} is tagged {tag!r}")

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        versions = self._versions()
        if any(version.tag == tag for version in versions):
            return
        path = new_version_path(
            self._folder, get_latest_version_number(versions) + 1, kind, tag
        )
        self._save(df, path)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write
        if self.part is not None:
            writer = df.withColumn("part", self.part).write.partitionBy("part")
        writer.options(**self._options).parquet(path)
        self._written_schemas[path] = df.schema

    def _scan(self, versions: list[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        if self.part is not None:
            return self._spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        if len(paths) == 1 and paths[0] in self._written_schemas:
            return self._spark.read.schema(self._written_schemas[paths[0]]).parquet(
                *paths
            )
        return self._spark.read.parquet(*paths, mergeSchema=len(paths) > 1)

    def _rows(self, versions: list[Version]) -> DataFrame:
        active_versions = _get_active_versions(versions)
        if not active_versions:
            return self._spark.createDataFrame([], self._schema).limit(0)
        if len(active_versions) == 1:
            return self._scan(active_versions)
        base_df = self._scan(active_versions[:1])
        changes_df = self._scan(active_versions[1:])
        if not self._key:
            return _union_by_name(base_df, changes_df)
        changed_keys_df = changes_df.select(self._key)
        if self._combine:
            changes_df = self._combine(
                _union_by_name(
                    base_df.join(changed_keys_df, self._key, "semi"), changes_df
                )
            )
        elif len(active_versions) > 2:
            changes_df = self._newest(changes_df)
        unchanged_df = base_df.join(changed_keys_df, self._key, "left_anti")
        return _union_by_name(unchanged_df.select(base_df.columns), changes_df)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, relying on version paths sorting in write order."""
        latest = max_by(struct(*changes_df.columns), "_metadata.file_path")
        return (
            changes_df.groupBy(self._key).agg(latest.alias("newest")).select("newest.*")
        )


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and all later versions."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.kind == FULL
    ]
    return versions[max(snapshot_indices, default=0) :]


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
