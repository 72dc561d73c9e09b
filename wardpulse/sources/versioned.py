"""Versioned Parquet tables with atomic commits whose cost scales with the change, not the table.

Each change writes new, immutable directories and is committed by publishing a small manifest that
lists the directories now in the table. Readers use the latest manifest, so they see the snapshot
before or after a change, regardless of where the writer fails.

Rows are upserted by appending a newer version. A table's ``combine`` merges versions into one row
on read, and when a partition's many small directories are compacted. Each table assumes a single
writer at a time. Nothing is deleted; ``unused_folders`` lists what can be cleaned up.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from wardpulse.sources import folders
from wardpulse.sources.publish import empty_dataframe, write_partitioned

MANIFESTS = "_manifests"

# Compact a partition's directories once at least this many total twice the size of their oldest.
FOLDERS_PER_COMPACTION = 8

Partition = Mapping[str, str]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    last_trigger: int = -1
    changes: list[str] = field(default_factory=list)
    folder_bytes: dict[str, int] = field(default_factory=dict)
    schema: str = ""
    partition_by: Sequence[str] = ()
    is_combined: bool = False


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored in the directory ``path``.

    Attributes:
        partition_by: partition columns, which must have simple values such as dates.
        combine: merges rows into one per key, with the same result however they are batched.
            Each key must belong to a single partition.
        rebalance: shuffle rows by partition before writing, to produce fewer files. Not worthwhile
            when ``combine`` has just shuffled them and most go to one partition.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    combine: Transform | None = None
    rebalance: bool = True

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table with its stored schema. The table must not require ``combine``."""
        manifest = cls(spark, path, "")._latest()
        if not manifest.number:
            raise FileNotFoundError(f"No table at {path}")
        if manifest.is_combined:
            raise ValueError(
                f"The table {path} holds versions of rows, so its kind must be named."
            )
        return cls(spark, path, manifest.schema, tuple(manifest.partition_by))

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the latest snapshot. ``key_filter`` may drop whole keys before ``combine`` runs."""
        return self._read(self._latest().folder_bytes, key_filter)

    def has(self, change_id: int | str) -> bool:
        """Return whether a change, identified by an increasing batch ID or a name, is committed."""
        manifest = self._latest()
        if isinstance(change_id, int):
            return change_id <= manifest.last_trigger
        return change_id in manifest.changes

    def add(
        self,
        rows: DataFrame,
        change_id: int | str | None = None,
        replacing: Callable[[Partition], bool] | None = None,
    ) -> bool:
        """Append rows, overwriting the partitions whose string values match ``replacing``.

        Returns False without writing if ``change_id`` is already committed.
        """
        if change_id is not None and self.has(change_id):
            return False
        manifest = self._latest()
        retained_dirs = {
            name: size
            for name, size in manifest.folder_bytes.items()
            if not (replacing and replacing(_parse_partition(name)))
        }
        new_dirs = self._write(self.combine(rows) if self.combine else rows)
        if isinstance(change_id, int):
            manifest = replace(manifest, last_trigger=change_id)
        elif change_id is not None:
            manifest = replace(manifest, changes=[*manifest.changes, change_id])
        self._commit(
            manifest, self._compacted(retained_dirs | new_dirs, _select_dirs_to_compact)
        )
        return True

    def compact(self) -> None:
        """Compact each partition into a single directory so that reads need no shuffle."""
        manifest = self._latest()
        self._commit(
            manifest, self._compacted(manifest.folder_bytes, lambda sizes: sizes)
        )

    def partitions(self) -> list[Partition]:
        """Return the values of each non-empty partition as strings."""
        groups = _group_by_partition(self._latest().folder_bytes)
        return [_parse_partition(next(iter(sizes))) for sizes in groups]

    def unused_folders(self) -> list[str]:
        """List the directories referenced only by older versions or uncommitted writes."""
        all_dirs = self._leaves(folders.list_subfolders(self.spark, self._data))
        active_dirs = self._latest().folder_bytes
        return [f"{self._data}/{name}" for name in all_dirs if name not in active_dirs]

    @property
    def _data(self) -> str:
        # Hidden, so that a reader that bypasses the manifest gets no rows rather than wrong ones.
        return f"{self.path}/_data"

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/{MANIFESTS}/{number:010d}.json"

    def _latest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a listing."""
        version, step = 0, 1
        while step:
            if folders.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return _Manifest()
        return _Manifest(
            **json.loads(folders.read_text(self.spark, self._manifest_path(version)))
        )

    def _commit(self, base_manifest: _Manifest, folder_bytes: dict[str, int]) -> None:
        manifest = replace(
            base_manifest,
            number=base_manifest.number + 1,
            folder_bytes=folder_bytes,
            schema=" ".join(self.schema.split()),
            partition_by=self.partition_by,
            is_combined=self.combine is not None,
        )
        with folders.appearing(
            self.spark, self._manifest_path(manifest.number)
        ) as temp_path:
            folders.write_text(
                self.spark, temp_path, json.dumps(asdict(manifest), indent=1)
            )

    def _read(
        self, sizes: Mapping[str, int], key_filter: Transform | None = None
    ) -> DataFrame:
        if sizes:
            reader = self.spark.read.schema(self.schema).option("basePath", self._data)
            df = reader.parquet(*(f"{self._data}/{name}" for name in sizes)).drop(
                "write_id"
            )
        else:
            df = empty_dataframe(self.spark, self.schema)
        if key_filter:
            df = key_filter(df)
        needs_merge = len(_group_by_partition(sizes)) < len(sizes)
        return (
            self.combine(df).select(*df.columns) if self.combine and needs_merge else df
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        write_dir = f"write_id=w{uuid.uuid4().hex[:16]}"
        # Rebalance so that tasks don't each write a file per partition. Large partitions are split.
        output_df = (
            rows.hint("rebalance", *self.partition_by) if self.rebalance else rows
        )
        write_partitioned(output_df, f"{self._data}/{write_dir}", *self.partition_by)
        leaf_dirs = self._leaves([write_dir])
        return {
            leaf: folders.size(self.spark, f"{self._data}/{leaf}") for leaf in leaf_dirs
        }

    def _leaves(self, dirs: list[str]) -> list[str]:
        for _ in self.partition_by:
            dirs = [
                f"{parent}/{subdir}"
                for parent in dirs
                for subdir in folders.list_subfolders(
                    self.spark, f"{self._data}/{parent}"
                )
            ]
        return dirs

    def _compacted(
        self,
        sizes: dict[str, int],
        select_dirs: Callable[[dict[str, int]], Iterable[str]],
    ) -> dict[str, int]:
        candidates = (group for group in _group_by_partition(sizes) if len(group) > 1)
        selected_dirs = {
            name: sizes[name] for group in candidates for name in select_dirs(group)
        }
        if not selected_dirs:
            return sizes
        retained_dirs = {
            name: size for name, size in sizes.items() if name not in selected_dirs
        }
        return retained_dirs | self._write(self._read(selected_dirs))


def _select_dirs_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return the newest directories if they are worth compacting.

    A row's directory doubles in size with each rewrite, which limits write amplification.
    """
    names = list(sizes)
    for start in range(len(names) - FOLDERS_PER_COMPACTION + 1):
        if sum(sizes[name] for name in names[start:]) >= 2 * sizes[names[start]]:
            return names[start:]
    return []


def _group_by_partition(sizes: Mapping[str, int]) -> list[dict[str, int]]:
    groups = defaultdict(dict)
    for name, size in sizes.items():
        groups[name.partition("/")[2]][name] = size
    return list(groups.values())


def _parse_partition(name: str) -> Partition:
    return dict(segment.split("=", 1) for segment in name.split("/")[1:])
