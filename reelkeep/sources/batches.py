"""Parquet tables with idempotent, numbered batch writes that are safe to retry.

Each batch is written to its own subfolder and is committed once the table's manifest lists it.
Rewriting the latest batch replaces it. Readers use the manifest instead of listing subfolders. A
table supports one writer at a time, which deletes only subfolders created during its own run.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from reelkeep.operators.joins import BatchKeys, join_salted, join_skewed
from reelkeep.schemas import LONG, TEXT, schema
from reelkeep.sources import files
from reelkeep.sources.tables import empty_table

_BATCH_COLUMN = "batch"
_TARGET_SEGMENT_BYTES = 2**30
_made_in_this_run: set[str] = set()


class _Segment(NamedTuple):
    """A subfolder containing batches `first` through `last`; `merges` is its compaction level."""

    first: int
    last: int
    merges: int = 0
    size: int = 0
    partitions: Sequence[str] = ()

    @property
    def name(self) -> str:
        return (
            f"{_BATCH_COLUMN}={self.first}-{self.last}"
            if self.merges
            else f"{_BATCH_COLUMN}={self.last}"
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table, optionally partitioned by an integer column.

    Once the writer has created `merge_every` small segments at one level, it compacts them into
    one segment at the next level, so the segment count grows logarithmically with the batch count.
    """

    spark: SparkSession
    path: str
    columns: StructType
    partition_by: str | None = None
    merge_every: int | None = 16

    def write(self, rows: DataFrame, batch: int) -> None:
        """Append `rows` as a new batch or overwrite the latest one. Older batches are rejected."""
        version, segments = self._manifest()
        if segments and segments[-1].last > batch:
            raise ValueError(f"batch {batch} is older than batch {segments[-1].last}")
        if segments and segments[-1].last == batch:
            version = self._publish(version, segments := segments[:-1])
        while to_compact := self._due_for_merging(segments):
            segments = [*segments[: -len(to_compact)], self._merge(to_compact)]
            version = self._publish(version, segments)
            self._remove_own(to_compact)

        folder = self._folder(_Segment(batch, batch))
        if not files.exists(self.spark, folder):
            _made_in_this_run.add(folder)
        self._publish(
            version, [*segments, _Segment(batch, batch, 0, *self._save(rows, folder))]
        )

    def expire(self, before: int) -> None:
        """Expire batches below `before`. Subfolders from earlier runs remain but are not read."""
        version, segments = self._manifest()
        if expired := [segment for segment in segments if segment.last < before]:
            self._publish(version, segments[len(expired) :])
            self._remove_own(expired)

    def batches(self, before: int | None = None, after: int = -1) -> list[int]:
        """List each segment's last batch ID in ascending order, with optional exclusive bounds."""
        return [
            segment.last for segment in self._segments(before) if segment.last > after
        ]

    def newest(self, before: int | None = None) -> list[int]:
        """Return the latest ID from `batches` as a single-element list, or an empty list."""
        return self.batches(before)[-1:]

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read all batches, or those below `before`, optionally limited to `partitions`."""
        return self._scan(self._segments(before), partitions).drop(_BATCH_COLUMN)

    def read_batches(
        self, batch_ids: Sequence[int], partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given uncompacted batches, with the batch ID in a `batch` column."""
        selected = [
            segment for segment in self._segments() if segment.last in batch_ids
        ]
        return self._scan(selected, partitions).withColumn(
            _BATCH_COLUMN, F.col(_BATCH_COLUMN).cast(LONG)
        )

    def _due_for_merging(self, segments: list[_Segment]) -> list[_Segment]:
        def is_compactable(segment: _Segment) -> bool:
            is_from_this_run = self._folder(segment) in _made_in_this_run
            is_small = segment.size < _TARGET_SEGMENT_BYTES
            return (
                is_from_this_run and is_small and segment.merges == segments[-1].merges
            )

        candidates = list(takewhile(is_compactable, reversed(segments)))[::-1]
        return (
            candidates
            if self.merge_every and len(candidates) >= self.merge_every
            else []
        )

    def _merge(self, segments: list[_Segment]) -> _Segment:
        """Compact segments in a hidden folder so other engines see no duplicates mid-write."""
        staging_folder = f"{self.path}/_merging-{uuid.uuid4().hex}"
        metadata = self._save(
            self._scan(segments, None).hint("rebalance"), staging_folder
        )
        compacted = _Segment(
            segments[0].first, segments[-1].last, segments[0].merges + 1, *metadata
        )
        self._remove_own([compacted])
        files.move(self.spark, staging_folder, self._folder(compacted))
        _made_in_this_run.add(self._folder(compacted))
        return compacted

    def _save(self, rows: DataFrame, folder: str) -> tuple[int, list[str]]:
        """Write `rows` and return the output size in bytes and the partitions written."""
        rows = rows.select(*self.columns.names)
        if self.partition_by:
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, "overwrite", partitionBy=self.partition_by)
        return self._contents(folder)

    def _contents(self, folder: str) -> tuple[int, list[str]]:
        partitions = (
            files.list_subfolders(self.spark, folder) if self.partition_by else [""]
        )
        return files.get_total_bytes(self.spark, folder), partitions

    def _scan(
        self, segments: list[_Segment], partitions: Collection[int] | None
    ) -> DataFrame:
        partition_names = {f"{self.partition_by}={value}" for value in partitions or ()}
        folders = [
            f"{self._folder(segment)}/{name}"
            for segment in segments
            for name in segment.partitions
            if partitions is None or name in partition_names
        ]
        read_schema = schema(*self.columns, batch=TEXT)
        if not folders:
            return empty_table(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*read_schema.names)

    def _segments(self, before: int | None = None) -> list[_Segment]:
        _, segments = self._manifest()
        return [
            segment for segment in segments if before is None or segment.last < before
        ]

    def _manifest(self) -> tuple[int, list[_Segment]]:
        """Return the latest manifest's version and segments.

        Writes alternate between two manifest files, so one is always intact.
        """
        manifests = []
        for path in map(self._manifest_file, (0, 1)):
            if files.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    manifests.append(json.loads(files.read_text(self.spark, path)))
        version, segments = (
            max(manifests) if manifests else (0, self._marked_complete())
        )
        return version, [_Segment(*fields) for fields in segments]

    def _marked_complete(self) -> list[_Segment]:
        """Discover completed batches from their success markers when no manifest exists yet."""
        name_parts = (
            name.partition("=") for name in files.list_subfolders(self.spark, self.path)
        )
        batch_ids = sorted(
            int(value) for column, _, value in name_parts if column == _BATCH_COLUMN
        )
        folders = {
            batch_id: self._folder(_Segment(batch_id, batch_id))
            for batch_id in batch_ids
        }
        return [
            _Segment(batch_id, batch_id, 0, *self._contents(folder))
            for batch_id, folder in folders.items()
            if files.exists(self.spark, f"{folder}/{files.SUCCESS_MARKER}")
        ]

    def _publish(self, version: int, segments: list[_Segment]) -> int:
        manifest = json.dumps([version + 1, segments])
        files.write_text(
            self.spark, self._manifest_file(version + 1), manifest, renewed=True
        )
        return version + 1

    def _remove_own(self, segments: list[_Segment]) -> None:
        for folder in _made_in_this_run.intersection(map(self._folder, segments)):
            files.remove_temp_folder(self.spark, folder)
            _made_in_this_run.remove(folder)

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/_manifest-{version % 2}.json"

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/{segment.name}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch inserts, replaces or deletes all rows for its keys.

    A batch writes only its changes; reads resolve each key to the latest batch that contains it.
    Every `batches_per_snapshot` batches, a full snapshot is written for readers to start from, and
    history older than the previous snapshot is expired. Key matching is null-safe. Set `has_copies`
    to use a salted join if a key may have very many duplicate rows. `partition_by` may name a key
    column.
    """

    spark: SparkSession
    path: str
    columns: StructType
    keys: Sequence[str]
    batches_per_snapshot: int = 50
    has_copies: bool = False
    partition_by: str | None = None

    def upsert(
        self, rows: DataFrame, batch: int, delete: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key and delete the keys that appear only in `delete`."""
        changes = rows.select(*self.columns.names, F.lit(False).alias("deleted"))
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(changes, batch)
        snapshot_ids, change_ids = self._parts(batch + 1)
        if len(change_ids) >= self.batches_per_snapshot:
            self._snapshots.write(self.read(batch + 1), batch)
            self._snapshots.expire(before=max(snapshot_ids, default=batch))
            self._changes.expire(before=change_ids[0])

    def batches(self) -> list[int]:
        """List the IDs of committed, unexpired batches in ascending order."""
        return sorted({*self._snapshots.batches(), *self._changes.batches()})

    def read(
        self,
        before: int | None = None,
        wanted: BatchKeys | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current table state, or its state just prior to batch `before`.

        `wanted` is a best-effort filter on a key column, so other keys may still be returned. If
        `partitions` is given, only those partitions are scanned.
        """

        def scan(log: BatchLog, batch_ids: Sequence[int]) -> DataFrame:
            rows = log.read_batches(batch_ids, partitions)
            return wanted.narrow(rows) if wanted else rows

        def read_upserts(batch_ids: Sequence[int]) -> DataFrame:
            return (
                scan(self._changes, batch_ids).filter(~F.col("deleted")).drop("deleted")
            )

        snapshot_ids, change_ids = self._parts(before)
        rows = read_upserts(change_ids[:-1]).unionByName(
            scan(self._snapshots, snapshot_ids)
        )
        if superseding_ids := (snapshot_ids + change_ids)[1:]:
            changes_by_key = self._changes.read_batches(superseding_ids).groupBy(
                *self.keys
            )
            latest_batch_per_key = changes_by_key.agg(
                F.max(_BATCH_COLUMN).alias("_newest")
            )
            join = join_salted if self.has_copies else join_skewed
            rows = join(rows, latest_batch_per_key, self.keys, "left", match_nulls=True)
            rows = rows.filter(
                F.col(_BATCH_COLUMN) == F.coalesce("_newest", _BATCH_COLUMN)
            ).drop("_newest")
        # Nothing supersedes the latest batch, so its rows can skip the join.
        return rows.unionByName(read_upserts(change_ids[-1:])).select(
            *self.columns.names
        )

    @property
    def _changes(self) -> BatchLog:
        change_schema = schema(*self.columns, deleted=BooleanType())
        return BatchLog(
            self.spark, f"{self.path}/changes", change_schema, self.partition_by, None
        )

    @property
    def _snapshots(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.path}/snapshots", self.columns, self.partition_by, None
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot (at most one) and of the changes after it."""
        snapshot_ids = self._snapshots.newest(before)
        return snapshot_ids, self._changes.batches(
            before, after=max(snapshot_ids, default=-1)
        )
