"""Parquet tables with atomic batch commits.

Each batch is written to its own directory, followed by a small commit file listing the directories
that make up the new snapshot. Readers use only the latest commit, so an interrupted job leaves the
previous snapshot intact. Writes are idempotent: a batch whose ID is already committed is skipped,
unless the ID is ``None``. A table supports one writer at a time. This module never deletes data;
``unused_folders`` lists unreferenced directories for a cleanup job.

Compaction is tiered: every ``fan_in`` batches are merged into one directory, and likewise at each
higher tier. Rewrites per row and directories per read therefore grow only logarithmically. With
``by_day``, the table is partitioned by ``dt`` and each partition is compacted independently, so a
batch touches only the partitions it contains.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wikisift.operators.ranking import latest
from wikisift.session import unless_set
from wikisift.sources import filesystem
from wikisift.sources.tables import create_literal_df

# Maps each partition ("" if unpartitioned) to its (directory, batch count) pairs, oldest first.
_PartsByPartition = dict[str, list[tuple[str, int]]]

# File open overhead dominates when writing many small partitions, so spread them across all cores.
_SMALL_WRITE_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def collect_distinct_dates(df: DataFrame) -> list[date]:
    return [row.dt for row in df.select("dt").distinct().collect()]


class StoredTable:
    """Base class for versioned Parquet tables.

    ``version`` is the number of commits, and ``details`` is the writer's metadata from the latest one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_day: bool = False,
        fan_in: int = 8,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark, self.schema = spark, schema
        self.columns = StructType.fromDDL(schema).names
        self._path, self._data = path, f"{path}/data"
        self._by_day, self._fan_in = by_day, fan_in
        self.version = self._count_commits()
        self._last_batch, self._parts, self.details = self._read_commit(self.version)

    def __contains__(self, batch: str | None) -> bool:
        if batch is None:
            return False
        return batch == self._last_batch or filesystem.exists(
            self.spark, self._marker(batch)
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``days`` of a date-partitioned table."""
        partitions = (
            self._parts.keys()
            if days is None
            else self._parts.keys() & {f"dt={day}" for day in days}
        )
        return self._resolve(
            {partition: self._parts[partition] for partition in sorted(partitions)}
        ).select(self.columns)

    def rewind(self, version: int) -> None:
        """Roll back to the snapshot at ``version`` for subsequent reads and writes.

        To keep this table consistent with another, write it first and record its version in the
        other's commit. If the job stops between the writes, rewinding to that version undoes the first.
        """
        _, self._parts, self.details = self._read_commit(version)

    def unused_folders(self) -> list[str]:
        """List directories that are superseded or orphaned. Call only while no job is writing."""
        referenced = {folder for tiers in self._parts.values() for folder, _ in tiers}
        names = filesystem.list_visible_names(self.spark, self._data)
        return [f"{self._data}/{name}" for name in names if name not in referenced]

    def _resolve(self, parts: _PartsByPartition) -> DataFrame:
        """Return the rows in ``parts`` that are visible to readers."""
        return self._scan(parts)

    def _merge(self, parts: _PartsByPartition, is_full_compaction: bool) -> DataFrame:
        """Return the compacted rows of ``parts``: the newest directories, or all in a full compaction."""
        return self._resolve(parts)

    def _add(
        self, batch: str | None, df: DataFrame, details: dict, replace: bool = False
    ) -> None:
        if batch in self:
            return
        parts, to_compact = dict(self._parts), {}
        for partition, folder in self._write(df).items():
            parts[partition] = [
                *([] if replace else parts.get(partition, [])),
                (folder, 1),
            ]
            total_batches, tier_size = sum(count for _, count in parts[partition]), 1
            while total_batches % (tier_size * self._fan_in) == 0:
                tier_size *= self._fan_in
            if (
                len(
                    lower_tiers := [
                        (name, count)
                        for name, count in parts[partition]
                        if count < tier_size
                    ]
                )
                > 1
            ):
                to_compact[partition] = lower_tiers
        if to_compact:
            compacted = self._write(
                self._merge(
                    to_compact, all(to_compact[key] == parts[key] for key in to_compact)
                )
            )
            for partition, lower_tiers in to_compact.items():
                batch_count = sum(count for _, count in lower_tiers)
                parts[partition][-len(lower_tiers) :] = (
                    [(compacted[partition], batch_count)]
                    if partition in compacted
                    else []
                )
        self._commit(batch, parts, details)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and map each written partition to that directory's name."""
        folder = f"load={uuid.uuid4()}"
        if not self._by_day:
            df.write.parquet(f"{self._data}/{folder}")
            return {"": folder}
        with unless_set(df.sparkSession, _SMALL_WRITE_TASKS_CONF):
            # Rebalance to write few files per date while still splitting skewed partitions.
            df.hint("rebalance", "dt").write.parquet(
                f"{self._data}/{folder}", partitionBy="dt"
            )
        return dict.fromkeys(
            filesystem.list_visible_names(self.spark, f"{self._data}/{folder}"), folder
        )

    def _scan(self, parts: _PartsByPartition, schema: str | None = None) -> DataFrame:
        schema = schema or self.schema
        paths = [
            f"{self._data}/{folder}/{partition}"
            for partition, tiers in parts.items()
            for folder, _ in tiers
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        # Cap file listing parallelism; otherwise Spark launches one task per directory.
        with unless_set(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"},
        ):
            df = reader.parquet(*map(filesystem.escape_glob, paths))
        return df.select(StructType.fromDDL(schema).names)

    def _commit_file(self, version: int) -> str:
        return f"{self._path}/versions/{version:010d}.json"

    def _marker(self, batch: str) -> str:
        return f"{self._path}/batches/{hashlib.sha256(batch.encode()).hexdigest()}"

    def _count_commits(self) -> int:
        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(version))

        if filesystem.exists(self.spark, f"{self._path}/commits"):
            raise ValueError(
                f"{self._path} has the layout of an earlier release; load it into a new folder"
            )
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _read_commit(
        self, version: int
    ) -> tuple[str | None, _PartsByPartition, dict[str, Any]]:
        if not version:
            return None, {}, {}
        commit = json.loads(
            filesystem.read_text(self.spark, self._commit_file(version))
        )
        parts = {
            partition: list(map(tuple, tiers))
            for partition, tiers in commit["parts"].items()
        }
        return commit["batch"], parts, commit["details"]

    def _commit(
        self, batch: str | None, parts: _PartsByPartition, details: dict[str, Any]
    ) -> None:
        # Idempotency checks use only the latest commit and marker files, so write the previous
        # batch's marker before superseding its commit.
        if self._last_batch is not None and not filesystem.exists(
            self.spark, self._marker(self._last_batch)
        ):
            filesystem.write_bytes(self.spark, self._marker(self._last_batch), b"")
        commit = json.dumps({"batch": batch, "parts": parts, "details": details})
        filesystem.publish_text(
            self.spark, *self._commit_file(self.version + 1).rsplit("/", 1), commit
        )
        self.version, self._last_batch, self._parts, self.details = (
            self.version + 1,
            batch,
            parts,
            details,
        )


class AppendTable(StoredTable):
    """An append-only table."""

    def append(self, batch: str | None, df: DataFrame, **details: Any) -> None:
        """Append ``df``. Idempotent per ``batch``."""
        self._add(batch, df.select(self.columns), details)


class DailyAppendTable(AppendTable):
    """An append-only table partitioned by ``dt``, for jobs that reuse the appended rows downstream."""

    def __init__(self, spark: SparkSession, path: str, schema: str, fan_in: int = 8):
        super().__init__(spark, path, schema, by_day=True, fan_in=fan_in)
        self._writes: list[dict[str, str]] = []

    def append_and_read(self, batch: str | None, df: DataFrame) -> DataFrame:
        """Append ``df`` and read it back, or return the input rows if ``batch`` was already committed."""
        self._writes = []
        self.append(batch, df)
        if not self._writes:
            return df.select(self.columns)
        # Read only the first write; a second one is a compaction that includes older rows.
        return self._scan(
            {partition: [(folder, 1)] for partition, folder in self._writes[0].items()}
        )

    def has_day(self, day: Column) -> Column:
        """Check whether a partition exists for ``day``, without opening any files."""
        return (
            F.find_in_set(
                F.concat(F.lit("dt="), day.cast("string")), F.lit(",".join(self._parts))
            )
            > 0
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        self._writes.append(super()._write(df))
        return self._writes[-1]


class DailyOverwriteTable(StoredTable):
    """A table partitioned by ``dt`` in which each batch overwrites whole partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, by_day=True)

    def replace_days(self, batch: str | None, df: DataFrame, **details: Any) -> None:
        """Overwrite the date partitions present in ``df``. Idempotent per ``batch``."""
        self._add(batch, df.select(self.columns), details, replace=True)


class AggregatingTable(StoredTable):
    """A table that aggregates rows with the same key, e.g. by sum or max.

    ``combine`` reduces rows to one per key and must be associative, so that it can be applied
    incrementally. An upsert therefore does not need to read existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        **table_options,
    ):
        super().__init__(spark, path, schema, **table_options)
        self._combine = combine

    def upsert(self, batch: str | None, df: DataFrame, **details: Any) -> None:
        """Merge ``df`` into the table's aggregates. Idempotent per ``batch``."""
        # Union with an empty DataFrame to coerce the input columns to the table's types.
        self._add(
            batch, self._combine(self._scan({}).union(df.select(self.columns))), details
        )

    def _resolve(self, parts: _PartsByPartition) -> DataFrame:
        needs_aggregation = any(len(tiers) > 1 for tiers in parts.values())
        return (
            self._combine(self._scan(parts)) if needs_aggregation else self._scan(parts)
        )


class UpsertTable(StoredTable):
    """A keyed table with last-write-wins semantics. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **table_options,
    ):
        super().__init__(spark, path, schema, **table_options)
        self.keys = list(keys)

    def upsert(
        self, batch: str | None, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Idempotent per ``batch``.

        Keys must be unique across ``df`` and ``deleted`` combined.
        """
        changes = df.select(*self.columns, F.lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(batch, changes.withColumn("_version", F.lit(self.version)), {})

    def _resolve(self, parts: _PartsByPartition) -> DataFrame:
        # The oldest directory holds most of the rows, so anti-join it and deduplicate only the deltas.
        base_df = self._versions(
            {partition: tiers[:1] for partition, tiers in parts.items()}
        )
        delta_df = self._versions(
            {partition: tiers[1:] for partition, tiers in parts.items()}
        )
        current_df = base_df.join(delta_df, self.keys, "left_anti").unionByName(
            latest(delta_df, self.keys, ["_version"])
        )
        return current_df.filter("NOT _deleted")

    def _merge(self, parts: _PartsByPartition, is_full_compaction: bool) -> DataFrame:
        latest_df = latest(self._versions(parts), self.keys, ["_version"])
        return latest_df.filter("NOT _deleted") if is_full_compaction else latest_df

    def _versions(self, parts: _PartsByPartition) -> DataFrame:
        return self._scan(parts, f"{self.schema}, _deleted boolean, _version int")
