"""Serving tables on plain Parquet, with atomic appends, overwrites and upserts.

Spark's overwrite mode clears a directory before writing to it, so a failed job loses the table. Here every write
is an ordinary partitioned Parquet write to a new directory, and a commit file (see `commits`) then lists the
directories in each time partition ("period"), a UTC day or hour. Until that file exists readers see the previous
version, and a change rewrites only the directories whose time ranges it overlaps.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MICROSECOND,
    as_utc,
    in_range,
    utc_date,
    utc_hour_label,
)
from tickloom.operators.skew import salted_range_partition
from tickloom.schemas import TableSpec, enforce_schema, reporting_nulls
from tickloom.sources import parquet
from tickloom.sources.commits import Batch, CommitLog, Part, Periods, Version, together
from tickloom.sources.files import HadoopDirectory

# Files per write for a small partition. Higher values cause a small-files problem as history grows.
_WRITERS_PER_DAY = 8
_WRITERS_PER_HOUR = 1

# Directory counts above which a partition is compacted: while it is being written to, and once writes to it stop.
_MAX_DIRS = 256
_MAX_DIRS_AT_REST = 32

# A reader may fall this many commits behind before the files of its version can be deleted.
_KEPT_VERSIONS = 60

# Suffix of the directory for rows older than a change, split off so that the next change doesn't rewrite them.
_EARLIER = "_earlier"

# The query ID under which the commit log counts `move_out` operations.
_MOVES = "moves"

# Takes the existing rows and the incoming rows, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class AppendOnlyTable(Protocol):
    """Interface for a table used as an append-only streaming sink."""

    def create(self) -> None: ...

    def read(self) -> DataFrame: ...

    def append(self, rows: DataFrame, batch: Batch) -> None: ...


class Table(AppendOnlyTable, Protocol):
    """Interface for a serving table backed by files or a database."""

    def exists(self) -> bool: ...

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame: ...

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None: ...

    def upsert(self, updates: DataFrame) -> None: ...


class ConcurrentWriteError(RuntimeError):
    """Another writer modified one of the partitions first. Nothing was committed, so the write can be retried."""


def _partition_overlaps_range(
    label: str, start: datetime | None, end: datetime | None
) -> bool:
    """Return whether a partition overlaps a time range. Its label is an ISO prefix of all its timestamps."""
    ends_before = start is not None and label < as_utc(start).isoformat()[: len(label)]
    begins_after = end is not None and label > as_utc(end - MICROSECOND).isoformat()
    return not (ends_before or begins_after)


class ParquetTable:
    """An initially empty table that supports one writer per partition at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._folder = HadoopDirectory(spark, path)
        self._log = CommitLog(self._folder)
        self._last_needed: dict[str, int] = {}
        self._last_written: set[str] = set()

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def only_grows(self) -> bool:
        """Return whether the table has only been appended to, so none of its files contains a superseded row."""
        return self._log.latest().only_grows

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        self._commit({}, dropped={}, seen={})

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally filtered to a time range with partition pruning."""
        version = self._log.latest()
        partitions = version.only(
            label
            for label in version.periods
            if _partition_overlaps_range(label, start, end)
        )
        return self._scan(partitions).filter(
            in_range(self.spec.time_column, start, end)
        )

    def read_periods_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that the given rows fall into."""
        return self._scan(self._stored_periods_of(self._log.latest(), rows))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without a shuffle. A micro-batch that is already committed adds nothing."""
        base = self._log.latest()
        if base.holds(batch):
            # A stateful query saves its state only when the batch is computed, so run it and discard the output.
            rows.write.format("noop").mode("append").save()
            return
        self._commit(
            written := self._write(base, rows), dropped={}, seen={}, batch=batch
        )
        self._tidy(written)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, range-partitioning files by the sort columns to enable data skipping."""
        base = self._log.latest()
        written = self._write(base, self._clustered(rows))
        self._commit(
            written,
            dropped=base.periods,
            seen=base.view(base.periods | written),
            revises=True,
        )

    def compact(self) -> None:
        """Rewrite, in sort order, the partitions that span multiple directories."""
        base = self._log.latest()
        self._compact(
            base, [label for label, parts in base.periods.items() if len(parts) > 1]
        )

    def upsert(self, updates: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique in ``updates`` and must not change partition."""
        self.merge(
            updates,
            lambda existing, incoming: self._without_keys(
                existing, incoming
            ).unionByName(incoming),
        )

    def merge(
        self, updates: DataFrame, merge_fn: MergeFunction, batch: Batch | None = None
    ) -> None:
        """Write ``merge_fn(existing, updates)`` where updates may match existing keys, and append the rest as is.

        Pass the source micro-batch if the merge is not idempotent.
        """
        base = self._log.latest()
        if base.holds(batch):
            return
        written, overlapping = self._write_beside(base, updates)
        if overlapping:
            staged = {label: written.pop(label) for label in overlapping}
            merged = self._gathered(
                merge_fn(self._scan(overlapping), self._scan(staged))
            )
            latest_start = max(part.first for (part,) in staged.values())
            is_earlier = (
                F.unix_micros(self.spec.time_column) < latest_start
                if self._time_is_in_key
                else None
            )
            written = together(
                written, self._timed(self._write(base, merged, is_earlier))
            )
        self._commit(
            written,
            dropped=overlapping,
            seen=base.view(overlapping | written),
            batch=batch,
            revises=True,
        )
        self._tidy(written)

    def insert_missing(self, candidates: DataFrame) -> DataFrame:
        """Insert and return rows with new keys, without rewriting existing files. Input keys must be unique.

        The existing keys are first semi-joined to the incoming ones. When there are few of those, as in a
        micro-batch, Spark filters during the scan and the existing partitions aren't shuffled.
        """
        base = self._log.latest()
        key = list(self.spec.key)
        written, overlapping = self._write_beside(base, candidates)
        if overlapping:
            staged = {label: written.pop(label) for label in overlapping}
            incoming = self._scan(staged)
            existing = self._scan(overlapping).filter(self._within_times_of(staged))
            missing = self._without_keys(
                incoming,
                existing.select(key).distinct().join(incoming, key, "left_semi"),
            )
            written = together(
                written, self._timed(self._write(base, self._gathered(missing)))
            )
        self._commit(written, dropped={}, seen=base.view(overlapping | written))
        self._tidy(written)
        return self._scan(written)

    def exchange(
        self, deletes: DataFrame, inserts: DataFrame, batch: Batch | None = None
    ) -> None:
        """Atomically delete some rows and insert others, for updates that change a row's key or partition."""
        base = self._log.latest()
        if not base.holds(batch):
            affected = self._stored_periods_of(base, deletes)
            rows = self._without_keys(self._scan(affected), deletes).unionByName(
                inserts
            )
            written = self._write(base, self._gathered(rows))
            self._commit(
                written, dropped=affected, seen=affected, batch=batch, revises=True
            )

    def move_out(
        self, first_kept: date, sink: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass rows before ``first_kept`` to ``sink``, then delete them unless it raises or they change concurrently.

        ``sink`` also receives the move's sequence number, which stays the same across retries until one succeeds.
        """
        base = self._log.latest()
        if expired := base.only(
            label for label in base.periods if label < first_kept.isoformat()
        ):
            move_batch = Batch(_MOVES, base.last_batches.get(_MOVES, 0) + 1)
            sink(self._scan(expired), move_batch.number)
            self._commit(
                {}, dropped=expired, seen=expired, batch=move_batch, revises=True
            )

    def unused_folders(self) -> list[str]:
        """List directories the current version doesn't reference. They can be deleted while no write is running."""
        in_use = self._log.latest().writes
        return [
            self._folder.uri(name)
            for name in self._folder.names("write-*")
            if name not in in_use
        ]

    @cached_property
    def _period(self) -> Column:
        if not self.spec.time_column:
            return F.lit("all")
        return (utc_hour_label if self.spec.hourly else utc_date)(self.spec.time_column)

    @property
    def _time_is_in_key(self) -> bool:
        """Whether the key includes the time column. Only then can key lookups prune directories by time range."""
        return self.spec.time_column in self.spec.key

    def _within_times_of(self, partitions: Periods) -> Column:
        if not self._time_is_in_key:
            return F.lit(True)
        bounds = [
            micros
            for parts in partitions.values()
            for part in parts
            for micros in (part.first, part.last)
        ]
        return F.col(self.spec.time_column).between(
            *(F.timestamp_micros(F.lit(agg(bounds))) for agg in (min, max))
        )

    def _without_keys(self, rows: DataFrame, excluded: DataFrame) -> DataFrame:
        return rows.join(excluded, list(self.spec.key), "left_anti")

    def _stored_periods_of(self, version: Version, rows: DataFrame) -> Periods:
        if not version.periods:
            return {}
        return version.only(
            label
            for (label,) in rows.select(self._period.cast("string"))
            .distinct()
            .collect()
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance each time partition onto a few tasks. After a hash shuffle every task would write a file to each.

        Adaptive query execution splits any shuffle partition that is still too large.
        """
        num_writers = _WRITERS_PER_HOUR if self.spec.hourly else _WRITERS_PER_DAY
        writer_id = F.pmod(F.xxhash64(*self.spec.key), F.lit(num_writers))
        return rows.withColumns({"_period": self._period, "_writer": writer_id}).hint(
            "rebalance", "_period", "_writer"
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return salted_range_partition(
            rows.withColumn("_period", self._period),
            ["_period", *self.spec.sort_columns],
        )

    def _scan(self, partitions: Periods) -> DataFrame:
        paths = [
            self._folder.uri(part.folder)
            for parts in partitions.values()
            for part in parts
        ]
        return parquet.read(self.spark, self.spec.schema, *paths)

    def _write(
        self, base: Version, rows: DataFrame, is_earlier: Column | None = None
    ) -> Periods:
        partition_col = self.spec.period_column
        label = (
            self._period
            if is_earlier is None
            else F.concat_ws("", self._period, F.when(is_earlier, _EARLIER))
        )
        labelled = enforce_schema(rows, self.spec.schema).withColumn(
            partition_col, label
        )
        ordered = labelled.sortWithinPartitions(partition_col, *self.spec.sort_columns)
        name = self._folder.new_name("write")
        try:
            with reporting_nulls():
                parquet.write(ordered, self._folder.uri(name), [partition_col])
        except Exception:
            self._folder.remove(name)
            raise
        self._last_needed[name] = base.number
        written: Periods = {}
        for subdir in self._folder.names(f"{name}/{partition_col}=*"):
            written.setdefault(
                subdir.partition("=")[2].removesuffix(_EARLIER), []
            ).append(Part(f"{name}/{subdir}"))
        return written

    def _timed(self, written: Periods) -> Periods:
        """Add min and max timestamps to each directory of a single write, if the key includes the time column."""
        if not (written and self._time_is_in_key):
            return written
        ts = F.unix_micros(self.spec.time_column)
        subdir = F.element_at(F.split("file_path", "/"), -2)
        file_stats = (
            self._scan(written)
            .groupBy("_metadata.file_path")
            .agg(F.min(ts).alias("a"), F.max(ts).alias("z"))
        )
        ranges = {
            name: bounds
            for name, *bounds in file_stats.groupBy(subdir)
            .agg(F.min("a"), F.max("z"))
            .collect()
        }
        return {
            label: [
                Part(part.folder, *ranges[part.folder.partition("/")[2]])
                for part in parts
            ]
            for label, parts in written.items()
        }

    def _write_beside(self, base: Version, rows: DataFrame) -> tuple[Periods, Periods]:
        """Stage rows in one directory per partition. Return those and the existing directories they overlap in time.

        Staging first computes the rows only once, and provides their partitions, time ranges and size.
        """
        written = self._timed(self._write(base, self._gathered(rows)))
        overlaps = {
            label: list(filter(new.meets, base.periods.get(label, [])))
            for label, (new,) in written.items()
        }
        return written, {label: parts for label, parts in overlaps.items() if parts}

    def _tidy(self, written: Periods) -> None:
        """Compact partitions that this writer has fragmented. Compaction is skipped on a write conflict."""
        base = self._log.latest()
        limits = dict.fromkeys(self._last_written, _MAX_DIRS_AT_REST) | dict.fromkeys(
            written, _MAX_DIRS
        )
        self._last_written = set(written)
        with suppress(ConcurrentWriteError):
            self._compact(
                base,
                [
                    label
                    for label, parts in base.only(limits).items()
                    if len(parts) > limits[label]
                ],
            )

    def _compact(self, base: Version, labels: list[str]) -> None:
        if fragmented := base.only(labels):
            written = self._timed(
                self._write(base, self._clustered(self._scan(fragmented)))
            )
            self._commit(written, dropped=fragmented, seen=fragmented)

    def _commit(
        self,
        added: Periods,
        dropped: Periods,
        seen: Periods,
        batch: Batch | None = None,
        revises: bool = False,
    ) -> None:
        """Commit a write with optimistic concurrency control: fail if the partitions in ``seen`` have changed."""
        latest = self._log.latest()
        if latest.number and not (added or dropped or batch):
            return
        if latest.holds(batch) or latest.view(seen) != seen:
            raise ConcurrentWriteError(
                f"another writer has changed the same part of {self._folder.uri()}"
            )
        retained = {
            label: [part for part in parts if part not in dropped.get(label, [])]
            for label, parts in latest.view(added | dropped).items()
        }
        self._remove_own_leftovers(
            self._log.commit(latest, together(retained, added), batch, revises)
        )

    def _remove_own_leftovers(self, version: Version) -> None:
        """Delete this instance's writes that no recent version references, so a long stream doesn't fill the disk."""
        in_use = version.writes
        for name, last_used_version in list(self._last_needed.items()):
            if name in in_use:
                self._last_needed[name] = version.number
            elif version.number - last_used_version > _KEPT_VERSIONS:
                self._folder.remove(name)
                del self._last_needed[name]
