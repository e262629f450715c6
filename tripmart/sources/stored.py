"""Parquet tables partitioned by month or day, with atomic commits.

An in-place partition overwrite can fail partway. If the latest month were written but not the
previous one, the high-water mark would permanently skip the missing rows. Each write therefore goes
to a new directory, and a manifest, written last, lists the directories that make up the table::

    <table>/data/<write>/month=202501/part-....parquet
    <table>/versions/00000007.json

Files are never modified or deleted, so a DataFrame remains a snapshot of the version it was read from.
A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import literal, with_columns
from tripmart.functions.keys import fingerprint
from tripmart.operators.incremental import (
    days_before,
    filter_from_date,
    high_water_mark,
    exclude_batch_keys,
)
from tripmart.operators.joins import broadcast_if_few_rows
from tripmart.operators.sieve import BloomFilter
from tripmart.schemas import Schema, to_ddl
from tripmart.sources import files
from tripmart.sources.scratch import materialize, write_partitioned
from tripmart.sources.tables import inline_table

# Maps each partition value to its directories. Rows with a null time column go to partition 0.
PartitionPaths = Mapping[int, Sequence[str]]
NULL_DATE_PARTITION = 0


class PartitionGranularity(NamedTuple):
    """A table's partitioning scheme. Partition values are a prefix of YYYYMMDD, e.g. 202501 for a month."""

    name: str
    divisor: int

    def of(self, day: date) -> int:
        """Return the partition value for a date."""
        return (day.year * 10_000 + day.month * 100 + day.day) // self.divisor

    def of_column(self, time_column: str) -> str:
        """Return a SQL expression that derives the partition column from ``time_column``."""
        date_expr = f"date({time_column})"
        partition_expr = f"(year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr})) div {self.divisor}"
        return f"coalesce({partition_expr}, {NULL_DATE_PARTITION}) AS {self.name}"

    def first_day(self, partition: int) -> date:
        """Return the start date of a partition."""
        yyyymmdd = partition * self.divisor
        return date(yyyymmdd // 10_000, yyyymmdd // 100 % 100, max(yyyymmdd % 100, 1))


MONTH = PartitionGranularity("month", 100)
DAY = PartitionGranularity("day", 1)


@dataclass(frozen=True)
class Version:
    """A table snapshot, including the IDs of the loads appended so far."""

    number: int = 0
    folders: PartitionPaths = field(default_factory=dict)
    load_ids: tuple[str, ...] = ()

    def followed_by(self, partition_paths: PartitionPaths, *load_ids: str) -> "Version":
        """Return the next version, consisting of the given partition paths."""
        return Version(self.number + 1, partition_paths, (*self.load_ids, *load_ids))

    def only(self, partitions: Collection[int]) -> PartitionPaths:
        """Return the paths of the given partitions."""
        return {
            partition: paths
            for partition, paths in self.folders.items()
            if partition in partitions
        }

    def without(self, partitions: Collection[int]) -> PartitionPaths:
        """Return the paths of all partitions except the given ones."""
        return {
            partition: paths
            for partition, paths in self.folders.items()
            if partition not in partitions
        }


class UpsertResult(NamedTuple):
    """The table contents after an upsert, split into upserted rows and retained rows."""

    batch: DataFrame
    kept: DataFrame


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path``, partitioned by the month or day of ``time_column``. A missing table reads as empty.

    Rows are rebalanced on the partition column before writing, which compacts a small partition into
    one file and spreads a large one across many tasks. Use ``rebalance=False`` for rows that have
    already been through ``arranged`` or come directly from monthly files: each task then writes one
    file for every table partition it has rows for.
    """

    spark: SparkSession
    path: str
    layout: Schema
    time_column: str
    period: PartitionGranularity = MONTH

    def read(self) -> DataFrame:
        """Read all rows of the current version."""
        return self._scan(self.version().folders)

    def read_periods(
        self, partitions: Collection[int], version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions from the current or a specified version, without opening other files."""
        return self._scan((version or self.version()).only(partitions))

    def read_from(self, start_date: date | None) -> DataFrame:
        """Read the partition containing ``start_date`` and all later ones, or the whole table if None."""
        return self.read_periods(self.periods_from(start_date))

    def read_latest(self, days: int) -> DataFrame:
        """Read whole partitions guaranteed to cover the ``days`` before the table's latest row."""
        latest_partition = max(self.version().folders, default=NULL_DATE_PARTITION)
        if latest_partition == NULL_DATE_PARTITION:
            return self.read()
        return self.read_from(
            days_before(self.period.first_day(latest_partition), days)
        )

    def high_water_mark(self) -> datetime | None:
        """Return the maximum value of the time column, scanning only the latest partition."""
        version = self.version()
        if not version.folders:
            return None
        return high_water_mark(
            self._scan(version.only([max(version.folders)])), self.time_column
        )

    def periods_from(self, start_date: date | None) -> set[int]:
        """Return the existing partitions from the one containing ``start_date`` onward, or all if None."""
        first_partition = (
            NULL_DATE_PARTITION if start_date is None else self.period.of(start_date)
        )
        return {
            partition
            for partition in self.version().folders
            if partition >= first_partition
        }

    def periods_changed_since(self, base_version: Version) -> set[int]:
        """Return the partitions whose files have changed since ``base_version``."""
        previous = base_version.folders
        current = self.version().folders
        return {
            partition
            for partition in {*previous, *current}
            if previous.get(partition) != current.get(partition)
        }

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that ``df`` would be written to."""
        return {
            row[0] for row in df.selectExpr(self._period_number).distinct().collect()
        }

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for writing, so callers can add columns afterwards without another shuffle."""
        return (
            df.selectExpr("*", self._period_number)
            .hint("rebalance", self.period.name)
            .drop(self.period.name)
        )

    def replace(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(self.version().followed_by(self._write(df, rebalance)))

    def replace_periods(
        self, df: DataFrame, partitions: Collection[int], *, rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing any for which it has no rows."""
        version = self.version()
        written_paths = self._write(df, rebalance)
        if unexpected_partitions := set(written_paths) - set(partitions):
            raise ValueError(
                f"rows of {sorted(unexpected_partitions)} lie outside the periods being replaced"
            )
        self.commit(
            version.followed_by({**version.without(partitions), **written_paths})
        )

    def append(
        self, df: DataFrame, load_id: str | None = None, *, rebalance: bool = True
    ) -> set[int]:
        """Append ``df`` and return the partitions written. Repeating a ``load_id`` is a no-op."""
        version = self.version()
        if load_id in version.load_ids:
            return set()
        written_paths = self._write(df, rebalance)
        load_ids = [] if load_id is None else [load_id]
        self.commit(
            version.followed_by(
                _merge_partition_paths(version.folders, written_paths), *load_ids
            )
        )
        return set(written_paths)

    def upsert(
        self,
        batch: DataFrame,
        key_columns: Sequence[str],
        *,
        since: date | None = None,
        rebalance: bool = True,
    ) -> UpsertResult:
        """Delete existing rows whose key appears in the batch, then insert the batch.

        A key must always map to the same partition, so that only the batch's partitions need to be
        rewritten. The batch is evaluated once: its keys are read back from the written files.
        If ``since`` is set, the batch must have no earlier rows; older existing rows then skip the join.
        """
        version = self.version()
        written_paths = self._write(batch, rebalance)
        retained_paths: PartitionPaths = {}
        if affected_paths := version.only(written_paths):
            incoming = self._scan(
                {partition: written_paths[partition] for partition in affected_paths}
            )
            retained_paths = self._write(
                self._survivors(
                    affected_paths, incoming, key_columns, since, rebalance
                ),
                rebalance=False,
            )
        retained_paths = _merge_partition_paths(
            version.without(written_paths), retained_paths
        )
        self.commit(
            version.followed_by(_merge_partition_paths(retained_paths, written_paths))
        )
        return UpsertResult(self._scan(written_paths), self._scan(retained_paths))

    def version(self) -> Version:
        """Load the current version from the latest manifest."""
        manifest_names = files.list_names(self.spark, f"{self.path}/versions")
        if not manifest_names:
            return Version()
        manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{manifest_names[-1]}")
        )
        partition_paths = {
            int(partition): paths for partition, paths in manifest["folders"].items()
        }
        return Version(manifest["number"], partition_paths, tuple(manifest["load_ids"]))

    def commit(self, version: Version) -> None:
        """Commit a version atomically. Raises FileExistsError if another writer already committed that number."""
        manifest_path = f"{self.path}/versions/{version.number:08}.json"
        files.write_text_atomically(
            self.spark, manifest_path, json.dumps(vars(version), sort_keys=True)
        )

    def unused_folders(self) -> list[str]:
        """List directories left by superseded versions and uncommitted writes, for a retention job to delete."""
        write_ids = files.list_names(self.spark, f"{self.path}/data")
        on_disk = _merge_partition_paths(
            *(self._period_folders(f"data/{write_id}") for write_id in write_ids)
        )
        return sorted(
            set(self._paths(on_disk)) - set(self._paths(self.version().folders))
        )

    @property
    def _period_number(self) -> str:
        return self.period.of_column(self.time_column)

    def _survivors(
        self,
        affected_paths: PartitionPaths,
        batch: DataFrame,
        key_columns: Sequence[str],
        since: date | None,
        rebalance: bool,
    ) -> DataFrame:
        existing = self._scan(affected_paths)
        if since is None:
            shared_key_filter = BloomFilter.of_shared(key_columns, existing, batch)
            candidates, unaffected = shared_key_filter.sift(existing)
            false_positives = exclude_batch_keys(
                candidates, shared_key_filter.sift(batch).candidates, key_columns
            )
            return unaffected.union(
                self.arranged(false_positives) if rebalance else false_positives
            )
        older = existing.filter(f"date({self.time_column}) < {literal(since)}")
        # The batch normally replaces every row in the lookback window; verify this using 128-bit key hashes.
        hash_columns = {
            "_low": fingerprint(*key_columns),
            "_high": fingerprint("1", *key_columns),
        }
        recent, batch = (
            with_columns(df, **hash_columns)
            for df in (filter_from_date(existing, self.time_column, since), batch)
        )
        max_timestamp = high_water_mark(recent, self.time_column)
        if max_timestamp is None:
            return older
        # Batch rows newer than all existing rows are only checked for keys that remain unmatched.
        overlap_predicate = f"({self.time_column} <= {literal(max_timestamp)})"
        unmatched = recent.select(*hash_columns)
        for predicate in (overlap_predicate, f"{overlap_predicate} IS NOT TRUE"):
            unmatched = materialize(
                exclude_batch_keys(unmatched, batch.filter(predicate), [*hash_columns]),
                "unmatched",
            )
            if unmatched.isEmpty():
                return older
        return older.union(
            recent.join(
                broadcast_if_few_rows(unmatched), [*hash_columns], "left_semi"
            ).drop(*hash_columns)
        )

    def _write(self, df: DataFrame, rebalance: bool) -> PartitionPaths:
        write_dir = f"data/{uuid.uuid4().hex}"
        output = df.selectExpr(*self.layout, self._period_number)
        if type_mismatches := set(self.layout.items()) - set(output.dtypes):
            raise TypeError(
                f"{self.path} needs these column types: {sorted(type_mismatches)}"
            )
        if rebalance:
            output = output.hint("rebalance", self.period.name)
        write_partitioned(output, self.period.name, f"{self.path}/{write_dir}")
        return self._period_folders(write_dir)

    def _period_folders(self, write_dir: str) -> PartitionPaths:
        names = files.list_names(self.spark, f"{self.path}/{write_dir}")
        return {int(name.partition("=")[2]): [f"{write_dir}/{name}"] for name in names}

    def _paths(self, partition_paths: PartitionPaths) -> list[str]:
        return [
            f"{self.path}/{path}"
            for paths in partition_paths.values()
            for path in paths
        ]

    def _scan(self, partition_paths: PartitionPaths) -> DataFrame:
        if not partition_paths:
            return inline_table(self.spark, [], self.layout)
        return self.spark.read.schema(to_ddl(self.layout)).parquet(
            *self._paths(partition_paths)
        )


def all_rows(source: PartitionedTable | DataFrame) -> DataFrame:
    """Return ``source`` as a DataFrame, reading it in full if it is a table."""
    return source.read() if isinstance(source, PartitionedTable) else source


def _merge_partition_paths(*mappings: PartitionPaths) -> PartitionPaths:
    merged: dict[int, list[str]] = {}
    for mapping in mappings:
        for partition, paths in mapping.items():
            merged.setdefault(partition, []).extend(paths)
    return merged
