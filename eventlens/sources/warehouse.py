"""Parquet tables with atomic commits and snapshot isolation.

Jobs follow the write-audit-publish pattern. `stage` writes rows to a new folder that is not visible to readers.
Publishing adds a small versioned manifest listing the table's current folders, and readers use the latest
manifest. Nothing is overwritten or deleted, so a job can be safely rerun after stopping at any point,
and in-flight readers finish on the snapshot they started with.

A table supports any number of readers, but only one application may write to it at a time.

    <root>/<table>/data-<random>/[first_day=<date>/[slice=<number>/]]*.parquet
    <root>/_published/<table or group>/<number>.json
"""

import json
import re
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from eventlens.operators.picking import keep_last
from eventlens.sources.counting import WriteMetrics
from eventlens.sources.records import from_records
from eventlens.sources.scratch import new_scratch_path
from eventlens.sources.storage import Storage, new_folder_writer
from eventlens.sources.tables import Table

_PARTITION, _SLICE = "first_day", "slice"
# Other paths under the root, such as checkpoints or user files, are never listed for cleanup.
_MANAGED_FOLDER_PATTERN = re.compile(r"_published/\w+|[a-z]\w*/data-[0-9a-f]{32}")
_PUBLISH_LOCK = threading.Lock()
# Superseded folders remain until cleanup, so file size matters. The lowest compression level keeps writes cheap.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a streaming query. A table commits each at most once, even if it is replayed."""

    stream: str
    number: int


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table during this job's write. The job is safe to retry."""


@dataclass(frozen=True)
class TableFiles:
    """A set of staged or published data folders for one table."""

    warehouse: "Warehouse"
    table: Table
    folders: tuple[str, ...]

    @cached_property
    def rows(self) -> DataFrame:
        spark = self.warehouse.spark
        root = self.warehouse.root
        if not self.folders:
            return from_records(spark, [], self.table.schema).limit(0)
        paths = (f"{root}/{folder}" for folder in self.folders)
        return spark.read.schema(self.table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    @property
    def latest_rows(self) -> DataFrame:
        """`rows` deduplicated to the latest revision per key. Keys are already unique within each folder."""
        table = self.table
        if table.revision and len(self.folders) > (
            len(self.partitions) if table.partitioning else 1
        ):
            return keep_last(self.rows, table.keys, table.revision)
        return self.rows

    @property
    def partitions(self) -> set[date]:
        """The start date of each partition in these folders."""
        return {_parse_partition_date(folder) for folder in self.folders}

    def only(self, predicate: Callable[[date], bool]) -> Self:
        """Return a copy filtered to the partitions whose start date satisfies `predicate`."""
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if predicate(_parse_partition_date(folder))
            ),
        )

    def rows_in_slices_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the slices of each partition that match `keys_df`. Other slices are pruned before file listing.

        `keys_df` can be any size, since only its distinct slice values are collected to the driver.
        """
        root = self.warehouse.root
        storage = Storage(self.warehouse.spark, self.warehouse.root)
        slices = keys_df.selectExpr(self.table.partitioning.slice).distinct().collect()
        slice_names = {f"{_SLICE}={number}" for (number,) in slices}
        entries = (
            (folder, name)
            for folder in self.folders
            for name in storage.names(f"{root}/{folder}")
        )
        return replace(
            self,
            folders=tuple(
                f"{folder}/{name}" for folder, name in entries if name in slice_names
            ),
        ).rows


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has_taken(self, batch: MicroBatch) -> bool:
        return self.last_batches.get(batch.stream, -1) >= batch.number


class Warehouse:
    """Reads and writes the tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)
        self._newest_seen: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch space that lasts until the application exits."""
        return cls(spark, new_scratch_path(spark))

    def has(self, table: Table) -> bool:
        return self._newest(_get_common_group(table)).number > 0

    def has_taken(self, table: Table, batch: MicroBatch) -> bool:
        """Return whether the micro-batch is already committed to the table, which can happen on replay."""
        return self._newest(_get_common_group(table)).has_taken(batch)

    def current(self, table: Table) -> TableFiles:
        return self.snapshot(table)[0]

    def snapshot(self, *tables: Table) -> list[TableFiles]:
        """Return a consistent snapshot of tables in the same group."""
        folders = self._newest(_get_common_group(*tables)).folders
        return [
            TableFiles(self, table, tuple(_filter_table_folders(folders, table)))
            for table in tables
        ]

    def read(self, table: Table) -> DataFrame:
        """Return the published rows, or an empty DataFrame if the table was never published."""
        return self.current(table).latest_rows

    def stage(
        self,
        table: Table,
        df: DataFrame,
        *,
        rearrange: bool = True,
        totals: WriteMetrics | None = None,
    ) -> TableFiles:
        """Write the table's declared columns from `df` to a new folder without publishing it.

        Pass `rearrange=False` to skip the shuffle if `df` comes directly from the table's own files or is already
        partitioned by symbol. In the latter case, each task writes one file per month with all of its symbols' rows.
        The `totals` metrics are collected by the write tasks.
        """
        folder = f"{table.name}/data-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        df = _conform_to_schema(df, StructType.fromDDL(table.schema))
        if table.partitioning is None:
            new_folder_writer(totals.watch(df) if totals else df).options(
                **_COMPRESSION_OPTIONS
            ).parquet(path)
            return TableFiles(self, table, (folder,))
        _build_partition_writer(table, df, rearrange, totals).options(
            **_COMPRESSION_OPTIONS
        ).parquet(path)
        partitions = (
            name
            for name in self._storage.names(path)
            if name.startswith(f"{_PARTITION}=")
        )
        return TableFiles(self, table, tuple(f"{folder}/{name}" for name in partitions))

    def stage_records(self, table: Table, *records: Mapping[str, object]) -> TableFiles:
        """Stage a small number of operational records. Fields not in the table schema are ignored."""
        return self.stage(table, from_records(self.spark, records, table.schema))

    def replace(self, *staged: TableFiles, batch: MicroBatch | None = None) -> None:
        """Atomically replace the contents of each table with its staged files."""
        tables = [files.table for files in staged]
        added = [folder for files in staged for folder in files.folders]
        self._publish(
            _get_common_group(*tables),
            lambda folders: _exclude_folders(
                folders, _filter_table_folders(folders, *tables)
            )
            + added,
            batch,
        )

    def append(self, staged: TableFiles, batch: MicroBatch | None = None) -> None:
        """Append the staged files to their table."""
        self.append_together([staged], batch)

    def append_together(
        self, staged: Sequence[TableFiles], batch: MicroBatch | None = None
    ) -> None:
        """Atomically append staged files to multiple tables in the same group."""
        added = [folder for files in staged for folder in files.folders]
        self._publish(
            _get_common_group(*(files.table for files in staged)),
            lambda folders: folders + added,
            batch,
        )

    def swap(
        self, old: TableFiles, *new: TableFiles, batch: MicroBatch | None = None
    ) -> None:
        """Replace the published `old` files with the staged `new` files, leaving the rest of the table unchanged."""

        def swap_folders(folders: list[str]) -> list[str]:
            if not set(old.folders) <= set(folders):
                raise ConcurrentModificationError(old.table.name)
            return _exclude_folders(folders, old.folders) + [
                folder for files in new for folder in files.folders
            ]

        self._publish(_get_common_group(old.table), swap_folders, batch)

    def save(self, table: Table, df: DataFrame, *, rearrange: bool = True) -> DataFrame:
        """Stage `df`, replace the table's contents with it and return the stored rows."""
        staged = self.stage(table, df, rearrange=rearrange)
        self.replace(staged)
        return staged.rows

    def unused_paths(self) -> list[str]:
        """List unreferenced paths: superseded, expired or blocked data folders, and old manifests.

        The list also includes paths that running jobs have just staged or are still reading, so cleanup is left to
        the storage administrator. A path is safe to delete once it has been listed for longer than any job runs.
        """
        groups = self._storage.names(f"{self.root}/_published")
        versions = {group: self._newest(group) for group in groups}
        referenced = {
            folder for version in versions.values() for folder in version.folders
        }
        referenced |= {
            _get_version_path(group, version.number)
            for group, version in versions.items()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = (
            path
            for name in self._storage.names(self.root)
            for path in self._inside(name)
        )
        unreferenced = []
        for path in filter(_MANAGED_FOLDER_PATTERN.fullmatch, candidates):
            unreferenced += _exclude_folders(
                self._inside(path) if path in referenced_parents else [path], referenced
            )
        return [f"{self.root}/{path}" for path in unreferenced]

    def _inside(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in self._storage.names(f"{self.root}/{folder}")
        ]

    def _publish(
        self,
        group: str,
        update_folders: Callable[[list[str]], list[str]],
        batch: MicroBatch | None,
    ) -> None:
        """Commit the group's next version. A lock serializes commits across the application's threads."""
        with _PUBLISH_LOCK:
            version = self._newest(group)
            if batch and version.has_taken(batch):
                return
            last_batches = version.last_batches | dict([batch] if batch else [])
            manifest = json.dumps(
                {
                    "folders": update_folders(version.folders),
                    "last_batches": last_batches,
                }
            )
            if not self._storage.publish_text(
                f"{self.root}/{_get_version_path(group, version.number + 1)}", manifest
            ):
                raise ConcurrentModificationError(group)

    def _newest(self, group: str) -> _Version:
        def version_exists(number: int) -> bool:
            return self._storage.exists(
                f"{self.root}/{_get_version_path(group, number)}"
            )

        # Streams add a version per batch, so scanning forward from the cached version is cheaper than a full listing.
        number = self._newest_seen.get(group, 0)
        if not version_exists(number):
            names = self._storage.names(f"{self.root}/_published/{group}")
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while version_exists(number + 1):
            number += 1
        self._newest_seen[group] = number
        if number == 0:
            return _Version()
        return _Version(
            number,
            **json.loads(
                self._storage.read_text(
                    f"{self.root}/{_get_version_path(group, number)}"
                )
            ),
        )


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema`. Use `select` if the types match, since `df.to` rebuilds arrays outside codegen."""
    source_fields = {column.simpleString() for column in df.schema}
    return (
        df.select(schema.names)
        if all(column.simpleString() in source_fields for column in schema)
        else df.to(schema)
    )


def _build_partition_writer(
    table: Table, df: DataFrame, rearrange: bool, totals: WriteMetrics | None
) -> DataFrameWriter:
    partitioning = table.partitioning
    partition_exprs = {_PARTITION: partitioning.first_day()} | (
        {_SLICE: partitioning.slice} if partitioning.slice else {}
    )
    df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in partition_exprs.items())
    )
    options = {}
    if partitioning.by == "month" and rearrange:
        # Ticks arrive by day, but bars are grouped by symbol. Rebalance to avoid a small file per task per month.
        df = df.hint("rebalance", *partition_exprs)
    if totals:
        df = totals.watch(df)
    if partitioning.by == "month":
        # Sorting by key lets single-symbol queries skip most Parquet pages.
        df = df.sortWithinPartitions(*partition_exprs, *table.keys)
    elif partitioning.probed:
        df = df.sortWithinPartitions(*partition_exprs, partitioning.column)
        options = {
            "parquet.page.row.count.limit": 2048,
            f"parquet.bloom.filter.enabled#{partitioning.column}": True,
            # Sized for every second of a day; files with fewer distinct timestamps get a smaller filter.
            "parquet.bloom.filter.max.bytes": 128 << 10,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
    return new_folder_writer(df).options(**options).partitionBy(*partition_exprs)


def _get_version_path(group: str, number: int) -> str:
    return f"_published/{group}/{number:012d}.json"


def _get_common_group(*tables: Table) -> str:
    groups = {table.group or table.name for table in tables}
    if len(groups) != 1:
        raise ValueError(
            f"only tables of one group can be read or changed in one step, not {sorted(groups)}"
        )
    return groups.pop()


def _filter_table_folders(folders: Sequence[str], *tables: Table) -> list[str]:
    prefixes = tuple(f"{table.name}/" for table in tables)
    return [folder for folder in folders if folder.startswith(prefixes)]


def _exclude_folders(
    folders: Sequence[str], excluded: Sequence[str] | set[str]
) -> list[str]:
    excluded = set(excluded)
    return [folder for folder in folders if folder not in excluded]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
