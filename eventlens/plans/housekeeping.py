"""Retention and compaction for streaming and log tables. Run these only from the table's single writer."""

import time
from dataclasses import replace
from datetime import UTC, timedelta
from functools import partial
from operator import eq

from eventlens.functions.sql import literal
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.storage import Storage
from eventlens.sources.tables import Table
from eventlens.sources.warehouse import TableFiles, Warehouse


def expire_ticks(
    warehouse: Warehouse, table: Table, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Delete ticks at or before the retention cutoff from a table partitioned by day.

    Fully expired partitions are dropped without a scan; only the cutoff day's partition is rewritten.
    """
    cutoff = (settings.as_of - settings.tick_retention).astimezone(UTC)
    expiring = warehouse.current(table).only(lambda day: day <= cutoff.date())
    if expiring.folders:
        cutoff_partition = expiring.only(lambda day: day == cutoff.date())
        retained_df = cutoff_partition.rows.filter(
            f"{table.partitioning.column} > {literal(cutoff)}"
        )
        warehouse.swap(expiring, warehouse.stage(table, retained_df))


class Expiry:
    """Runs `expire_ticks` periodically for a stream, advancing `settings.as_of` by the elapsed time."""

    def __init__(
        self,
        settings: Settings = DEFAULT_SETTINGS,
        every: timedelta = timedelta(hours=1),
    ) -> None:
        self._settings = settings
        self._every = every
        self._started = time.monotonic()
        self._due: dict[Table, timedelta] = {}

    def run_if_due(self, warehouse: Warehouse, table: Table) -> None:
        elapsed = timedelta(seconds=time.monotonic() - self._started)
        if elapsed >= self._due.get(table, elapsed):
            expire_ticks(
                warehouse,
                table,
                replace(self._settings, as_of=self._settings.as_of + elapsed),
            )
            self._due[table] = elapsed + self._every


def compact(warehouse: Warehouse, table: Table, max_folders: int = 50) -> None:
    """Compact the small files of each partition that has more than `max_folders` folders.

    Superseded row versions are dropped. Probed tables are range-partitioned so each file covers a distinct time range.
    """
    stored = warehouse.current(table)
    partitions = (
        [stored.only(partial(eq, day)) for day in stored.partitions]
        if table.partitioning
        else [stored]
    )
    folders = tuple(
        folder
        for partition in partitions
        if len(partition.folders) > max_folders
        for folder in _select_folders_to_compact(partition)
    )
    if folders:
        files_to_compact = replace(stored, folders=folders)
        df = files_to_compact.latest_rows
        partitioning = table.partitioning
        compacted_df = (
            df.repartitionByRange(partitioning.column)
            if partitioning and partitioning.probed
            else df.hint("rebalance")
        )
        warehouse.swap(files_to_compact, warehouse.stage(table, compacted_df))


def _select_folders_to_compact(partition: TableFiles) -> list[str]:
    """Skip folders larger than all smaller ones combined, so a row is rewritten only as its table doubles in size."""
    storage = Storage(partition.warehouse.spark, partition.warehouse.root)
    sizes = {
        folder: storage.size(f"{partition.warehouse.root}/{folder}")
        for folder in partition.folders
    }
    folders = sorted(sizes, key=sizes.get)
    while len(folders) > 2 and sizes[folders[-1]] > sum(map(sizes.get, folders[:-1])):
        folders.pop()
    return folders
