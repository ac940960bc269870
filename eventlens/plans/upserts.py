"""Upserts and inserts into stored tables. Only the affected partitions are read or rewritten."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from eventlens.operators.merging import (
    overwrite,
    split_by_update_ranges,
    get_update_ranges,
)
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.probing import filter_by_time_spans
from eventlens.sources.scratch import materialize
from eventlens.sources.warehouse import TableFiles, MicroBatch

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def upsert(updates: TableFiles, merge: MergeFunction = overwrite) -> None:
    """Idempotently merge staged rows into their target table. Expects one row per key."""
    existing = find_overlapping_files(updates)
    updates.warehouse.swap(
        existing,
        *(_merge_files(existing, updates, merge) if existing.folders else [updates])
    )


def insert_new(staged: TableFiles, batch: MicroBatch | None = None) -> None:
    """Append the staged rows whose keys are not already in the table. Expects one row per key."""
    warehouse, table = staged.warehouse, staged.table
    existing = find_overlapping_files(staged)
    if existing.folders:
        # Duplicates share a timestamp, so only matching time ranges need to be checked.
        keys = list(table.keys)
        partitioned_by_day = table.partitioning and table.partitioning.by == "day"
        existing_rows = (
            filter_by_time_spans(existing, staged.rows)
            if partitioned_by_day
            else existing.rows
        )
        # Semi-join first so Spark can broadcast a small batch and scan the large table without shuffling it.
        duplicate_keys = existing_rows.select(keys).join(staged.rows, keys, "left_semi")
        staged = warehouse.stage(
            table, staged.rows.join(duplicate_keys, keys, "left_anti")
        )
    warehouse.append(staged, batch)


def find_overlapping_files(staged: TableFiles) -> TableFiles:
    """Return the published files that could share keys with the staged rows."""
    existing = staged.warehouse.current(staged.table)
    if staged.table.partitioning is None:
        return existing
    affected_partitions = staged.partitions
    return existing.only(lambda partition: partition in affected_partitions)


def _merge_files(
    existing: TableFiles, updates: TableFiles, merge: MergeFunction
) -> list[TableFiles]:
    """Return the files that replace `existing`. In monthly partitions, rows outside the update ranges are copied as is."""
    warehouse = existing.warehouse
    table = existing.table
    partitioning = existing.table.partitioning
    can_split_by_range = (
        partitioning
        and partitioning.by == "month"
        and partitioning.column in table.keys
    )
    series_keys = (
        [key for key in table.keys if key != partitioning.column]
        if can_split_by_range
        else []
    )
    if not series_keys:
        return [warehouse.stage(table, merge(existing.rows, updates.rows, table.keys))]
    # Materialize the ranges so Spark knows their size and can split existing rows during the scan, without a shuffle.
    update_ranges = materialize(
        get_update_ranges(updates.rows, series_keys, partitioning.column)
    )
    in_range, out_of_range = split_by_update_ranges(
        existing.rows, update_ranges, series_keys, partitioning.column
    )
    if merge is overwrite:
        # The staged updates are already final, so publish them without rewriting.
        unmatched = in_range.join(updates.rows, list(table.keys), "left_anti")
        return [
            warehouse.stage(
                table, out_of_range.unionByName(unmatched), rearrange=False
            ),
            updates,
        ]
    return run_in_parallel(
        warehouse.spark,
        lambda: warehouse.stage(table, out_of_range, rearrange=False),
        lambda: warehouse.stage(table, merge(in_range, updates.rows, table.keys)),
    )
