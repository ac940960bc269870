from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from eventlens.operators.merging import patch
from eventlens.plans.housekeeping import compact, expire_ticks
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.upserts import insert_new, upsert
from eventlens.settings import DEFAULT_SETTINGS
from eventlens.sources.counting import RowCounter
from eventlens.sources.scratch import (
    materialize,
    release,
    new_scratch_path,
    short_lived_scratch,
)
from eventlens.sources.tables import ACCEPTED_TICKS, Partitioning, Table
from eventlens.sources.warehouse import (
    ConcurrentModificationError,
    MicroBatch,
    Warehouse,
)
from tests.support import create_df, parse_utc, values

NOTES = Table("notes", "n int")
LEFT, RIGHT = (Table(name, "n int", group="pair") for name in ("left", "right"))
CLOSES = Table(
    "closes", "date date, close double", ("date",), Partitioning("month", "date")
)
JANUARY, FEBRUARY, MARCH = (date(2026, month, 9) for month in (1, 2, 3))


@pytest.fixture
def stage(spark, warehouse):
    return lambda table, *rows: warehouse.stage(
        table, create_df(spark, table.schema, rows)
    )


def test_staged_rows_are_invisible_until_published(warehouse, stage):
    staged = stage(NOTES, [1])
    assert not warehouse.has(NOTES)
    assert warehouse.read(NOTES).dtypes == [("n", "int")]
    assert warehouse.read(NOTES).isEmpty()
    warehouse.replace(staged)
    assert values(Warehouse(warehouse.spark, warehouse.root).read(NOTES), "n") == [1]


def test_snapshot_is_isolated_from_later_commits(warehouse, stage):
    warehouse.replace(stage(LEFT, [1]), stage(RIGHT, [1]))
    snapshot = warehouse.snapshot(LEFT, RIGHT)
    warehouse.replace(stage(LEFT, [2]), stage(RIGHT, [2]))
    assert [values(files.rows, "n") for files in snapshot] == [[1], [1]]
    assert [values(files.rows, "n") for files in warehouse.snapshot(LEFT, RIGHT)] == [
        [2],
        [2],
    ]


def test_commit_across_table_groups_is_rejected(warehouse, stage):
    with pytest.raises(ValueError, match="one group"):
        warehouse.replace(stage(LEFT, [1]), stage(NOTES, [1]))


def test_micro_batch_append_is_idempotent(warehouse, stage):
    for n, batch in enumerate([("a", 0), ("a", 0), ("b", 0), ("a", 1)]):
        warehouse.append(stage(NOTES, [n]), MicroBatch(*batch))
    assert values(warehouse.read(NOTES), "n") == [0, 2, 3]


def test_concurrent_appends_are_all_committed(spark, warehouse, stage):
    staged = run_in_parallel(spark, *(partial(stage, NOTES, [n]) for n in range(6)))
    run_in_parallel(
        spark,
        *(partial(Warehouse(spark, warehouse.root).append, files) for files in staged),
    )
    assert values(warehouse.read(NOTES), "n") == list(range(6))


def test_swap_rejects_stale_snapshot(warehouse, stage):
    warehouse.replace(stage(NOTES, [1]))
    stale_snapshot = warehouse.current(NOTES)
    warehouse.replace(stage(NOTES, [2]))
    with pytest.raises(ConcurrentModificationError):
        warehouse.swap(stale_snapshot, stage(NOTES, [3]))


def test_upsert_rewrites_only_affected_partitions(warehouse, stage):
    initial_files = stage(CLOSES, (JANUARY, 1.0), (FEBRUARY, 2.0))
    warehouse.replace(initial_files)
    updates = stage(CLOSES, (FEBRUARY, None), (MARCH, 3.0))
    upsert(updates)
    assert values(warehouse.read(CLOSES), "date", "close") == [
        (JANUARY, 1),
        (FEBRUARY, None),
        (MARCH, 3),
    ]
    january_folder, february_folder = initial_files.folders
    assert january_folder in warehouse.current(CLOSES).folders
    expected_unused = {
        february_folder,
        updates.folders[0].rpartition("/")[0],
        "_published/closes/000000000001.json",
    }
    assert set(warehouse.unused_paths()) == {
        f"{warehouse.root}/{path}" for path in expected_unused
    }


def test_unused_paths_excludes_unmanaged_paths(warehouse, stage):
    warehouse.replace(stage(NOTES, [1]))
    for unmanaged_path in (
        "landing/trade_ticks.parquet",
        "notes/by_hand",
        "_checkpoints/scoring",
    ):
        Path(warehouse.root, unmanaged_path).mkdir(parents=True)
    assert warehouse.unused_paths() == []


def test_long_lived_reader_sees_latest_version_after_old_versions_are_deleted(
    spark, warehouse, stage
):
    reader = Warehouse(spark, warehouse.root)
    warehouse.replace(stage(NOTES, [1]))
    assert reader.has(NOTES)
    for n in (2, 3):
        warehouse.replace(stage(NOTES, [n]))
    for path in map(Path, warehouse.unused_paths()):
        if path.is_file():
            path.unlink()
    assert values(reader.read(NOTES), "n") == [3]


def test_compaction_merges_fragmented_partitions_and_preserves_batch_ids(
    warehouse, stage
):
    for batch_id, day in enumerate([JANUARY, JANUARY, JANUARY, MARCH]):
        warehouse.append(
            stage(CLOSES, (day, float(batch_id))), MicroBatch("stream", batch_id)
        )
    march_folder = warehouse.current(CLOSES).folders[-1]
    compact(warehouse, CLOSES, max_folders=2)
    warehouse.append(stage(CLOSES, (MARCH, 3.0)), MicroBatch("stream", 3))
    assert values(warehouse.read(CLOSES), "close") == [0, 1, 2, 3]
    assert len(warehouse.current(CLOSES).folders) == 2
    assert march_folder in warehouse.current(CLOSES).folders


def test_compaction_skips_folder_larger_than_the_rest(warehouse, stage):
    large_batch = stage(NOTES, *([n] for n in range(20_000)))
    for files in (large_batch, stage(NOTES, [1]), stage(NOTES, [2])):
        warehouse.append(files)
    compact(warehouse, NOTES, max_folders=2)
    assert warehouse.current(NOTES).folders[:-1] == large_batch.folders
    assert warehouse.read(NOTES).count() == 20_002


def test_unchanged_keys_are_not_rewritten_by_later_batches(warehouse, stage):
    prices = Table("prices", "symbol string, price int", ("symbol",), revision="price")
    batches = [
        stage(prices, *rows)
        for rows in ([("A", 1), ("B", 1)], [("A", 2)], [("A", 3), ("C", 3)])
    ]
    for files in batches:
        warehouse.append(files)
    assert batches[0].folders[0] in warehouse.current(prices).folders
    assert values(warehouse.read(prices), "symbol", "price") == [
        ("A", 3),
        ("B", 1),
        ("C", 3),
    ]
    compact(warehouse, prices, max_folders=2)
    assert values(warehouse.current(prices).rows, "symbol", "price") == [
        ("A", 3),
        ("B", 1),
        ("C", 3),
    ]


def test_row_counter_counts_rows_in_pruned_plan_branch(spark):
    counter = RowCounter(spark.range(5), "id > 1")
    materialize(counter.rows.join(spark.range(5).limit(0), "id"))
    assert counter.value() == 3


def test_patch_keeps_existing_value_when_update_is_null(warehouse, stage):
    warehouse.replace(stage(CLOSES, (JANUARY, 1.0), (FEBRUARY, 2.0)))
    upsert(stage(CLOSES, (JANUARY, 5.0), (FEBRUARY, None)), patch)
    assert values(warehouse.read(CLOSES), "date", "close") == [
        (JANUARY, 5),
        (FEBRUARY, 2),
    ]


def test_insert_new_does_not_overwrite_existing_rows(warehouse, stage):
    insert_new(stage(CLOSES, (JANUARY, 1.0)))
    insert_new(stage(CLOSES, (JANUARY, 5.0), (FEBRUARY, 2.0)))
    assert values(warehouse.read(CLOSES), "date", "close") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]


def test_ticks_expire_at_exactly_the_retention_age(warehouse, stage):
    settings = replace(DEFAULT_SETTINGS, as_of=parse_utc("2026-04-29 06:00"))
    cutoff = parse_utc("2026-04-22 06:00")
    offsets = [
        timedelta(days=-3),
        timedelta(seconds=-1),
        timedelta(0),
        timedelta(seconds=1),
        timedelta(days=400),
    ]
    staged = stage(
        ACCEPTED_TICKS,
        *({"seq": seq, "ts": cutoff + offset} for seq, offset in enumerate(offsets)),
    )
    warehouse.replace(staged)
    for _ in range(2):
        expire_ticks(warehouse, ACCEPTED_TICKS, settings)
        assert values(warehouse.read(ACCEPTED_TICKS), "seq") == [3, 4]
    assert staged.folders[-1] in warehouse.current(ACCEPTED_TICKS).folders


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with short_lived_scratch(spark):
        (scoped_file,) = run_in_parallel(
            spark, lambda: get_first_input_file(materialize(spark.range(1)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_release_deletes_only_scratch_tables(spark, stage):
    scratch_df = materialize(spark.range(1))
    staged_df = stage(NOTES, [1]).rows
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, staged_df)]
    release(scratch_df, staged_df)
    assert [path.exists() for path in paths] == [False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
