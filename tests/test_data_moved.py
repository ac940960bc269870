"""Tests for shuffle and write volume: jobs must not move rows that a change does not affect."""

from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from eventlens.operators import scoring
from eventlens.operators.merging import patch
from eventlens.plans import loading, silver
from eventlens.plans.gate import QualityGate
from eventlens.plans.silver import refresh_silver, sync_silver
from eventlens.plans.upserts import upsert
from eventlens.queries.dashboard import dashboard_refresh
from eventlens.sources import tables
from eventlens.sources.landing import Landing
from eventlens.sources.tables import Table
from eventlens.sources.warehouse import TableFiles, Warehouse
from tests.support import create_df, write_landing_file, values

SYMBOLS = ("AA", "BB", "CC")
DAYS = [date(2025, 10, 1) + timedelta(days=offset) for offset in range(200)]


@pytest.fixture
def landing(spark, warehouse, tmp_path) -> Landing:
    """Create a landing zone with daily bars for three companies and import it into the warehouse."""
    bars = [
        (symbol, str(day), 1.0, 1.0, 1.0, 10.0, 100)
        for symbol in SYMBOLS
        for day in DAYS
    ]
    write_landing_file(
        tmp_path, "price_history", [(seq, *bar) for seq, bar in enumerate(bars)]
    )
    for name in ("index_members", "company_profiles"):
        write_landing_file(
            tmp_path, name, [(symbol, symbol, "Energy") for symbol in SYMBOLS]
        )
    landing = Landing(spark, str(tmp_path))
    loading.import_legacy_tables(
        warehouse, landing, tables.MEMBERS, tables.PROFILES, tables.BARS
    )
    return landing


@pytest.fixture
def writes(landing) -> Iterator[mock.Mock]:
    with mock.patch.object(
        Warehouse, "stage", autospec=True, side_effect=Warehouse.stage
    ) as stage_spy:
        yield stage_spy


def count_rows_written(stage_spy: mock.Mock, table: Table, *, rearranged: bool) -> int:
    calls = (
        call
        for call in stage_spy.call_args_list
        if call.kwargs.get("rearrange", True) == rearranged
    )
    return sum(call.args[2].count() for call in calls if call.args[1] == table)


def test_nightly_sync_writes_daily_rows_without_repartitioning(
    spark, warehouse, writes
):
    sync_silver(QualityGate(warehouse)).require()
    warehouse.save(
        tables.PROFILES, create_df(spark, "company_profiles", [("AA", "AA", "Mining")])
    )
    sync_silver(QualityGate(warehouse)).require()
    sector_counts = warehouse.read(tables.SILVER_DAILY).groupBy("sector").count()
    assert dict(sector_counts.collect()) == {"Energy": 400, "Mining": 200}
    assert count_rows_written(writes, tables.SILVER_DAILY, rearranged=True) == 0


def stage_closes(warehouse: Warehouse, *rows: tuple) -> TableFiles:
    return warehouse.stage(
        tables.BARS,
        create_df(warehouse.spark, "symbol string, date date, close double", rows),
    )


def test_patch_upsert_merges_only_the_updated_date_range_per_symbol(warehouse, landing):
    warehouse.append(stage_closes(warehouse, (None, DAYS[30], 7.0)))
    merge_spy = mock.Mock(side_effect=patch)
    upsert(
        stage_closes(
            warehouse,
            ("AA", DAYS[29], 5.0),
            ("AA", DAYS[32], None),
            ("ZZ", DAYS[0], 6.0),
        ),
        merge_spy,
    )
    assert values(merge_spy.call_args.args[0], "symbol", "date") == [
        ("AA", day) for day in DAYS[29:33]
    ]
    bars = warehouse.read(tables.BARS)
    changed_rows = values(
        bars.filter("close IS DISTINCT FROM 10"), "symbol", "date", "close", "volume"
    )
    assert changed_rows == [
        (None, DAYS[30], 7, None),
        ("AA", DAYS[29], 5, 100),
        ("ZZ", DAYS[0], 6, None),
    ]
    assert bars.count() == 602


def test_dashboard_computes_baselines_from_recent_months_only(spark, landing, tmp_path):
    write_landing_file(
        tmp_path,
        "trade_ticks",
        [(seq, "AA", 10.0, 199.0 + seq, "2026-04-20 14:00:00") for seq in range(2)],
    )
    for name in ("recent_bars", "minute_bars"):
        write_landing_file(tmp_path, name, [])
    with mock.patch.object(
        scoring, "with_trading_recency", side_effect=scoring.with_trading_recency
    ) as recency_spy:
        counts = dict(dashboard_refresh(spark, landing.folder).collect())
    assert (len(counts), counts["recent_alerts"], counts["sector_drilldown"]) == (
        11,
        1,
        3,
    )
    assert values(recency_spy.call_args.args[0], "date")[0] == date(2026, 2, 1)


def test_incremental_refresh_writes_each_row_in_refreshed_months_once(
    warehouse, writes
):
    for _ in range(2):
        refresh_silver(
            QualityGate(warehouse),
            *map(warehouse.read, (tables.BARS, tables.MEMBERS, tables.PROFILES))
        ).require()
    assert warehouse.read(tables.SILVER_DAILY).count() == 600
    assert count_rows_written(writes, tables.SILVER_DAILY, rearranged=True) == 0
    assert count_rows_written(
        writes, tables.SILVER_DAILY, rearranged=False
    ) == 600 + 3 * (31 + 18)


def test_upsert_is_idempotent_and_preserves_rows_between_updated_dates(
    warehouse, landing
):
    updates = stage_closes(warehouse, ("AA", DAYS[29], 5.0), ("AA", DAYS[32], None))
    for _ in range(2):
        upsert(updates)
        bars = warehouse.read(tables.BARS)
        assert values(bars.filter("volume IS NULL"), "date", "close") == [
            (DAYS[29], 5),
            (DAYS[32], None),
        ]
        assert bars.count() == 600
    assert set(updates.folders) < set(warehouse.current(tables.BARS).folders)


def test_tables_use_zstd_compression(warehouse, landing):
    file_metadata = [
        pq.read_metadata(path) for path in Path(warehouse.root).rglob("*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_backfill_does_not_restate_symbols_with_unchanged_bars(
    spark, warehouse, writes
):
    sync_silver(QualityGate(warehouse)).require()
    panels = create_df(
        spark,
        "backfill_panels",
        [(1, DAYS[40], [{"symbol": "AA", "close_price": 500.0}])],
    )
    loading.backfill_bars(warehouse, panels)
    sync_silver(QualityGate(warehouse)).require()
    assert values(warehouse.read(tables.RESTATEMENTS), "symbol", "since") == [
        ("AA", date(2025, 11, 1))
    ]
    # The backfilled bar is written twice: once on ingestion and once after the merge.
    assert count_rows_written(writes, tables.BARS, rearranged=True) == 2


def test_sync_counts_changes_using_only_keys_and_row_hashes(spark, warehouse, landing):
    sync_silver(QualityGate(warehouse)).require()
    warehouse.save(
        tables.PROFILES, create_df(spark, "company_profiles", [("AA", "AA", "Mining")])
    )
    updated_bar = {"symbol": "BB", "open_price": 2.0}
    inserted_bar = {"symbol": "CC", "close_price": 10.0}
    panels = [
        (1, DAYS[40], [updated_bar]),
        (2, DAYS[-1] + timedelta(days=1), [inserted_bar]),
    ]
    loading.backfill_bars(warehouse, create_df(spark, "backfill_panels", panels))
    with mock.patch.object(
        silver, "classify_changes", side_effect=silver.classify_changes
    ) as classify_spy:
        sync_silver(QualityGate(warehouse)).require()
    assert [df.columns for df in classify_spy.call_args.args[:2]] == [
        ["symbol", "date", "digest"]
    ] * 2
    assert values(
        warehouse.read(tables.SILVER_RUNS), "inserted", "updated", order=["run_at"]
    ) == [(600, 0), (1, 201)]
