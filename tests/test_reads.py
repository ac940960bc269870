"""Test that jobs avoid rescanning or recomputing data they have just written or computed."""

from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from eventlens.operators.quality import (
    CompletenessRule,
    RangeRule,
    ReferentialIntegrityRule,
    UniquenessRule,
    results,
)
from eventlens.plans import loading, silver
from eventlens.plans.building import stage_study
from eventlens.plans.gate import QualityGate
from eventlens.plans.silver import restate_silver, sync_silver
from eventlens.plans.study import Study
from eventlens.sources import tables
from eventlens.sources.landing import Landing
from eventlens.sources.warehouse import Warehouse
from eventlens.streaming.alerts import start_scoring
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    create_df,
    write_landing_file,
    collect_records,
    count_rows_scanned,
    unreadable,
    values,
)

DAYS = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(450)]


def count_file_scans(df: DataFrame) -> int:
    """Count the file scans in the physical plan of `df`, including subqueries."""
    return (
        df.alias("fresh")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan")
    )


@pytest.fixture
def landing(spark, warehouse, tmp_path) -> Landing:
    """Create a landing zone with daily bars for two companies and import it into the warehouse."""
    bars = [
        (symbol, str(day), 1.0, 1.0, 1.0, 10.0, 100)
        for symbol in ("AA", "BB")
        for day in DAYS
    ]
    write_landing_file(
        tmp_path, "price_history", [(seq, *bar) for seq, bar in enumerate(bars)]
    )
    for name in ("index_members", "company_profiles"):
        write_landing_file(
            tmp_path, name, [(symbol, symbol, "Energy") for symbol in ("AA", "BB")]
        )
    landing = Landing(spark, str(tmp_path))
    loading.import_legacy_tables(
        warehouse, landing, tables.MEMBERS, tables.PROFILES, tables.BARS
    )
    return landing


def test_quality_gate_scans_staged_table_only_for_key_checks(spark, warehouse):
    ticks_df = create_df(
        spark,
        tables.SILVER_TICKS.schema,
        [(seq, "AA", str(seq), 1.0) for seq in range(500)],
    )
    gate = QualityGate(warehouse)
    with mock.patch("eventlens.plans.gate.results", side_effect=results) as results_spy:
        assert gate.check(gate.stage(tables.SILVER_TICKS, ticks_df)).passed
    assert [
        count_file_scans(results(*call.args)) for call in results_spy.call_args_list
    ] == [1]


EDGE_CASE_BARS = [
    ("AA", DAYS[0], -INF),
    ("AA", DAYS[0], -0.1),
    (None, DAYS[40], NAN),
    (None, DAYS[40]),
    ("", DAYS[80], 1.0),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_BARS, []])
@pytest.mark.parametrize(
    "table", [tables.BARS, tables.Table("plain_bars", tables.BARS.schema)]
)
def test_write_time_rule_results_match_file_scan_results(spark, warehouse, table, rows):
    gate = QualityGate(warehouse)
    members_df = create_df(spark, "symbol string", [("AA",)])
    rules = [
        CompletenessRule("symbol"),
        UniquenessRule("symbol+date"),
        RangeRule("open", minimum=0),
        ReferentialIntegrityRule("symbol", members_df),
    ]
    staged = gate.stage(table, create_df(spark, table.schema, rows), rules)
    assert gate.check(staged).results == gate.check(staged, rules).results
    assert not gate.check(staged).passed


def test_initial_sync_counts_rows_during_write(warehouse, landing):
    with mock.patch.object(
        silver, "classify_changes", side_effect=silver.classify_changes
    ) as classify_spy:
        sync_silver(QualityGate(warehouse)).require()
    assert not classify_spy.called
    runs_df = warehouse.read(tables.SILVER_RUNS)
    assert values(
        runs_df, "records_processed", "inserted", "updated", "last_processed_date"
    ) == [(900, 900, 0, DAYS[-1])]


def test_correction_does_not_read_earlier_silver_partitions(spark, warehouse, landing):
    sync_silver(QualityGate(warehouse)).require()
    panels_df = create_df(
        spark,
        "backfill_panels",
        [(1, date(2026, 1, 5), [{"symbol": "BB", "close_price": 5.0}])],
    )
    loading.backfill_bars(warehouse, panels_df)
    with unreadable(
        warehouse.current(tables.SILVER_DAILY).only(lambda month: month.year < 2026)
    ):
        sync_silver(QualityGate(warehouse)).require()
    daily_df = warehouse.read(tables.SILVER_DAILY)
    assert (
        daily_df.count(),
        values(daily_df.filter("close = 5"), "symbol", "date"),
    ) == (900, [("BB", date(2026, 1, 5))])


def test_removed_member_is_deleted_from_partition_added_since_last_sync(
    spark, warehouse, landing
):
    sync_silver(QualityGate(warehouse)).require()
    expected = collect_records(
        warehouse.read(tables.SILVER_DAILY).filter("symbol = 'AA'")
    )
    panels_df = create_df(
        spark,
        "backfill_panels",
        [(1, date(2024, 6, 3), [{"symbol": "BB", "close_price": 5.0}])],
    )
    restate_silver(warehouse, loading.backfill_bars(warehouse, panels_df))
    warehouse.save(
        tables.MEMBERS, create_df(spark, "index_members", [("AA", "AA", "Energy")])
    )
    sync_silver(QualityGate(warehouse)).require()
    assert_rows_equal(collect_records(warehouse.read(tables.SILVER_DAILY)), expected)


def test_quarantine_write_scans_only_rejected_ticks(spark, warehouse, tmp_path):
    noon = "2026-04-20 12:00:00"
    scanned_row_counts = []
    invalid_ticks = [
        (1, None, 1.0, 1.0, noon),
        (2, "", 1.0, 1.0, noon),
        (3, "AA", NAN, 1.0, noon),
        (4, "AA", 1.0, 1.0, None),
    ]
    valid_ticks = [(seq, "AA", float(seq), None, noon) for seq in range(5, 105)]
    write_landing_file(
        tmp_path, "trade_ticks", [*invalid_ticks, *valid_ticks, valid_ticks[0]]
    )
    baseline_schema = "symbol string, sector string, impact_label string, base_price double, baseline_volume double"

    def stage_spy(table: tables.Table, df: DataFrame):
        if table == tables.UNSCORED_TICKS:
            scanned_row_counts.append(count_rows_scanned(df))
        return Warehouse.stage(warehouse, table, df)

    with mock.patch.object(warehouse, "stage", stage_spy):
        ticks_df = Landing(spark, str(tmp_path)).stream("trade_ticks")
        start_scoring(
            ticks_df, create_df(spark, baseline_schema), warehouse, send_alerts=False
        ).awaitTermination()
    assert scanned_row_counts == [4]
    rejected_ticks = values(warehouse.read(tables.UNSCORED_TICKS), "seq", "outcome")
    assert rejected_ticks == [
        (1, "no_symbol"),
        (2, "no_symbol"),
        (3, "no_price"),
        (4, "bad_time"),
    ]
    assert values(warehouse.read(tables.SCORED_TICKS), "base_price") == [5.0] * 101
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_dimensions_are_built_from_staged_companies_and_summary(
    spark, warehouse, landing, tmp_path
):
    write_landing_file(
        tmp_path,
        "company_profiles",
        [("CC", None, None), ("CC", None, None), (None, "", "Mining")],
    )
    study = Study.from_landing(spark, landing.folder)
    with mock.patch.object(
        warehouse, "stage", side_effect=warehouse.stage
    ) as stage_spy:
        staged_dfs = {
            files.table: files.rows for files in stage_study(warehouse, study, None)
        }
    input_dfs = dict(call.args for call in stage_spy.call_args_list)
    assert len(input_dfs) == stage_spy.call_count
    assert set(input_dfs[tables.DIM_SECTOR].inputFiles()) == set(
        staged_dfs[tables.SECTOR_SUMMARY].inputFiles()
    )
    assert not set(input_dfs[tables.DIM_COMPANY].inputFiles()) & set(
        study.members.inputFiles()
    )
    assert_rows_equal(
        collect_records(staged_dfs[tables.DIM_COMPANY]),
        collect_records(study.dim_company),
    )
    assert_rows_equal(
        collect_records(staged_dfs[tables.DIM_SECTOR]),
        collect_records(study.dim_sector),
    )
