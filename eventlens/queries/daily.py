"""Queries for the silver daily table: full builds, incremental refreshes and restatements."""

import logging

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import sectors
from eventlens.operators.bars import clean_bars
from eventlens.operators.daily import silver_daily as daily_rows
from eventlens.plans import loading
from eventlens.plans.gate import QualityGate
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.silver import refresh_silver, restate_silver, sync_silver
from eventlens.reports.inputs import find_alias_candidates
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.tables import (
    BARS,
    MEMBERS,
    PROFILES,
    RESTATEMENTS,
    SILVER_DAILY,
    SILVER_RUNS,
)
from eventlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def sector_map(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each symbol's sector and industry from its profile, falling back to the member list."""
    landing = Landing(spark, folder)
    return sectors.sector_map(
        landing.read("company_profiles"), landing.read("index_members"), settings
    )


def sector_alias_candidates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sectors that are split in two because the member list and the profiles spell their names differently."""
    return find_alias_candidates(
        Landing(spark, folder).read("index_members"),
        sector_map(spark, folder, settings),
        settings,
    )


def silver_daily(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per index member and day with rounded prices, return, moving averages, sector and period.

    Applies the same validation, writes and bookkeeping as any initial run. Rows are returned even if a check blocks them.
    """
    landing = Landing(spark, folder)
    quality_gate = QualityGate(Warehouse.temporary(spark))
    bars = clean_bars(landing.read("price_history"))
    return refresh_silver(
        quality_gate,
        bars,
        landing.read("index_members"),
        landing.read("company_profiles"),
        settings,
    ).rows


def silver_daily_incremental(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the silver daily table after a full run, a load of recent bars and an incremental run."""
    return _run_incremental_loads(Landing(spark, folder), settings, runs=1).read(
        SILVER_DAILY
    )


def incremental_run_log(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the run log for a full run, an incremental run after loading recent bars, and an incremental rerun."""
    runs = _run_incremental_loads(Landing(spark, folder), settings, runs=2).read(
        SILVER_RUNS
    )
    return runs.selectExpr("row_number() OVER (ORDER BY run_at) AS run_no", "*").drop(
        "run_at"
    )


def restate_silver_after_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the silver daily rows inserted or updated by the backfill, regardless of their age."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, PROFILES, BARS)
    existing_bars, members, profiles = (
        warehouse.read(table) for table in (BARS, MEMBERS, PROFILES)
    )
    initial_silver = daily_rows(
        existing_bars,
        members,
        sectors.sector_map(profiles, members, settings),
        settings,
    )

    def backfill() -> DataFrame:
        try:
            return loading.backfill_bars(warehouse, landing.read("backfill_panels"))
        except loading.NoMemberList as error:
            log.error("%s", error)
            return existing_bars.limit(0)

    corrected_bars, _ = run_in_parallel(
        spark,
        backfill,
        lambda: warehouse.save(SILVER_DAILY, initial_silver, rearrange=False),
    )
    return restate_silver(warehouse, corrected_bars, settings)


def restated_symbols(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the symbols whose history is restated after the member load, backfill and profile refresh, with reasons."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, PROFILES, BARS)
    sync_silver(QualityGate(warehouse), settings)
    loading.load_member_list(
        warehouse, landing.read_strictly("member_listing"), settings
    )
    try:
        run_in_parallel(
            spark,
            lambda: loading.backfill_bars(warehouse, landing.read("backfill_panels")),
            lambda: loading.refresh_profiles(
                warehouse, landing.read("profile_responses"), settings
            ),
        )
    except loading.NoMemberList as error:
        log.error("%s", error)
    sync_silver(QualityGate(warehouse), settings)
    return warehouse.read(RESTATEMENTS).drop("run_at")


def _run_incremental_loads(
    landing: Landing, settings: Settings, runs: int
) -> Warehouse:
    warehouse = Warehouse.temporary(landing.spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, PROFILES, BARS)

    def refresh() -> None:
        refresh_silver(
            QualityGate(warehouse),
            *(warehouse.read(table) for table in (BARS, MEMBERS, PROFILES)),
            settings
        )

    refresh()
    loading.load_daily_bars(warehouse, landing.read("recent_bars"))
    for _ in range(runs):
        refresh()
    return warehouse
