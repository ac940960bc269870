"""Member, bar and profile loads, applied on top of the existing tables in the landing folder."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.operators import bars, members, profiles
from eventlens.operators.picking import filter_by_symbols
from eventlens.plans import loading
from eventlens.plans.building import read_star
from eventlens.plans.failures import report_exhausted_tasks
from eventlens.plans.gate import QualityError
from eventlens.plans.nightly import run_night, run_nightly, run_setup
from eventlens.reports import inputs as reports
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.tables import BARS, DIM_COMPANY, MEMBERS, PROFILES, TASK_OUTBOX
from eventlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bar history with parsed dates, deduplicated by symbol and date."""
    return loading.read_history(Landing(spark, folder))


def stale_profiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return members whose profile is missing, has no sector, or exceeds the maximum age."""
    landing = Landing(spark, folder)
    return profiles.find_stale_profiles(
        landing.read("index_members"), landing.read("company_profiles"), settings
    )


def member_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the members that the weekly load would add, remove or update, with their bar counts."""
    landing = Landing(spark, folder)
    incoming_members = members.clean_members(landing.read("member_listing"))
    return members.diff_members(
        landing.read("index_members"),
        incoming_members,
        bars.clean_bars(landing.read("price_history")),
    )


def daily_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the nightly bar load: count inserts, updates and closes overwritten with null per trading session."""
    landing = Landing(spark, folder)
    incoming_bars = bars.build_session_bars(
        landing.read("recent_bars"), landing.read("index_members")
    )
    return reports.count_load_changes(
        bars.clean_bars(landing.read("price_history")), incoming_bars
    )


def profile_refresh_outcomes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview which stale profiles the refresh would resolve and which need a retry."""
    responses = Landing(spark, folder).read("profile_responses")
    return reports.classify_refresh_outcomes(
        stale_profiles(spark, folder, settings), responses
    )


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of trading sessions that are missing from members' stored bars and need a backfill."""
    landing = Landing(spark, folder)
    stored_bars = bars.clean_bars(landing.read("price_history"))
    return reports.find_history_gaps(
        filter_by_symbols(stored_bars, landing.read("index_members"))
    )


def load_member_list(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean and return the incoming member list. Overwrite the stored list only if the row count is within range."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS)
    return loading.load_member_list(
        warehouse, landing.read_strictly("member_listing"), settings
    ).members


def load_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert members' latest trading sessions and return the stored bars with date strings added."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, BARS)
    loading.load_daily_bars(warehouse, landing.read("recent_bars"))
    return bars.with_date_strings(warehouse.read(BARS))


def backfill_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from wide-format downloads and return the stored bars. No-op if the member list is missing."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, BARS)
    _try_run_job(loading.backfill_bars, warehouse, landing.read("backfill_panels"))
    return warehouse.read(BARS)


def refresh_company_profiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh stale profiles and return all stored profiles with a `refreshed` flag."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, PROFILES)
    try:
        refresh_result = loading.refresh_profiles(
            warehouse, landing.read("profile_responses"), settings
        )
    except loading.NoMemberList as exc:
        log.error("%s", exc)
        return warehouse.read(PROFILES).withColumn("refreshed", lit(False))
    refreshed_symbols = refresh_result.profiles.select(
        "symbol", lit(True).alias("refreshed")
    )
    return (
        warehouse.read(PROFILES)
        .join(refreshed_symbols, "symbol", "left")
        .fillna({"refreshed": False})
    )


def nightly_analytics_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the nightly pipeline and return the published fact table joined to its three dimensions.

    The result is empty if a quality check blocks the run.
    """
    warehouse = Warehouse.temporary(spark)
    _try_run_job(
        run_nightly, spark, folder, warehouse.root, settings.event_date, settings
    )
    return _join_fact_to_dimensions(warehouse)


def second_night_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the pipeline for two consecutive nights and return the final fact table joined to its dimensions.

    A member list load, a backfill and a profile refresh run in between. The result is empty if the second run is blocked.
    """
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, MEMBERS, PROFILES, BARS)
    recent_bars = landing.read("recent_bars")
    ticks = landing.read("trade_ticks")
    first_run_bars = recent_bars.filter(
        recent_bars.bar_time < settings.as_of - timedelta(days=1)
    )
    _try_run_job(run_night, warehouse, first_run_bars, ticks, settings)
    _try_run_job(
        loading.load_member_list,
        warehouse,
        landing.read_strictly("member_listing"),
        settings,
    )
    _try_run_job(loading.backfill_bars, warehouse, landing.read("backfill_panels"))
    _try_run_job(
        loading.refresh_profiles, warehouse, landing.read("profile_responses"), settings
    )
    is_published = _try_run_job(run_night, warehouse, recent_bars, ticks, settings)
    return _join_fact_to_dimensions(warehouse).filter(lit(is_published))


def first_time_setup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap a new warehouse and return its company dimension, which is empty if a quality check blocks setup."""
    warehouse = Warehouse.temporary(spark)
    _try_run_job(run_setup, spark, folder, warehouse.root, settings)
    return warehouse.read(DIM_COMPANY)


def job_failure_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a chat notification for each failed task in the scheduler log that exhausted its retries."""
    warehouse = Warehouse.temporary(spark)
    report_exhausted_tasks(warehouse, Landing(spark, folder).read("task_attempts"))
    return warehouse.read(TASK_OUTBOX).drop("message")


def _try_run_job(job: Callable, *args: object) -> bool:
    """Run a job and return True on success. On a quality failure or missing member list, log it and return False."""
    try:
        job(*args)
    except (QualityError, loading.NoMemberList) as exc:
        log.error("%s", exc)
        return False
    return True


def _join_fact_to_dimensions(warehouse: Warehouse) -> DataFrame:
    star_schema = read_star(warehouse)
    fact = star_schema.fact_daily.select(
        "date_sk",
        "company_sk",
        "sector_sk",
        "close",
        "daily_return_pct",
        "moving_avg_30d",
    )
    return (
        fact.join(
            star_schema.dim_date.select("date_sk", "week_key", "period"), "date_sk"
        )
        .join(
            star_schema.dim_company.select(
                "company_sk", "symbol", "rank", "performance_shift"
            ),
            "company_sk",
        )
        .join(
            star_schema.dim_sector.select("sector_sk", "sector", "impact_label"),
            "sector_sk",
        )
        .select(
            *fact.columns,
            "week_key",
            "period",
            "symbol",
            "rank",
            "performance_shift",
            "sector",
            "impact_label"
        )
    )
