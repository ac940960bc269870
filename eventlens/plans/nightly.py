"""The nightly pipeline and the initial setup job, which ends with a nightly run.

Neither job checkpoints its progress. Every step is atomic and idempotent, so an interrupted job
can be resumed by rerunning it with the same arguments.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.times import format_timestamp
from eventlens.operators.star import StarSchema
from eventlens.plans import loading
from eventlens.plans.building import publish_all, read_star, stage_study
from eventlens.plans.failures import recording_failure
from eventlens.plans.gate import QualityGate
from eventlens.plans.silver import sync_silver
from eventlens.plans.study import WholeStudy
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.tables import BARS, MEMBERS, PROFILES, SCORED_TICKS, SILVER_DAILY
from eventlens.sources.warehouse import Warehouse


def run_nightly(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    event_date: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StarSchema:
    """Load the day's bars, rebuild and validate the study tables, and return the published star schema.

    The first run against an empty `output_folder` imports the members, profiles and bar history from `input_folder`.
    Ticks come from the streaming job's output, falling back to the landing zone if that job has never run.
    A critical finding raises `QualityError` and leaves the previous star schema in place.
    """
    landing = Landing(spark, input_folder)
    warehouse = Warehouse(spark, output_folder)
    with recording_failure(warehouse, "nightly", "read_inputs"):
        loading.import_legacy_tables(warehouse, landing, MEMBERS, PROFILES, BARS)
        recent = landing.read("recent_bars")
        ticks = _read_ticks(warehouse, landing)
    return run_night(
        warehouse,
        recent,
        ticks,
        replace(settings, event_date=event_date or settings.event_date),
    )


def run_setup(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> StarSchema:
    """Bootstrap an empty warehouse from a member listing, a year of backfill data, profile responses and recent bars."""
    landing = Landing(spark, input_folder)
    warehouse = Warehouse(spark, output_folder)
    with recording_failure(warehouse, "setup", "load_member_list"):
        loading.load_member_list(
            warehouse, landing.read_strictly("member_listing"), settings
        ).require()
    with recording_failure(warehouse, "setup", "backfill_bars"):
        loading.backfill_bars(warehouse, landing.read("backfill_panels"))
    with recording_failure(warehouse, "setup", "refresh_profiles"):
        loading.refresh_profiles(warehouse, landing.read("profile_responses"), settings)
    with recording_failure(warehouse, "setup", "read_inputs"):
        recent = landing.read("recent_bars")
    return run_night(warehouse, recent, None, settings)


def run_night(
    warehouse: Warehouse,
    recent: DataFrame,
    ticks: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StarSchema:
    """Run the nightly pipeline on the stored members, profiles and bars, plus the given `recent` bars and raw ticks."""
    gate = QualityGate(warehouse)
    with recording_failure(warehouse, "nightly", "load_daily_bars"):
        loading.load_daily_bars(warehouse, recent)
    with recording_failure(warehouse, "nightly", SILVER_DAILY.name):
        sync_silver(gate, settings).require()
    with recording_failure(warehouse, "nightly", "build_tables"):
        study = WholeStudy(
            *(warehouse.read(table) for table in (SILVER_DAILY, MEMBERS, PROFILES)),
            settings,
        )
        staged = stage_study(
            gate, study, None if ticks is None or ticks.isEmpty() else ticks
        )
    with recording_failure(warehouse, "nightly", "publish_tables"):
        for validation in publish_all(gate, staged):
            validation.require()
    return read_star(warehouse)


def _read_ticks(warehouse: Warehouse, landing: Landing) -> DataFrame | None:
    if warehouse.has(SCORED_TICKS):
        scored_ticks = warehouse.read(SCORED_TICKS)
        return scored_ticks.selectExpr(
            "seq", "symbol", "price", "volume", f"{format_timestamp('ts')} AS tick_time"
        )
    return landing.read("trade_ticks") if landing.has("trade_ticks") else None
