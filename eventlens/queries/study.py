"""Queries for the event study's tables and star schema.

Each table is staged, validated and audited, then published if it passes. Its rows are returned either way.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import impact, star
from eventlens.operators.drawdowns import compute_max_drawdowns
from eventlens.plans.building import publish_all, stage_impact, stage_ticks
from eventlens.plans.gate import QualityGate
from eventlens.plans.study import Study, WholeStudy
from eventlens.queries.inputs import stage_landed_star
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources import tables
from eventlens.sources.landing import Landing
from eventlens.sources.warehouse import TableFiles, Warehouse

CANDIDATE_DATES = (
    date(2025, 10, 1),
    date(2025, 11, 1),
    date(2025, 12, 1),
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 3, 1),
)


def stock_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each stock's pre- and post-event mean return, volatility and cumulative return, and its performance shift."""
    staged_metrics, _ = _publish_impact(
        Study.from_landing(spark, folder, settings), Warehouse.temporary(spark)
    )
    return staged_metrics.rows


def sector_impact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify the event's impact on each sector by the median performance shift of its stocks."""
    _, staged_sectors = _publish_impact(
        Study.from_landing(spark, folder, settings), Warehouse.temporary(spark)
    )
    return staged_sectors.rows


def event_date_sweep(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Sequence[date] = CANDIDATE_DATES,
) -> DataFrame:
    """Compute sector impact for several event dates to show how sensitive the labels are to the date."""
    return impact.sector_impact_by_event_date(
        Study.from_landing(spark, folder, settings).silver, dates, settings
    )


def drawdown_and_recovery(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each stock's maximum drawdown since the event, and whether and when it recovered to its peak."""
    return compute_max_drawdowns(Study.from_landing(spark, folder, settings).silver)


def enrich_companies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich each profile with its resolved sector and industry, sector impact label and event metrics."""
    return _validate_and_publish(
        tables.COMPANIES, Study.from_landing(spark, folder, settings).enriched_companies
    )


def silver_ticks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate raw ticks by symbol and time and add the current sector and label. Skip the write on empty input."""
    ticks = Landing(spark, folder).read("trade_ticks")
    warehouse = Warehouse.temporary(spark)
    if ticks.isEmpty():
        return warehouse.read(tables.SILVER_TICKS)
    staged_ticks = stage_ticks(
        warehouse, WholeStudy.from_landing(spark, folder, settings), ticks
    )
    publish_all(QualityGate(warehouse), [staged_ticks])
    return staged_ticks.rows


def sector_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each sector's metrics with its top five and bottom five stocks."""
    return _validate_and_publish(
        tables.SECTOR_SUMMARY,
        Study.from_landing(spark, folder, settings).sector_summary,
    )


def stock_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all stocks by cumulative return since the event."""
    return _validate_and_publish(
        tables.STOCK_RANKING, Study.from_landing(spark, folder, settings).stock_ranking
    )


def dim_date(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the date dimension from the dates that have bars."""
    return _validate_and_publish(
        tables.DIM_DATE, Study.from_landing(spark, folder, settings).dim_date
    )


def dim_company(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the company dimension with rank, event metrics and latest close."""
    return _validate_and_publish(
        tables.DIM_COMPANY, Study.from_landing(spark, folder, settings).dim_company
    )


def dim_sector(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the sector dimension with impact label, metrics, and top and bottom stocks."""
    return _validate_and_publish(
        tables.DIM_SECTOR, Study.from_landing(spark, folder, settings).dim_sector
    )


def fact_daily(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the fact table, one row per company and day, and publish it with the dimensions it references."""
    gate = QualityGate(Warehouse.temporary(spark))
    staged_tables = stage_landed_star(gate, folder, settings)
    publish_all(gate, staged_tables)
    return staged_tables[-1].rows


def fact_rejects(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count raw bars by outcome: loaded into the fact table, or rejected with a reason."""
    study = Study.from_landing(spark, folder, settings)
    history = Landing(spark, folder).read("price_history")
    return star.count_bar_outcomes(
        history, study.members, study.sector_map, study.profiles
    )


def star_top_stocks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five stocks by mean return per sector and period.

    Registers the star schema tables as SQL views as a side effect.
    """
    star_schema = star.StarSchema(
        *(
            files.rows
            for files in stage_landed_star(Warehouse.temporary(spark), folder, settings)
        )
    )
    star_schema.register_views()
    return star.get_top_stocks(star_schema)


def _publish_impact(study: Study, warehouse: Warehouse) -> list[TableFiles]:
    staged_tables = stage_impact(warehouse, study)
    publish_all(QualityGate(warehouse), staged_tables)
    return staged_tables


def _validate_and_publish(table: tables.Table, rows: DataFrame) -> DataFrame:
    return QualityGate(Warehouse.temporary(rows.sparkSession)).publish(table, rows).rows
