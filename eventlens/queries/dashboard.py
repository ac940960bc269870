"""The dashboard's questions, answered straight from a landing folder."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from eventlens.operators import prices, scoring
from eventlens.operators.ticks import latest_ticks
from eventlens.plans.baselines import published_baselines
from eventlens.plans.building import publish_all
from eventlens.plans.dashboard import refresh_dashboard
from eventlens.plans.gate import QualityGate
from eventlens.plans.lookups import get_chart_points, lookup_company_facts
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.study import Study
from eventlens.queries.inputs import (
    compute_recorded_baselines,
    read_recorded_ticks,
    scored_ticks,
    stage_landed_star,
)
from eventlens.reports import companies, live, pickers, sectors, series
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import FACT_DAILY
from eventlens.sources.warehouse import Warehouse
from eventlens.streaming.alerts import start_scoring

DEFAULT_SECTORS = (
    "Technology",
    "Energy",
    "Retail",
    "Mining",
    "Media",
    "Medicine",
    "Nowhere",
)


def dashboard_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the star, score the ticks, rebuild the dashboard from both, and count the rows of each dataset."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)

    def baselines() -> DataFrame:
        warehouse.replace(*stage_landed_star(warehouse, folder, settings))
        return published_baselines(warehouse, settings)

    start_scoring(
        landing.stream("trade_ticks"), baselines, warehouse, settings, send_alerts=False
    ).awaitTermination()
    counts = (
        rows.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, rows in refresh_dashboard(warehouse, landing, settings).items()
    )
    return reduce(DataFrame.union, counts)


def published_star_lookups(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    chosen: Sequence[str] = DEFAULT_SECTORS,
) -> DataFrame:
    """Publish the star; then read from it alone the price chart of every listed symbol and the sectors' trends."""
    warehouse = Warehouse.temporary(spark)
    publish_all(QualityGate(warehouse), stage_landed_star(warehouse, folder, settings))
    return get_chart_points(
        warehouse,
        Landing(spark, folder).read("member_listing").select("symbol"),
        chosen,
    )


def market_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The headline numbers: stocks, sectors up, down and flat, and the best and the worst sector."""
    study = Study.from_landing(spark, folder, settings)
    return sectors.market_kpis(study.profiles, study.sector_impact, settings)


def sector_leaderboard(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The sectors from most helped to most hurt, with direction and relative strength."""
    return sectors.sector_leaderboard(
        Study.from_landing(spark, folder, settings).sector_impact, settings
    )


def headline_sectors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The two sectors that gained most and the two that lost most."""
    return sectors.headline_sectors(
        Study.from_landing(spark, folder, settings).sector_impact
    )


def fair_winners(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The three stocks that gained most, among those with enough history before the event."""
    return companies.fair_winners(
        Study.from_landing(spark, folder, settings).companies, settings
    )


def market_timeline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The whole market's mean return, day by day."""
    return series.market_timeline(Study.from_landing(spark, folder, settings).facts)


def bridged_timeline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The market timeline as a line before and a line after the event, which meet in one point."""
    return series.bridged_timeline(market_timeline(spark, folder, settings))


def weekly_sector_performance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each sector's mean return and mean close, week by week."""
    return series.compute_weekly_sector_performance(
        Study.from_landing(spark, folder, settings).facts
    )


def weekly_sector_pivot(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weekly mean returns as a matrix of weeks by the first five sectors."""
    return series.pivot_weekly_sector_returns(
        weekly_sector_performance(spark, folder, settings)
    )


def weekly_sector_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The same matrix as dated chart series, one per sector."""
    return series.weekly_sector_series(weekly_sector_pivot(spark, folder, settings))


def aligned_period_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each stock's closes before and after the event, side by side and joined at a bridge day."""
    return series.align_period_series(Study.from_landing(spark, folder, settings).facts)


def symbol_price_history(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    symbol: str = "ZUVAQO",
) -> DataFrame:
    """One stock's closes in date order, read from the stored fact table."""
    warehouse = Warehouse.temporary(spark)
    study = Study.from_landing(spark, folder, settings)
    warehouse.save(FACT_DAILY, study.fact_daily)
    company = study.company_keys.filter(col("symbol") == symbol)
    return series.price_history(
        lookup_company_facts(warehouse.current(FACT_DAILY), company), symbol
    )


def last_valid_close(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's last known close in the recent daily bars and in the one-minute bars."""
    landing = Landing(spark, folder)
    return prices.get_last_valid_close(
        landing.read("recent_bars"), landing.read("minute_bars")
    )


def latest_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's percent change between its last two known daily closes."""
    return prices.get_latest_daily_change(Landing(spark, folder).read("recent_bars"))


def display_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The most current price of every company, and where it comes from."""
    return prices.get_display_prices(
        *_load_companies_and_latest_ticks(spark, folder, settings),
        last_valid_close(spark, folder)
    )


def sector_drilldown(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """All companies of every sector from most helped to most hurt, with their current price."""
    listed, latest = _load_companies_and_latest_ticks(spark, folder, settings)
    return companies.sector_drilldown(
        listed,
        prices.get_display_prices(listed, latest, last_valid_close(spark, folder)),
    )


def top_movers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The ten most helped and ten most hurt of the companies that trade live, with price and daily change."""
    listed, latest = _load_companies_and_latest_ticks(spark, folder, settings)
    shown = prices.get_display_prices(listed, latest, last_valid_close(spark, folder))
    return companies.top_movers(
        listed, latest, shown, latest_daily_change(spark, folder)
    )


def symbol_lookup(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    search: str = " zuvaqo ",
) -> DataFrame:
    """The company that a typed search text names, with its event figures and its live price."""
    listed = Study.from_landing(spark, folder, settings).companies
    return companies.lookup_symbol(
        listed, latest_ticks(read_recorded_ticks(spark, folder)), search
    )


def live_price_board(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The newest price and impact of the first 50 live symbols by name."""
    latest = latest_ticks(read_recorded_ticks(spark, folder))
    return live.price_board(
        scoring.score_ticks(
            latest, compute_recorded_baselines(spark, folder, settings), settings
        )
    )


def recent_trades(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The ten newest scored ticks."""
    return live.get_recent_trades(scored_ticks(spark, folder, settings))


def recent_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The 20 newest ticks that raised an alert."""
    return live.recent_alerts(scored_ticks(spark, folder, settings))


def alert_digest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The newest alerts condensed into one banner with a tier and the symbols concerned."""
    return live.alert_digest(recent_alerts(spark, folder, settings))


def distinct_values(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The trading days, sectors and live symbols that filters and pickers offer."""
    study = Study.from_landing(spark, folder, settings)
    rows = study.silver.join(
        study.profiles.selectExpr("symbol", "true AS in_fact"), "symbol", "left"
    )
    # A sector is on the charts if one of its facts has a return.
    days = rows.selectExpr(
        "date", "if(in_fact AND daily_return_pct IS NOT NULL, sector, NULL) AS sector"
    )
    days = materialize(days.distinct())
    return pickers.get_distinct_values(
        {
            "date": days.select("date"),
            "sector": days.select("sector"),
            "member_sector": study.members.select("gics_sector"),
            "live_symbol": read_recorded_ticks(spark, folder).select("symbol"),
        }
    )


def _load_companies_and_latest_ticks(
    spark: SparkSession, folder: str, settings: Settings
) -> list[DataFrame]:
    return run_in_parallel(
        spark,
        lambda: Study.from_landing(spark, folder, settings).companies,
        lambda: materialize(
            latest_ticks(read_recorded_ticks(spark, folder).drop("volume"))
        ),
    )
