"""Rebuilding the dashboard's tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from eventlens.operators.prices import (
    get_display_prices,
    get_last_valid_close,
    get_latest_daily_change,
)
from eventlens.operators.ticks import latest_ticks
from eventlens.plans.building import read_star
from eventlens.plans.parallel import run_in_parallel
from eventlens.reports import companies, live, sectors, series
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import DASHBOARD_TABLES, SCORED_TICKS
from eventlens.sources.warehouse import TableFiles, Warehouse


def refresh_dashboard(
    warehouse: Warehouse, landing: Landing, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Rebuild every dataset of the dashboard, publish them all in one step, and return them as stored.

    Each input is opened once, which fixes its files, so a nightly run or a stream that publishes meanwhile
    cannot make two datasets disagree.
    """
    star = read_star(warehouse)
    scored = warehouse.read(SCORED_TICKS)
    daily_bars = landing.read("recent_bars")
    minute_bars = landing.read("minute_bars")

    def stage(
        name: str, report: Callable[..., DataFrame], *inputs: object
    ) -> TableFiles:
        return warehouse.stage(DASHBOARD_TABLES[name], report(*inputs))

    def from_the_star() -> list[TableFiles]:
        weekly_pivot = series.pivot_weekly_sector_returns(
            series.compute_weekly_sector_performance(star.fact_daily)
        )
        return run_in_parallel(
            warehouse.spark,
            partial(
                stage,
                "market_kpis",
                sectors.market_kpis,
                star.dim_company,
                star.dim_sector,
                settings,
            ),
            partial(
                stage, "headline_sectors", sectors.headline_sectors, star.dim_sector
            ),
            partial(
                stage,
                "sector_leaderboard",
                sectors.sector_leaderboard,
                star.dim_sector,
                settings,
            ),
            partial(
                stage,
                "fair_winners",
                companies.fair_winners,
                star.dim_company,
                settings,
            ),
            partial(
                stage,
                "bridged_timeline",
                series.bridged_timeline,
                series.market_timeline(star.fact_daily),
            ),
            partial(
                stage, "weekly_sector_series", series.weekly_sector_series, weekly_pivot
            ),
        )

    def with_prices() -> list[TableFiles]:
        latest = materialize(
            latest_ticks(
                scored.select("seq", "symbol", "price", "volume", "impact_pct", "ts")
            )
        )
        prices = get_display_prices(
            star.dim_company, latest, get_last_valid_close(daily_bars, minute_bars)
        )
        changes = get_latest_daily_change(daily_bars)
        return run_in_parallel(
            warehouse.spark,
            partial(
                stage,
                "sector_drilldown",
                companies.sector_drilldown,
                star.dim_company,
                prices,
            ),
            partial(
                stage,
                "top_movers",
                companies.top_movers,
                star.dim_company,
                latest,
                prices,
                changes,
            ),
            partial(stage, "live_price_board", live.price_board, latest),
        )

    def with_alerts() -> list[TableFiles]:
        alerts = stage("recent_alerts", live.recent_alerts, scored)
        return [alerts, stage("alert_digest", live.alert_digest, alerts.rows)]

    parts = run_in_parallel(warehouse.spark, from_the_star, with_prices, with_alerts)
    warehouse.replace(*(staged for part in parts for staged in part))
    return {
        files.table.name: files.rows
        for files in warehouse.snapshot(*DASHBOARD_TABLES.values())
    }
