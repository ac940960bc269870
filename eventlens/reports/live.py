"""Real-time reports built from scored ticks."""

from pyspark.sql import DataFrame

from eventlens.functions import labels
from eventlens.functions.sql import columns, literals
from eventlens.operators.picking import top_n
from eventlens.operators.ticks import newest_first


def price_board(latest_scored: DataFrame, count: int = 50) -> DataFrame:
    """Return the first `count` symbols alphabetically, given the latest scored tick per symbol."""
    return top_n(
        latest_scored.selectExpr("symbol", "price", "volume", "impact_pct", "ts"),
        count,
        ["symbol"],
    )


def get_recent_trades(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ticks, regardless of alert status."""
    return top_n(
        scored.selectExpr("seq", "symbol", "price", "impact_pct", "ts"),
        count,
        newest_first(),
    )


def recent_alerts(scored: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ticks that triggered an alert, including alerts suppressed by the cooldown."""
    latest_alerts = top_n(
        scored.filter(f"status != '{labels.NORMAL}'"), count, newest_first()
    )
    alert_name_expr = "regexp_replace(status, '^alert_', '') AS alert_name"
    return latest_alerts.selectExpr(
        "position",
        "seq",
        "symbol",
        "price",
        "impact_pct",
        "status",
        alert_name_expr,
        "sector",
        "ts",
    )


def alert_digest(alerts: DataFrame, count: int = 4) -> DataFrame:
    """Summarize `recent_alerts` as a banner with the highest severity tier present and the symbols of its latest alerts.

    Volume alerts alone do not produce a banner.
    """
    tier_expr = f"""
        CASE WHEN status IN ({literals([labels.EXTREME_UP, labels.EXTREME_DOWN])}) THEN 'critical'
             WHEN status IN ({literals([labels.SPIKE, labels.CRASH, labels.EVENT_SENSITIVE])}) THEN 'warning' END"""
    tiered_alerts = alerts.selectExpr(
        f"{tier_expr} AS tier", "symbol", "position AS recency"
    ).filter("tier IS NOT NULL")
    latest_alerts = top_n(tiered_alerts, count, ["recency"], ["tier"])
    banners = latest_alerts.groupBy("tier").agg(
        *columns("sort_array(collect_set(symbol)) AS symbols")
    )
    return banners.orderBy(columns("tier != 'critical'")).limit(1)
