"""Score live ticks against per-company baselines from the batch pipeline."""

from pyspark.sql import DataFrame

from eventlens.functions.labels import NORMAL, alert_types
from eventlens.functions.numbers import percent_change, fast_bround
from eventlens.functions.sql import Sql, columns, literal
from eventlens.settings import DEFAULT_SETTINGS, Settings


def compute_live_baselines(
    companies: DataFrame, fact: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's sector, label, close on the exact baseline date and mean of its latest positive volumes."""
    baselines = (
        with_trading_recency(fact)
        .groupBy("symbol")
        .agg(*columns(*baseline_agg_exprs(settings)))
    )
    return companies.selectExpr("symbol", "sector", "impact_label").join(
        baselines, "symbol", "left"
    )


def with_trading_recency(daily: DataFrame) -> DataFrame:
    """Add `traded_later`, the number of subsequent days on which the symbol has a positive volume."""
    count_template = "count_if(volume > 0) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    total_count = count_template.format("UNBOUNDED FOLLOWING")
    running_count = count_template.format("CURRENT ROW")
    return daily.selectExpr("*", f"{total_count} - {running_count} AS traded_later")


def baseline_agg_exprs(settings: Settings = DEFAULT_SETTINGS) -> list[Sql]:
    """Return the per-symbol `base_price` and `baseline_volume` aggregates for the output of `with_trading_recency`."""
    return [
        f"max(if(date = {literal(settings.baseline_date)} AND close != 0, close, NULL)) AS base_price",
        f"avg(if(volume > 0 AND traded_later < {settings.baseline_volume_days}, volume, NULL)) AS baseline_volume",
    ]


def get_first_prices(ticks: DataFrame, arrival_order: Sql = "seq") -> DataFrame:
    """Return the price of each symbol's first tick in arrival order."""
    return ticks.groupBy("symbol").agg(
        *columns(f"min_by(price, {arrival_order}) AS first_price")
    )


def resolve_scoring_baselines(
    baselines: DataFrame, first_prices: DataFrame
) -> DataFrame:
    """Return a baseline for every symbol with ticks, falling back to its first live price if no base price is stored."""
    return first_prices.join(baselines, "symbol", "left").selectExpr(
        "symbol",
        "coalesce(base_price, first_price) AS base_price",
        "baseline_volume",
        "coalesce(sector, 'Unknown') AS sector",
        "coalesce(impact_label, 'unknown') AS impact_label",
    )


def score_ticks(
    ticks: DataFrame, baselines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join accepted ticks to their baselines and add `impact_pct`, `alert_types` and `status` (the first alert type).

    Alerts use the unrounded impact, so 4.99996 is reported as 5.0 but does not trigger an alert.
    """
    alerts_expr = alert_types(
        "impact", "impact_label", "volume", "baseline_volume", settings
    )
    return (
        ticks.join(baselines, "symbol", "left")
        .selectExpr(
            *dict.fromkeys([*ticks.columns, *baselines.columns]),
            f"if(base_price > 0, {percent_change('price', 'base_price')}, 0) AS impact",
        )
        .selectExpr(
            "* EXCEPT (impact)",
            f"{fast_bround('impact', 4)} AS impact_pct",
            f"{alerts_expr} AS alert_types",
        )
        .selectExpr("*", "alert_types[0] AS status")
    )


def raised_alerts(scored_ticks: DataFrame) -> DataFrame:
    """Return one row per scored tick and triggered `alert_type`."""
    alerting_ticks = scored_ticks.filter(f"status != '{NORMAL}'")
    return alerting_ticks.selectExpr(
        "* EXCEPT (alert_types, status)", "explode(alert_types) AS alert_type"
    )
