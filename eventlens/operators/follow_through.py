"""Post-alert price movement, used to distinguish sustained moves from one-off prints."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventlens.functions.numbers import percent_change
from eventlens.functions.sql import columns

_ALERT_COLUMNS = ["seq", "alert_type", "symbol", "ts", "price"]


def compute_follow_through(
    alerts: DataFrame, ticks: DataFrame, horizon: timedelta
) -> DataFrame:
    """Compute the tick count, price range and last price of each alert's symbol over the following `horizon`.

    `ticks` must be scored and unique per symbol and timestamp. The range join uses time buckets of length `horizon`,
    matching each alert to its own bucket and the next. This spreads a hot symbol across tasks, while the cooldown
    bounds the number of alerts joined to each tick. Alerts with no later ticks get a count of 0 and null metrics.
    """
    if horizon <= timedelta(0):
        raise ValueError("horizon must be positive")
    horizon_us = horizon // timedelta(microseconds=1)
    bucket = f"unix_micros(ts) - pmod(unix_micros(ts), {horizon_us})"
    bucketed_alerts = alerts.selectExpr(
        *_ALERT_COLUMNS, f"explode(array({bucket}, {bucket} + {horizon_us})) AS slot"
    )
    bucketed_ticks = ticks.selectExpr(
        "symbol AS ticked",
        f"{bucket} AS tick_slot",
        "ts AS at",
        "price AS quote",
        "alert_types",
    )
    join_condition = f"symbol = ticked AND slot = tick_slot AND unix_micros(at) - unix_micros(ts) BETWEEN 1 AND {horizon_us}"
    aggs = columns(
        "count(at) AS later_ticks",
        "min(quote) AS low_price",
        "max(quote) AS high_price",
        "max_by(quote, at) AS last_price",
        "max_by(array_contains(alert_types, alert_type), at) AS still_holds",
    )
    alert_metrics = (
        bucketed_alerts.join(bucketed_ticks, expr(join_condition), "left")
        .groupBy(_ALERT_COLUMNS)
        .agg(*aggs)
    )
    return alert_metrics.selectExpr(
        "*", f"{percent_change('last_price', 'price')} AS change_pct"
    )
