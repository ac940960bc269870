"""Reconciliation of the live feed against daily bars to detect bad prints and missing bars."""

from pyspark.sql import DataFrame

from eventlens.functions.numbers import percent_change
from eventlens.functions.sql import columns
from eventlens.functions.times import to_utc_date
from eventlens.operators.bars import KEYS


def reconcile(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the tick price range and last price per symbol and UTC day, and compare them with the daily bar, if any.

    `ticks` must be unique per symbol and second, which bounds the rows per day even for a hot symbol.
    """
    dated_ticks = ticks.selectExpr(
        "symbol", f"{to_utc_date('ts')} AS date", "ts", "price"
    )
    bar_ranges = bars.selectExpr(*KEYS, "low", "high", "close", "true AS has_bar")
    aggs = columns(
        "count(*) AS tick_count",
        "min(price) AS tick_low",
        "max(price) AS tick_high",
        "max_by(price, ts) AS tick_close",
        "count(has_bar) > 0 AS has_bar",
        "max(close) AS bar_close",
        f"{percent_change('max_by(price, ts)', 'max(close)')} AS close_gap_pct",
        "sum(int(price < low OR price > high)) FILTER (WHERE low IS NOT NULL AND high IS NOT NULL) AS ticks_outside",
    )
    return dated_ticks.join(bar_ranges, list(KEYS), "left").groupBy(*KEYS).agg(*aggs)
