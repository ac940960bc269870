"""Maximum drawdown and recovery for each stock since the event."""

from pyspark.sql import DataFrame

from eventlens.functions.numbers import percent_change
from eventlens.functions.sql import columns

_DATE_WINDOW = "PARTITION BY symbol ORDER BY date"
_CUMULATIVE_WINDOW = f"OVER ({_DATE_WINDOW} ROWS UNBOUNDED PRECEDING)"
_FULL_WINDOW = (
    f"OVER ({_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


def compute_max_drawdowns(daily: DataFrame) -> DataFrame:
    """Return each stock's maximum drawdown in percent, with its peak, trough and recovery date.

    The price series is the last positive pre-event close plus all positive closes since. Ties resolve to the earliest
    trough and the latest peak before it. Stocks with no drawdown get 0 and nulls; those with no post-event close are
    omitted. All steps share one shuffle by symbol, and each series is bounded by the number of dates.
    """
    closes = daily.filter("close > 0").select(
        "symbol", "sector", "date", "close", "period"
    )
    price_series = closes.selectExpr(
        "*", f"lead(period) OVER ({_DATE_WINDOW}) AS next"
    ).filter("'post' IN (period, next)")
    with_peak = price_series.selectExpr("*", f"max(close) {_CUMULATIVE_WINDOW} AS peak")
    drawdown = f"""struct(
        {percent_change("close", "peak")} AS pct, date AS trough_date, close AS trough_close,
        max(if(close = peak, date, NULL)) {_CUMULATIVE_WINDOW} AS peak_date, peak AS peak_close)"""
    with_drawdown = with_peak.selectExpr(
        "*", f"if(close < peak, {drawdown}, NULL) AS fall"
    )
    with_max_drawdown = with_drawdown.selectExpr(
        "*", f"min(fall) {_FULL_WINDOW} AS worst"
    )
    recovery_date = "min(date) FILTER (WHERE date > worst.trough_date AND close >= worst.peak_close) AS recovery_date"
    stocks = with_max_drawdown.groupBy("symbol", "sector", "worst").agg(
        *columns(recovery_date)
    )
    return stocks.selectExpr(
        "symbol",
        "sector",
        "coalesce(worst.pct, 0) AS max_drawdown_pct",
        *(
            f"worst.{name}"
            for name in ("peak_date", "peak_close", "trough_date", "trough_close")
        ),
        "recovery_date",
    )
