"""Current prices derived from live ticks and landed bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from eventlens.functions.numbers import finite_or_null
from eventlens.functions.sql import columns
from eventlens.functions.times import to_utc_date
from eventlens.operators.picking import keep_last, top_n

# Display price sources, in priority order.
_PRICE_SOURCES = {
    "live": "live_price",
    "intraday": "intraday_close",
    "post_close": "post_latest_close",
    "daily": "daily_close",
}


def get_last_valid_close(daily_bars: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Return each symbol's latest valid close and its timestamp from both the landed daily and one-minute bars."""

    def get_latest_close(bars: DataFrame, prefix: str) -> DataFrame:
        latest_bars = (
            _filter_valid_closes(bars)
            .groupBy("symbol")
            .agg(*columns("max(struct(bar_time, seq, close_price)) AS bar"))
        )
        return latest_bars.selectExpr(
            "symbol",
            f"bar.close_price AS {prefix}_close",
            f"bar.bar_time AS {prefix}_time",
        )

    return get_latest_close(daily_bars, "daily").join(
        get_latest_close(minute_bars, "intraday"), "symbol", "full"
    )


def get_latest_daily_change(daily_bars: DataFrame) -> DataFrame:
    """Return each symbol's percent change between its last two daily closes, skipping days without a valid close."""
    daily_closes = _filter_valid_closes(daily_bars).selectExpr(
        "seq", "symbol", f"{to_utc_date('bar_time')} AS date", "close_price"
    )
    last_two = top_n(
        keep_last(daily_closes, ["symbol", "date"]), 2, [desc("date")], ["symbol"]
    )
    aggs = columns(
        "max(date) AS last_date",
        "max(if(position = 1, close_price, NULL)) AS last_close",
        "max(if(position = 2, close_price, NULL)) AS previous_close",
    )
    close_pairs = (
        last_two.groupBy("symbol").agg(*aggs).filter("previous_close IS NOT NULL")
    )
    return close_pairs.selectExpr(
        "*", "(try_divide(last_close, previous_close) - 1) * 100 AS change_pct"
    )


def get_display_prices(
    companies: DataFrame, latest_ticks: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return each company's most current `price` and its `source`. `closes` is the result of `get_last_valid_close`."""
    live_prices = latest_ticks.selectExpr("symbol", "price AS live_price")
    joined = companies.join(live_prices, "symbol", "left").join(
        closes, "symbol", "left"
    )
    source_cases = " ".join(
        f"WHEN {price} IS NOT NULL THEN '{source}'"
        for source, price in _PRICE_SOURCES.items()
    )
    price = f"coalesce({', '.join(_PRICE_SOURCES.values())})"
    return joined.selectExpr(
        "symbol", f"{price} AS price", f"CASE {source_cases} END AS source"
    )


def _filter_valid_closes(bars: DataFrame) -> DataFrame:
    return bars.filter(f"{finite_or_null('close_price')} IS NOT NULL")
