"""Abnormal returns under the market model (MacKinlay, "Event Studies in Economics and Finance", 1997)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from eventlens.functions.sql import Sql, columns
from eventlens.settings import DEFAULT_SETTINGS, Settings


def compute_abnormal_returns(
    fact: DataFrame, timeline: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress each stock's pre-event returns on market returns and compute its post-event cumulative abnormal return.

    The residual sum is derived from the stock and market return sums, so one aggregation fits and applies the model.
    Stocks with insufficient history or a constant pre-event market return cannot be fitted and are excluded.
    """
    # Safe to broadcast: the timeline has one row per calendar day, regardless of the number of stocks.
    market_returns = broadcast(
        timeline.selectExpr("date", "market_avg_return AS market")
    )
    returns = (
        fact.selectExpr("symbol", "date", "period", "daily_return_pct AS own")
        .dropna()
        .join(market_returns, "date")
    )
    pre_filter = "FILTER (WHERE period = 'pre')"
    post_filter = "FILTER (WHERE period = 'post')"
    aggs = columns(
        f"count(*) {pre_filter} AS pre_days",
        f"count(*) {post_filter} AS post_days",
        f"regr_intercept(own, market) {pre_filter} AS alpha",
        f"regr_slope(own, market) {pre_filter} AS beta",
        f"min(market) {pre_filter} < max(market) {pre_filter} AS market_moved",
        f"sum(own) {post_filter} AS earned",
        f"sum(market) {post_filter} AS market_earned",
    )
    fits = (
        returns.groupBy("symbol")
        .agg(*aggs)
        .filter(f"pre_days >= {settings.min_pre_days} AND market_moved")
    )
    return fits.selectExpr(
        "symbol",
        "pre_days",
        "post_days",
        f"{_snap_to_zero('alpha')} AS alpha",
        f"{_snap_to_zero('beta')} AS beta",
        f"{_snap_to_zero('earned - alpha * post_days - beta * market_earned')} AS cumulative_abnormal_return",
    )


def _snap_to_zero(value: Sql) -> Sql:
    return f"if(abs({value}) <= 1e-9, 0, {value})"
