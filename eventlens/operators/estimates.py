"""Sketch-based approximate aggregations that use near-constant memory per group."""

from pyspark.sql import DataFrame

from eventlens.functions.labels import impact_label
from eventlens.functions.numbers import round_half_even
from eventlens.functions.sql import columns
from eventlens.functions.times import to_utc_date
from eventlens.settings import DEFAULT_SETTINGS, Settings

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_REGISTER_BITS = 14


def approximate_sector_impact(
    metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label sectors by their approximate median shift. Near a threshold, the label may differ from the exact one."""
    aggregates = columns(
        "count(*) AS stock_count",
        "count(performance_shift) AS shift_count",
        f"coalesce(approx_percentile(performance_shift, 0.5D, {_QUANTILE_ACCURACY}), 0) AS median_estimate",
    )
    label = impact_label(round_half_even("median_estimate", 2), settings)
    return (
        metrics.groupBy("sector")
        .agg(*aggregates)
        .selectExpr("*", f"{label} AS impact_label")
    )


def approximate_return_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily returns for each sector and period."""
    quantiles = f"approx_percentile(daily_return_pct, array(0.05D, 0.5D, 0.95D), {_QUANTILE_ACCURACY})"
    grouped = silver.filter("daily_return_pct IS NOT NULL").groupBy("sector", "period")
    aggregated = grouped.agg(*columns("count(*) AS return_count", f"{quantiles} AS q"))
    return aggregated.selectExpr(
        "sector", "period", "return_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def summarize_daily_tick_activity(ticks: DataFrame) -> DataFrame:
    """Return each day's accepted tick count and approximate distinct counts of symbols and ticks."""
    aggregates = columns(
        "count(*) AS tick_count",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(symbol), {_REGISTER_BITS})) AS symbol_estimate",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(symbol, ts), {_REGISTER_BITS})) AS unique_tick_estimate",
    )
    return ticks.groupBy(columns(f"{to_utc_date('ts')} AS day")).agg(*aggregates)
