"""Incremental aggregation of ticks into one-minute price bars, with support for late data.

Ticks are deduplicated by symbol and second, keeping the first. Each bar tracks the seconds it has counted in the
60-bit `seconds` mask. This distinguishes duplicates from late ticks and shows whether a late tick sets the open or close.
"""

from pyspark.sql import DataFrame

from eventlens.functions.sql import columns
from eventlens.operators.picking import keep_first

KEYS = ["symbol", "bar_time"]


def assign_minute_buckets(ticks: DataFrame) -> DataFrame:
    """Keep the first accepted tick per symbol and second, and assign its `bar_time` and single-bit `seconds` mask."""
    second_of_minute = "pmod(unix_seconds(ts), 60)"
    return keep_first(ticks, ["symbol", "ts"]).selectExpr(
        "symbol",
        f"timestamp_seconds(unix_seconds(ts) - {second_of_minute}) AS bar_time",
        f"shiftleft(1L, int({second_of_minute})) AS seconds",
        "price",
        "volume",
    )


def compute_bar_upserts(stored: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge ticks from `assign_minute_buckets` into the matching `stored` bars, returning only new or updated bars."""
    stored_masks = stored.selectExpr(*KEYS, "seconds AS counted")
    new_ticks = ticks.join(stored_masks, KEYS, "left").filter(
        "seconds & coalesce(counted, 0) = 0"
    )
    ohlc_columns = (f"price AS {name}" for name in ("open", "high", "low", "close"))
    partial_bars = new_ticks.selectExpr(
        *KEYS, *ohlc_columns, "volume", "seconds", "true AS is_new"
    )
    merge_aggs = columns(
        # Partial bars have disjoint masks, so the lowest set bit identifies the open and the highest the close.
        "min_by(open, seconds & -seconds) AS open",
        "max(high) AS high",
        "min(low) AS low",
        "max_by(close, seconds) AS close",
        "sum(volume) AS volume",
        "bigint(bit_count(bit_or(seconds))) AS tick_count",
        "bit_or(seconds) AS seconds",
        "any(is_new) AS is_new",
    )
    bars = (
        partial_bars.unionByName(stored, allowMissingColumns=True)
        .groupBy(KEYS)
        .agg(*merge_aggs)
    )
    return bars.filter("is_new").drop("is_new")
