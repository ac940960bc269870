"""Detect symbols with stale daily rows by comparing snapshots of the symbol universe and the monthly bar digests.

A daily row depends only on its own symbol's bars, membership and sector, so a change only requires recomputing the
affected symbols.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.functions.sql import Sql, columns
from eventlens.operators.sectors import with_sector


def build_universe(
    bars: DataFrame, members: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return the member symbols with their sector and industry. If `members` is empty, use all symbols in `bars`."""
    return with_sector(
        (
            bars.select("symbol").distinct()
            if members.isEmpty()
            else members.select("symbol")
        ),
        sectors,
    )


def compute_monthly_digests(bars: DataFrame) -> DataFrame:
    """Compute an order-independent 64-bit `digest` of the bars for each symbol and `month`."""
    monthly_bars = bars.groupBy(columns("symbol", "trunc(date, 'month') AS month"))
    return monthly_bars.agg(
        *columns(f"bit_xor({_digest_expr(bars, ['symbol'])}) AS digest")
    )


def compute_row_digests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's `keys` and a 64-bit `digest` of its other columns, to compare rows without shuffling values."""
    return df.selectExpr(*keys, f"{_digest_expr(df, keys)} AS digest")


def _digest_expr(df: DataFrame, keys: Sequence[str]) -> Sql:
    # xxhash64 skips nulls, so include null flags to detect a value moving into an adjacent null column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in df.columns if name not in keys
    )
    return f"xxhash64({hash_inputs})"


def find_corrected_symbols(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    """Return the symbols with inserted, updated or deleted bars, and the earliest affected month as `since`."""
    joined = old_digests.alias("old").join(
        new_digests.alias("new"), ["symbol", "month"], "full"
    )
    return (
        joined.filter("old.digest IS DISTINCT FROM new.digest")
        .groupBy("symbol")
        .agg(*columns("min(month) AS since"))
    )


def find_stale_symbols(
    old_universe: DataFrame, new_universe: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Return the symbols to recompute, with the first matching `reason` and start date `since` (null for all dates)."""
    reason_expr = """
        CASE WHEN old.symbol IS NULL THEN 'joined'
             WHEN new.symbol IS NULL THEN 'left'
             WHEN (old.sector, old.industry) != (new.sector, new.industry) THEN 'reclassified'
             WHEN since IS NOT NULL THEN 'corrected' END"""
    joined = (
        old_universe.alias("old")
        .join(new_universe.alias("new"), "symbol", "full")
        .join(corrected, "symbol", "left")
    )
    stale = joined.selectExpr("symbol", f"{reason_expr} AS reason", "since").filter(
        "reason IS NOT NULL"
    )
    return stale.selectExpr(
        "symbol", "reason", "if(reason = 'corrected', since, NULL) AS since"
    )


def split_by_staleness(
    daily: DataFrame, stale_symbols: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the daily rows into (stale, up to date) using the output of `find_stale_symbols`."""
    stale_ranges = stale_symbols.selectExpr("symbol AS stale_symbol", "since")
    (is_stale,) = columns("symbol = stale_symbol AND (since IS NULL OR date >= since)")
    return daily.join(stale_ranges, is_stale, "left_semi"), daily.join(
        stale_ranges, is_stale, "left_anti"
    )
