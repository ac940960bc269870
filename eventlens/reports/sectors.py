"""Market overview reports from the sector dimension. Unpartitioned windows process only one row per sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sql import columns, literal
from eventlens.operators.picking import top_n
from eventlens.settings import DEFAULT_SETTINGS, Settings

_SHIFT_COLUMN = "median_performance_shift"


def market_kpis(
    companies: DataFrame, sectors: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with stock and sector totals, sector counts by direction, and the best and worst sectors.

    A shift whose absolute value equals `settings.flat_shift` is not counted as up, down or flat.
    """
    flat_threshold = literal(settings.flat_shift)
    sort_key = f"struct(-{_SHIFT_COLUMN}, sector)"
    aggregations = columns(
        "count(*) AS sector_count",
        f"count_if({_SHIFT_COLUMN} > {flat_threshold}) AS sectors_up",
        f"count_if({_SHIFT_COLUMN} < -{flat_threshold}) AS sectors_down",
        f"count_if(abs({_SHIFT_COLUMN}) < {flat_threshold}) AS sectors_flat",
        f"coalesce(min_by(sector, {sort_key}), '-') AS best_sector",
        f"coalesce(max({_SHIFT_COLUMN}), 0) AS best_shift",
        f"coalesce(max_by(sector, {sort_key}), '-') AS worst_sector",
        f"coalesce(min({_SHIFT_COLUMN}), 0) AS worst_shift",
    )
    return sectors.agg(
        companies.selectExpr("count(*)").scalar().alias("stock_count"), *aggregations
    )


def sector_leaderboard(
    sectors: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank sectors by descending median shift, with their direction and magnitude relative to the largest move."""
    flat_threshold = literal(settings.flat_shift)
    return sectors.selectExpr(
        f"row_number() OVER (ORDER BY {_SHIFT_COLUMN} DESC, sector) AS position",
        "sector",
        _SHIFT_COLUMN,
        "stock_count",
        "impact_label",
        f"coalesce(try_divide(abs({_SHIFT_COLUMN}), max(abs({_SHIFT_COLUMN})) OVER ()) * 100, 0) AS strength_pct",
        f"CASE WHEN {_SHIFT_COLUMN} > {flat_threshold} THEN 'up' WHEN {_SHIFT_COLUMN} < -{flat_threshold} THEN 'down' ELSE 'flat' END AS direction",
    )


def headline_sectors(sectors: DataFrame, count: int = 2) -> DataFrame:
    """Return the sectors with the largest positive (side 'up') and negative (side 'down') median shifts."""
    movers = sectors.filter(f"{_SHIFT_COLUMN} != 0").selectExpr(
        f"if({_SHIFT_COLUMN} > 0, 'up', 'down') AS side", "sector", _SHIFT_COLUMN
    )
    top_movers = top_n(movers, count, [F.abs(_SHIFT_COLUMN).desc(), "sector"], ["side"])
    return top_movers.selectExpr("side", "position", "sector", _SHIFT_COLUMN)
