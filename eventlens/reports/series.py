"""Chart series from the fact table. Window partitions hold one row per day, so the date range bounds their size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.functions.numbers import exact_mean
from eventlens.functions.sql import Sql, columns, literal, literals
from eventlens.functions.times import week_start
from eventlens.operators.picking import top_n

MAX_CHART_SECTORS = 5
_PIVOT_COLUMN_PREFIX = "return_"


def market_timeline(fact: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean return across all stocks for each day."""
    grouped_by_date = fact.filter("daily_return_pct IS NOT NULL").groupBy(
        "date", "period"
    )
    return grouped_by_date.agg(
        *columns(f"{exact_mean('daily_return_pct', 4)} AS market_avg_return")
    )


def bridged_timeline(timeline: DataFrame) -> DataFrame:
    """Split the timeline into 'pre' and 'post' series, repeating the last 'pre' point in 'post' so the lines connect."""
    return (
        timeline.selectExpr("*", f"{_is_bridge_day('ORDER BY date')} AS bridges")
        .selectExpr(
            "*", "explode(if(bridges, array(false, true), array(false))) AS is_bridge"
        )
        .selectExpr(
            "if(is_bridge, 'post', period) AS series",
            "date",
            "market_avg_return",
            "is_bridge",
        )
    )


def align_period_series(fact: DataFrame) -> DataFrame:
    """Split each stock's closes into `pre_close` and `post_close` columns. The last pre-event day populates both."""
    return fact.filter("close IS NOT NULL").selectExpr(
        "symbol",
        "date",
        "if(period = 'pre', close, NULL) AS pre_close",
        f"if(period = 'post' OR {_is_bridge_day('PARTITION BY symbol ORDER BY date')}, close, NULL) AS post_close",
    )


def price_history(fact: DataFrame, symbol: str) -> DataFrame:
    """Return one stock's non-null closes, numbered in date order."""
    closes = fact.filter(f"symbol = {literal(symbol)} AND close IS NOT NULL")
    position_expr = "bigint(row_number() OVER (PARTITION BY symbol ORDER BY date))"
    return closes.selectExpr(f"{position_expr} AS position", "date", "close", "period")


def compute_weekly_sector_performance(fact: DataFrame) -> DataFrame:
    """Compute the mean return and mean close per sector and week. A week belongs to the period in which it starts."""
    aggregations = columns(
        f"{exact_mean('daily_return_pct', 4)} AS avg_daily_return_pct",
        f"{exact_mean('close', 2)} AS avg_close",
        "count(*) AS data_points",
        "if(bool_or(period = 'pre'), 'pre', 'post') AS period",
    )
    return (
        fact.filter("daily_return_pct IS NOT NULL")
        .groupBy("sector", "week_key")
        .agg(*aggregations)
    )


def pivot_weekly_sector_returns(
    weekly_returns: DataFrame, sectors: Sequence[str] = ()
) -> DataFrame:
    """Pivot mean returns to one row per week for the given sectors, defaulting to the first five alphabetically.

    Columns are named `return_1`, `return_2`, ... regardless of the data. The `sectors` column lists the
    corresponding sector names in order.
    """
    positions = range(1, (len(set(sectors)) or MAX_CHART_SECTORS) + 1)
    filtered_returns = (
        weekly_returns.filter(f"sector IN ({literals(sectors)})")
        if sectors
        else weekly_returns
    )
    selected_sectors = top_n(
        filtered_returns.select("sector").distinct(), len(positions), ["sector"]
    )
    sector_lookup = selected_sectors.selectExpr(
        "*", "sort_array(collect_list(sector) OVER ()) AS sectors"
    )
    pivot_exprs = (
        f"max(if(position = {position}, avg_daily_return_pct, NULL)) AS {_PIVOT_COLUMN_PREFIX}{position}"
        for position in positions
    )
    group_keys = columns(
        "week_key", f"{week_start('week_key')} AS week_start", "sectors"
    )
    return (
        weekly_returns.join(sector_lookup, "sector")
        .groupBy(group_keys)
        .agg(*columns(*pivot_exprs))
    )


def weekly_sector_series(pivot: DataFrame) -> DataFrame:
    """Unpivot the output of `pivot_weekly_sector_returns` to one row per week and sector, dropping null returns."""
    return_columns = ", ".join(
        name for name in pivot.columns if name.startswith(_PIVOT_COLUMN_PREFIX)
    )
    unpivoted = pivot.selectExpr(
        "*", f"posexplode(array({return_columns})) AS (place, avg_return)"
    ).filter("avg_return IS NOT NULL")
    return unpivoted.selectExpr(
        "week_key", "week_start", "get(sectors, place) AS sector", "avg_return"
    )


def _is_bridge_day(window_spec: Sql) -> Sql:
    """Build a predicate that is true on the last 'pre' day if a 'post' day follows."""
    return f"(period = 'pre' AND lead(period) OVER ({window_spec}) = 'post')"
