"""Event study: pre- and post-event stock metrics and sector-level impact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from eventlens.functions.labels import impact_label, event_period
from eventlens.functions.numbers import (
    exact_mean,
    from_scaled_units,
    percent_change,
    round_half_even,
    to_scaled_units,
)
from eventlens.functions.sql import Sql, columns, literals, with_columns
from eventlens.operators.picking import Order, top_n
from eventlens.operators.running import with_row_number
from eventlens.operators.sectors import with_sector_label
from eventlens.settings import DEFAULT_SETTINGS, Settings

RANKED_METRICS = (
    "performance_shift",
    "post_cumulative_return_pct",
    "pre_cumulative_return_pct",
    "post_volatility",
    "pre_volatility",
    "post_avg_daily_return",
)


def order_by_shift_desc() -> Order:
    """Return the sort order for descending performance shift, with nulls last and ties broken by symbol."""
    return [desc_nulls_last("performance_shift"), "symbol"]


def compute_stock_metrics(
    silver: DataFrame, by: Sequence[str] = (), also: Sequence[Sql] = ()
) -> DataFrame:
    """Compute the per-stock metrics used by downstream tables in a single pass over the daily rows.

    `performance_shift` is the post-event mean daily return minus the pre-event mean, in percentage points.
    Use `also` to compute additional aggregates in the same pass.
    """
    group_keys = [*by, "symbol", "sector", "industry"]
    latest_close = "max_by(close, if(period = 'post' AND close IS NOT NULL, date, NULL)) AS post_latest_close"
    passthrough_aggs = [latest_close, *also]
    aggregated = silver.groupBy(group_keys).agg(
        *columns(
            *_period_aggregates("pre"), *_period_aggregates("post"), *passthrough_aggs
        )
    )
    return aggregated.selectExpr(
        *group_keys,
        "pre_days",
        "post_days",
        "pre_mean AS pre_avg_daily_return",
        "post_mean AS post_avg_daily_return",
        f"{round_half_even('pre_deviation', 4)} AS pre_volatility",
        f"{round_half_even('post_deviation', 4)} AS post_volatility",
        f"{round_half_even(percent_change('pre_last', 'pre_first'), 2)} AS pre_cumulative_return_pct",
        f"{round_half_even(percent_change('post_last', 'post_first'), 2)} AS post_cumulative_return_pct",
        f"{round_half_even('post_mean - pre_mean', 4)} AS performance_shift",
        *aggregated.columns[-len(passthrough_aggs) :],
    )


def _period_aggregates(period: str) -> list[Sql]:
    period_return, period_date = (
        f"if(period = '{period}', {name}, NULL)"
        for name in ("daily_return_pct", "date")
    )
    return [
        f"count({period_return}) AS {period}_days",
        f"{exact_mean(period_return, 4)} AS {period}_mean",
        f"stddev_samp({period_return}) AS {period}_deviation",
        f"min_by(close, {period_date}) AS {period}_first",
        f"max_by(close, {period_date}) AS {period}_last",
    ]


def sector_impact(
    metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sector, labelled by its exact median performance shift. Metrics with no data default to 0.

    To avoid shuffling all of a sector's stocks to one task, they are first bucketed by rounded shift. A cumulative
    count then locates the two middle values. If they fall in different buckets, they are the maximum of one and the
    minimum of the next. If they share a bucket, the mean of any two of its values rounds to the same result.
    """
    group_keys = [*by, "sector"]
    scaled_metrics = metrics.selectExpr(
        *group_keys,
        f"{to_scaled_units('performance_shift', 4)} AS shift",
        f"{to_scaled_units('post_cumulative_return_pct', 2)} AS gain",
        f"{to_scaled_units('post_volatility', 4)} AS volatility",
    )
    bucket_aggs = columns(
        "count(*) AS stocks",
        "count(shift) AS shifts",
        "min(shift) AS bottom",
        "max(shift) AS top",
        *(
            f"struct(sum({name}) AS sum, count({name}) AS count) AS {name}"
            for name in ("gain", "volatility")
        ),
    )
    buckets = scaled_metrics.groupBy(
        *group_keys, *columns("rint(shift / 100) AS band")
    ).agg(*bucket_aggs)
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    cumulative_counts = buckets.selectExpr(
        "*",
        f"sum(shifts) OVER ({partition_clause} ORDER BY band) AS reached",
        f"sum(shifts) OVER ({partition_clause}) / 2 AS half",
    )
    median = "(min(if(reached >= half, top, NULL)) + min(if(reached > half, bottom, NULL))) / 2"
    aggs_in_hundredths = {
        "median_performance_shift": f"{median} / 100",
        "avg_post_cumulative_return": "try_divide(sum(gain.sum), sum(gain.count))",
        "avg_post_volatility": "try_divide(sum(volatility.sum), sum(volatility.count) * 100)",
    }
    sector_aggs = (
        f"coalesce({from_scaled_units(expr, 2)}, 0) AS {name}"
        for name, expr in aggs_in_hundredths.items()
    )
    sectors = cumulative_counts.groupBy(group_keys).agg(
        *columns("sum(stocks) AS stock_count", *sector_aggs)
    )
    return sectors.selectExpr(
        "*", f"{impact_label('median_performance_shift', settings)} AS impact_label"
    )


def sector_impact_by_event_date(
    silver: DataFrame, dates: Sequence[date], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute `sector_impact` for each candidate event date in a single pass over the daily rows."""
    exploded = silver.selectExpr(
        "*", f"explode(array({literals(sorted(set(dates)))})) AS event_date"
    )
    with_period = with_columns(exploded, {"period": event_period("date", "event_date")})
    return sector_impact(
        compute_stock_metrics(with_period, by=["event_date"]),
        settings,
        by=["event_date"],
    )


def stock_metrics(metrics: DataFrame, impact: DataFrame) -> DataFrame:
    """Return each stock's metrics with its sector's impact label."""
    return with_sector_label(metrics.drop("post_latest_close"), impact)


def enrich_companies(
    profiles: DataFrame, sectors: DataFrame, metrics: DataFrame, impact: DataFrame
) -> DataFrame:
    """Enrich each profile with its resolved sector and industry, sector impact label and event metrics."""
    sector_lookup = sectors.selectExpr(
        "symbol", "sector AS mapped_sector", "industry AS mapped_industry"
    )
    event_metrics = metrics.selectExpr(
        "symbol", "post_cumulative_return_pct", "performance_shift"
    )
    enriched = with_columns(
        profiles.join(sector_lookup, "symbol", "left").join(
            event_metrics, "symbol", "left"
        ),
        {
            "sector": "coalesce(mapped_sector, 'Unknown')",
            "industry": "coalesce(nullif(mapped_industry, ''), nullif(industry, ''), 'Unknown')",
        },
    )
    return with_sector_label(enriched, impact).selectExpr(
        "symbol",
        "full_name",
        "sector",
        "industry",
        "market_cap",
        "business_summary",
        "impact_label",
        "post_cumulative_return_pct",
        "performance_shift",
        "updated_at",
    )


def sector_summary(impact: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each sector's metrics with its top five and bottom five stocks, both sorted from best to worst."""
    stocks = metrics.selectExpr(
        "sector", "symbol", "performance_shift AS shift"
    ).filter("shift IS NOT NULL")
    winners = top_n(stocks, 5, [desc("shift"), "symbol"], ["sector"])
    losers = top_n(stocks, 5, ["shift", desc("symbol")], ["sector"])
    # Negate the losers' positions to distinguish the two lists and sort the worst stock last.
    ranked = winners.union(with_columns(losers, {"position": "-position"}))
    entry = "struct(position, struct(symbol, shift) AS stock)"
    list_aggs = columns(
        f"sort_array(collect_list(if(position > 0, {entry}, NULL))).stock AS winners",
        f"sort_array(collect_list(if(position < 0, {entry}, NULL))).stock AS losers",
    )
    return impact.join(
        ranked.groupBy("sector").agg(*list_aggs), "sector", "left"
    ).selectExpr(
        *impact.columns,
        "coalesce(winners, array()) AS top_5_winners",
        "coalesce(losers, array()) AS top_5_losers",
    )


def rank_stocks(metrics: DataFrame) -> DataFrame:
    """Rank symbols from 1 by descending post-event cumulative return, excluding nulls and breaking ties by symbol."""
    returns = metrics.select("symbol", "post_cumulative_return_pct").dropna()
    return with_row_number(
        returns, "rank", [desc("post_cumulative_return_pct"), "symbol"]
    ).select("symbol", "rank")


def stock_ranking(
    ranks: DataFrame, metrics: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join ranked stocks to their names and metrics. The name is '' for a stock without a profile."""
    names = profiles.selectExpr("symbol", "full_name", "true AS profiled")
    detail_columns = (
        "if(profiled, full_name, '') AS full_name",
        "sector",
        "industry",
        "impact_label",
        *RANKED_METRICS,
    )
    return (
        metrics.join(ranks, "symbol")
        .join(names, "symbol", "left")
        .selectExpr("rank", "symbol", *detail_columns)
    )
