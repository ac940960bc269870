"""Build the star schema (three dimensions and the daily fact table) and reconcile it with the raw bars."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from eventlens.functions.labels import event_period
from eventlens.functions.numbers import to_scaled_units
from eventlens.functions.sql import columns, literal
from eventlens.functions.times import date_key, parse_date, week_key
from eventlens.operators.impact import RANKED_METRICS
from eventlens.operators.picking import top_n
from eventlens.operators.running import with_row_number
from eventlens.operators.sectors import with_sector
from eventlens.settings import DEFAULT_SETTINGS, Settings

_COMPANY_COLUMNS = (
    "symbol",
    "full_name",
    "sector",
    "industry",
    "market_cap",
    "impact_label",
)
_COVERAGE_COLUMNS = ("pre_days", "post_days", "post_latest_close")
_FACT_MEASURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "daily_return_pct",
    "moving_avg_7d",
    "moving_avg_30d",
)


class StarSchema(NamedTuple):
    """The dimension and fact tables from a single build."""

    dim_date: DataFrame
    dim_company: DataFrame
    dim_sector: DataFrame
    fact_daily: DataFrame

    def register_views(self) -> None:
        """Register each table as a temporary view under its field name."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)


def dim_date(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the date dimension, with one row per date that has at least one bar."""
    dates = silver.select("date").distinct()
    return dates.selectExpr(
        f"{date_key('date')} AS date_sk",
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "quarter(date) AS quarter",
        "date_format(date, 'EEEE') AS day_of_week",
        "weekday(date) >= 5 AS is_weekend",
        f"{event_period('date', literal(settings.event_date))} AS period",
        f"{week_key('date')} AS week_key",
    )


def build_company_attributes(companies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build all company dimension columns except `company_sk` and `rank`.

    A company without a post-event return cannot be ranked, so its ranking metrics are set to null.
    """
    metric_exprs = (
        f"if(post_cumulative_return_pct IS NULL, NULL, {name}) AS {name}"
        for name in RANKED_METRICS
    )
    return companies.selectExpr(*_COMPANY_COLUMNS).join(
        metrics.selectExpr("symbol", *metric_exprs, *_COVERAGE_COLUMNS),
        "symbol",
        "left",
    )


def company_keys(companies: DataFrame) -> DataFrame:
    """Assign each symbol a surrogate key `company_sk`, numbered 1..n in symbol order."""
    return with_row_number(companies.select("symbol"), "company_sk", ["symbol"])


def with_sector_key(sectors: DataFrame) -> DataFrame:
    """Prepend `sector_sk`, numbered 1..n in name order. There are few sectors, so an unpartitioned window is fine."""
    return sectors.selectExpr(
        "bigint(row_number() OVER (ORDER BY sector)) AS sector_sk", "*"
    )


def dim_company(
    surrogate_keys: DataFrame, attributes: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Build the company dimension: one row per company, with its surrogate key and rank."""
    companies = attributes.join(surrogate_keys, "symbol").join(ranks, "symbol", "left")
    return companies.selectExpr(
        "company_sk", *_COMPANY_COLUMNS, "rank", *RANKED_METRICS, *_COVERAGE_COLUMNS
    )


def build_fact_rows(silver: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the daily fact rows for known companies, without the three surrogate keys."""
    return _select_fact_columns(silver).join(companies, "symbol", "left_semi")


def fact_daily(
    silver: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Build one fact row per company and date, with surrogate keys. Drop rows with no matching company or sector."""
    fact_rows = _select_fact_columns(silver)
    return (
        fact_rows.join(companies.selectExpr("symbol", "company_sk"), "symbol")
        .join(sectors.selectExpr("sector", "sector_sk"), "sector")
        .selectExpr(
            f"{date_key('date')} AS date_sk",
            "company_sk",
            "sector_sk",
            *fact_rows.columns,
        )
    )


def _select_fact_columns(silver: DataFrame) -> DataFrame:
    return silver.selectExpr(
        "symbol",
        "sector",
        "date",
        "period",
        f"{week_key('date')} AS week_key",
        *_FACT_MEASURES,
    )


def count_bar_outcomes(
    history: DataFrame,
    members: DataFrame,
    sectors: DataFrame,
    companies: DataFrame,
    known_sectors: DataFrame | None = None,
) -> DataFrame:
    """Return six reconciliation rows counting the raw bars loaded into the fact table or dropped at each step.

    If `known_sectors` is omitted, the sector dimension is assumed to come from the same bars, so every sector matches.
    """
    daily_counts = history.groupBy(
        "symbol", *columns(f"{parse_date('bar_date')} AS day")
    ).count()
    symbol_aggs = columns(
        "sum(if(day IS NULL, count, 0)) AS undated",
        "sum(if(day IS NULL, 0, count - 1)) AS repeats",
        "count(day) AS days",
    )
    outcome_expr = f"""
        CASE WHEN is_member IS NULL AND {literal(not members.isEmpty())} THEN 'not_member'
             WHEN has_company IS NULL THEN 'no_company'
             WHEN has_sector IS NULL THEN 'no_sector'
             ELSE 'loaded' END"""
    symbol_stats = (
        with_sector(daily_counts.groupBy("symbol").agg(*symbol_aggs), sectors)
        .join(members.selectExpr("symbol", "true AS is_member"), "symbol", "left")
        .join(companies.selectExpr("symbol", "true AS has_company"), "symbol", "left")
    )
    if known_sectors is None:
        symbol_stats = symbol_stats.selectExpr("*", "true AS has_sector")
    else:
        symbol_stats = symbol_stats.join(
            known_sectors.selectExpr("sector", "true AS has_sector"), "sector", "left"
        )
    symbol_stats = symbol_stats.selectExpr(
        "undated", "repeats", "days", f"{outcome_expr} AS fate"
    )
    symbol_outcomes = ("not_member", "no_company", "no_sector", "loaded")
    count_exprs = {"bad_date": "undated", "superseded": "repeats"}
    count_exprs |= {name: f"if(fate = '{name}', days, 0)" for name in symbol_outcomes}
    totals = (
        f"struct('{outcome}' AS outcome, coalesce(sum({count_expr}), 0) AS row_count, count_if({count_expr} > 0) AS symbol_count)"
        for outcome, count_expr in count_exprs.items()
    )
    return symbol_stats.selectExpr(f"array({', '.join(totals)}) AS totals").selectExpr(
        "inline(totals)"
    )


def get_top_stocks(star: StarSchema, limit: int = 5) -> DataFrame:
    """Query the star schema for the stocks with the highest mean daily return in each sector and period.

    The fact table is aggregated before joining the company dimension, which may be too large to broadcast.
    """
    fact = star.fact_daily.drop("period").join(star.dim_date, "date_sk")
    avg_return_expr = (
        f"avg({to_scaled_units('daily_return_pct', 4)}) / 1e4 AS avg_return"
    )
    avg_returns = fact.groupBy("company_sk", "sector_sk", "period").agg(
        *columns(avg_return_expr)
    )
    enriched = avg_returns.join(star.dim_company.drop("sector"), "company_sk").join(
        star.dim_sector, "sector_sk"
    )
    top_stocks = top_n(
        enriched, limit, [desc_nulls_last("avg_return"), "symbol"], ["sector", "period"]
    )
    return top_stocks.selectExpr(
        "sector", "period", "position", "symbol", "full_name", "avg_return"
    )
