"""Dashboard search queries, served from the published star schema without a rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.functions.sql import literal, literals
from eventlens.functions.text import strip
from eventlens.functions.times import week_start
from eventlens.reports.series import (
    align_period_series,
    compute_weekly_sector_performance,
)
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import DIM_COMPANY, DIM_SECTOR, FACT_DAILY
from eventlens.sources.warehouse import TableFiles, Warehouse


def get_chart_points(
    warehouse: Warehouse,
    search_terms: DataFrame | Sequence[str],
    sectors: Sequence[str],
) -> DataFrame:
    """Return 'price' chart points for the companies matching `search_terms` and 'trend' chart points for `sectors`.

    Search terms are a list or a single-column DataFrame of any size, matched to symbols ignoring case and surrounding
    whitespace. Unmatched terms and unknown sectors produce no rows. All points come from one snapshot of the star
    schema, and price charts scan only the fact table slices that contain their companies.
    """
    dim_company, dim_sector, fact = warehouse.snapshot(
        DIM_COMPANY, DIM_SECTOR, FACT_DAILY
    )
    if isinstance(search_terms, DataFrame):
        symbols_df = search_terms.toDF("text").selectExpr(
            f"upper({strip('text')}) AS symbol"
        )
        companies = materialize(
            dim_company.rows.join(symbols_df, "symbol", "left_semi")
        )
        facts = fact.rows_in_slices_of(companies).join(companies, "symbol", "left_semi")
    else:
        # Spark constant-folds these expressions, so predicate pushdown skips the pages of all other symbols.
        symbols_sql = ", ".join(
            f"upper({strip(literal(term))})" for term in search_terms
        )
        companies = dim_company.rows.filter(f"symbol IN ({symbols_sql or 'NULL'})")
        facts = lookup_company_facts(fact, companies)
    points = _build_price_points(companies, facts)
    return (
        points.unionByName(_build_trend_points(dim_sector.rows, fact.rows, sectors))
        if sectors
        else points
    )


def lookup_company_facts(fact: TableFiles, companies: DataFrame) -> DataFrame:
    """Return the fact rows for the given company dimension rows, scanning only their slices of each month.

    `companies` must be small because its keys are collected to the driver.
    """
    keys = {key for (key,) in companies.select("company_sk").collect()}
    return fact.rows_in_slices_of(companies).filter(f"company_sk IN ({literals(keys)})")


def _build_price_points(companies: DataFrame, facts: DataFrame) -> DataFrame:
    closes = align_period_series(facts)
    points = closes.selectExpr(
        "symbol",
        "date",
        "stack(2, 'pre', pre_close, 'post', post_close) AS (series, value)",
    )
    company_points = points.filter("value IS NOT NULL").join(
        companies.filter("symbol != ''"), "symbol"
    )
    return company_points.selectExpr(
        "'price' AS chart",
        "symbol AS name",
        "series",
        "date",
        "value",
        "impact_label",
        "performance_shift AS shift",
    )


def _build_trend_points(
    dim_sector: DataFrame, fact: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    weekly_performance = compute_weekly_sector_performance(
        fact.filter(f"sector IN ({literals(sectors)})")
    )
    return weekly_performance.join(dim_sector, "sector").selectExpr(
        "'trend' AS chart",
        "sector AS name",
        "week_key AS series",
        f"{week_start('week_key')} AS date",
        "avg_daily_return_pct AS value",
        "impact_label",
        "median_performance_shift AS shift",
    )
