"""Company reports built from the company dimension and current prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from eventlens.functions.sql import literal
from eventlens.functions.text import truncate_text, strip
from eventlens.operators.impact import order_by_shift_desc
from eventlens.operators.picking import filter_by_symbols, top_n
from eventlens.operators.running import with_row_number
from eventlens.settings import DEFAULT_SETTINGS, Settings


def fair_winners(
    companies: DataFrame, settings: Settings = DEFAULT_SETTINGS, count: int = 3
) -> DataFrame:
    """Return the top stocks by performance shift, among those with enough pre-event history for it to be reliable."""
    top_stocks = top_n(
        companies.filter(f"coalesce(pre_days, 0) >= {settings.min_pre_days}"),
        count,
        order_by_shift_desc(),
    )
    display_name_expr = truncate_text("coalesce(nullif(full_name, ''), symbol)", 25)
    return top_stocks.selectExpr(
        "position",
        "symbol",
        f"{display_name_expr} AS display_name",
        "performance_shift",
        "pre_days",
    )


def sector_drilldown(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Return all companies with their price, ranked within each sector by descending performance shift."""
    display_columns = ("symbol", "full_name", "performance_shift", "price")
    companies_with_prices = companies.join(prices, "symbol", "left").selectExpr(
        "sector", *display_columns
    )
    ranked_companies = with_row_number(
        companies_with_prices, "position", order_by_shift_desc(), ["sector"]
    )
    return ranked_companies.selectExpr("sector", "position", *display_columns)


def top_movers(
    companies: DataFrame,
    latest_ticks: DataFrame,
    prices: DataFrame,
    changes: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Return the highest (side 'top') and lowest (side 'bottom') performance shifts among companies with live ticks.

    If no ticks have arrived yet, all companies are eligible.
    """
    live_companies = filter_by_symbols(
        companies.selectExpr("symbol", "full_name", "performance_shift"), latest_ticks
    )
    top_stocks = top_n(live_companies, count, order_by_shift_desc()).selectExpr(
        "'top' AS side", "*"
    )
    bottom_stocks = top_n(
        live_companies, count, [asc_nulls_last("performance_shift"), "symbol"]
    ).selectExpr("'bottom' AS side", "*")
    movers = (
        top_stocks.union(bottom_stocks)
        .join(prices, "symbol", "left")
        .join(changes, "symbol", "left")
    )
    return movers.selectExpr(
        *top_stocks.columns, "price", "change_pct AS daily_change_pct"
    )


def lookup_symbol(
    companies: DataFrame, latest_ticks: DataFrame, search_term: str
) -> DataFrame:
    """Look up a company by symbol, ignoring the input's case and surrounding whitespace. Empty if there is no match."""
    symbol_filter = f"symbol = upper({strip(literal(search_term))}) AND symbol != ''"
    live_price = latest_ticks.filter(symbol_filter).selectExpr(
        "symbol", "price AS live_price"
    )
    matched_company = companies.filter(symbol_filter).join(live_price, "symbol", "left")
    return matched_company.selectExpr(
        "symbol",
        "full_name",
        "sector",
        "industry",
        "impact_label",
        "substring_index(impact_label, '_', -1) AS tone",
        "performance_shift",
        "pre_cumulative_return_pct",
        "post_cumulative_return_pct",
        "live_price",
    )
