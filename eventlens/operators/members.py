"""Cleaning, row count validation and change detection for the scraped index member list."""

import math

from pyspark.sql import DataFrame

from eventlens.functions.sql import columns
from eventlens.functions.text import normalize_symbol, strip
from eventlens.operators.picking import keep_first
from eventlens.settings import DEFAULT_SETTINGS, Settings

_DETAILS_STRUCT = "struct(company_name, gics_sector, gics_sub_industry, headquarters)"


def clean_members(listing: DataFrame) -> DataFrame:
    """Drop rows missing a symbol or sector, then deduplicate by normalised symbol, keeping the first row."""
    return keep_first(
        _conform_listing(listing).filter("symbol IS NOT NULL"), ["symbol"]
    ).drop("seq")


def build_row_count_report(
    listing: DataFrame, stored_count: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a one-row report of dropped rows and whether the cleaned count is within tolerance of `stored_count`.

    A partial scrape is still well formed, so it can only be detected by its row count.
    """
    min_ratio, max_ratio = settings.member_count_range
    min_rows = math.ceil(min_ratio * stored_count)
    max_rows = math.floor(max_ratio * stored_count)
    per_symbol = _conform_listing(listing).groupBy("symbol")
    return per_symbol.agg(
        *columns("count(*) AS listings", "min_by(gics_sector, seq) AS sector")
    ).selectExpr(
        "coalesce(sum(listings), 0) AS raw_rows",
        "coalesce(sum(listings) FILTER (WHERE symbol IS NULL), 0) AS blank_rows",
        "coalesce(sum(listings - 1) FILTER (WHERE symbol IS NOT NULL), 0) AS repeated_rows",
        "count(symbol) AS kept_rows",
        "count(DISTINCT if(symbol IS NULL, NULL, sector)) AS sector_count",
        f"bigint({min_rows}) AS min_rows",
        f"bigint({max_rows}) AS max_rows",
        f"count(symbol) BETWEEN {min_rows} AND {max_rows} AS in_range",
    )


def diff_members(old: DataFrame, new: DataFrame, bars: DataFrame) -> DataFrame:
    """Return added, removed and changed members, each with its stored bar count."""
    before = old.selectExpr("symbol", f"{_DETAILS_STRUCT} AS old")
    after = new.selectExpr("symbol", f"{_DETAILS_STRUCT} AS new")
    changes = before.join(after, "symbol", "full").filter("old IS DISTINCT FROM new")
    return changes.join(bars.groupBy("symbol").count(), "symbol", "left").selectExpr(
        "symbol",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.gics_sector AS old_sector",
        "new.gics_sector AS new_sector",
        "coalesce(count, 0) AS stored_days",
    )


def _conform_listing(listing: DataFrame) -> DataFrame:
    """Map the listing to the member table's schema. Invalid rows get a null symbol."""
    is_valid = f"{strip('symbol')} != '' AND {strip('gics_sector')} != ''"
    return listing.selectExpr(
        "seq",
        f"if({is_valid}, {normalize_symbol('symbol')}, NULL) AS symbol",
        "security_name AS company_name",
        "gics_sector",
        "gics_sub_industry",
        "headquarters_location AS headquarters",
    )
