"""Data quality rules that tables must pass before they are published."""

from pyspark.sql import DataFrame

from eventlens.operators.quality import (
    CompletenessRule,
    RangeRule,
    ReferentialIntegrityRule,
    Rule,
    UniquenessRule,
)
from eventlens.sources import tables

YEAR_RANGE_RULE = RangeRule("year", 2020, 2030)


def _build_completeness_rules(*fields: str) -> list[Rule]:
    return [CompletenessRule(field) for field in fields]


def _build_non_negative_rules(*fields: str) -> list[Rule]:
    return [RangeRule(field, minimum=0) for field in fields]


def build_daily_rules(members: DataFrame) -> list[Rule]:
    """Build the rules for the daily table, the only rule set that depends on another table."""
    return [
        *_build_completeness_rules("symbol", "date", "close"),
        UniquenessRule("symbol+date"),
        *_build_non_negative_rules("close", "volume"),
        ReferentialIntegrityRule("symbol", members),
    ]


RULES: dict[tables.Table, list[Rule]] = {
    tables.STOCK_METRICS: [
        *_build_completeness_rules("symbol", "sector"),
        UniquenessRule("symbol"),
        *_build_non_negative_rules("pre_days", "post_days"),
    ],
    tables.COMPANIES: [
        *_build_completeness_rules("symbol", "sector"),
        UniquenessRule("symbol"),
    ],
    tables.SILVER_TICKS: [
        *_build_completeness_rules("symbol", "tick_time", "price"),
        UniquenessRule("symbol+tick_time"),
        *_build_non_negative_rules("price"),
    ],
    tables.SECTOR_SUMMARY: [
        *_build_completeness_rules("sector", "impact_label"),
        UniquenessRule("sector"),
        *_build_non_negative_rules("stock_count"),
    ],
    tables.STOCK_RANKING: [
        *_build_completeness_rules("symbol", "rank", "sector"),
        UniquenessRule("symbol"),
        UniquenessRule("rank"),
        RangeRule("rank", minimum=1),
    ],
    tables.DIM_DATE: [
        *_build_completeness_rules("date_sk", "date", "year", "period", "week_key"),
        UniquenessRule("date_sk"),
        YEAR_RANGE_RULE,
    ],
    tables.DIM_COMPANY: [
        *_build_completeness_rules("company_sk", "symbol", "sector"),
        UniquenessRule("company_sk"),
        UniquenessRule("symbol"),
    ],
    tables.DIM_SECTOR: [
        *_build_completeness_rules("sector_sk", "sector", "impact_label"),
        UniquenessRule("sector_sk"),
        UniquenessRule("sector"),
    ],
    tables.FACT_DAILY: [
        *_build_completeness_rules("date_sk", "company_sk", "sector_sk", "close"),
        UniquenessRule("date_sk+company_sk"),
        *_build_non_negative_rules("close", "volume"),
    ],
}
