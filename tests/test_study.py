"""Tests for the silver daily table, event study and star schema on small, hand-calculated inputs."""

import random
import statistics
from datetime import date, timedelta
from fractions import Fraction

import pytest

from eventlens.operators import impact, star
from eventlens.operators.daily import silver_daily, build_silver_daily_since
from eventlens.operators.sectors import sector_map
from eventlens.settings import DEFAULT_SETTINGS
from eventlens.sources.tables import BARS, STOCK_METRICS
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_df,
    collect_records,
    values,
)

SECTORS_SCHEMA = "symbol string, sector string, industry string"
METRICS_SCHEMA = STOCK_METRICS.schema.replace(
    "impact_label string", "post_latest_close double"
)


def make_bars(closes: dict[str, list], days_before_event: int = 0) -> list[dict]:
    start_date = DEFAULT_SETTINGS.event_date - timedelta(days=days_before_event)
    return [
        {
            "symbol": symbol,
            "date": start_date + timedelta(days=day),
            "close": None if close is None else float(close),
        }
        for symbol, series in closes.items()
        for day, close in enumerate(series)
    ]


def daily(spark, bars, members=(), sectors=()):
    return silver_daily(
        create_df(spark, BARS.schema, bars),
        create_df(spark, "index_members", members),
        create_df(spark, SECTORS_SCHEMA, sectors),
    )


def test_null_close_makes_current_and_next_return_null(spark):
    daily_df = daily(spark, make_bars({"A": [100, 110, None, 121, 0, 50]}))
    assert values(daily_df, "daily_return_pct", order=["date"]) == [
        None,
        10,
        None,
        None,
        -100,
        None,
    ]


def test_moving_averages_use_row_windows_and_ignore_null_closes(spark):
    daily_df = daily(spark, make_bars({"A": [1, 2, 3, None, 5, 6, 7, 8]}))
    assert values(daily_df, "moving_avg_7d", order=["date"]) == [None] * 6 + [4, 5.17]


def test_filters_to_index_members_and_defaults_unmapped_sectors_to_unknown(spark):
    daily_df = daily(
        spark,
        make_bars({"A": [1], "B": [1], "C": [1]}),
        [["A"], ["B"]],
        [("A", "Energy", None)],
    )
    assert collect_by_key(daily_df, "symbol", "sector", "industry") == {
        "A": ("Energy", None),
        "B": ("Unknown", "Unknown"),
    }


def test_sector_and_industry_come_from_same_source(spark):
    profiles_df = create_df(
        spark,
        "company_profiles",
        [("A", None, "", "X"), ("B", None, " ", None), ("C", None, None, "X")],
    )
    member_rows = [
        ("A", None, "Financials", "Y"),
        ("B", None, "Energy", "Y"),
        ("D", None, ""),
    ]
    members_df = create_df(spark, "index_members", member_rows)
    assert collect_by_key(
        sector_map(profiles_df, members_df), "symbol", "sector", "industry", "source"
    ) == {
        "A": ("Financial Services", "Y", "member_list"),
        "B": (" ", None, "profile"),
    }


@pytest.mark.parametrize("level", [1, 5_000, 20_000, 50_000, 700_000])
def test_rounds_half_to_even_at_any_price_level(spark, level):
    rng = random.Random(level)
    closes = {
        f"S{n:02d}": [level + Fraction(rng.randrange(900), 100) for _ in range(60)]
        for n in range(60)
    }
    closes["UP"] = [Fraction(128, 100), Fraction(643, 100)] * 30
    moving_avg_df = daily(spark, make_bars(closes, days_before_event=21)).filter(
        "moving_avg_30d IS NOT NULL"
    )
    assert values(
        moving_avg_df, "daily_return_pct", "moving_avg_30d", order=["symbol", "date"]
    ) == [
        (
            float(round((series[day] / series[day - 1] - 1) * 100, 4)),
            float(round(sum(series[day - 29 : day + 1]) / 30, 2)),
        )
        for series in closes.values()
        for day in range(29, 60)
    ]


def test_metrics_match_exact_arithmetic_with_rounding_ties(spark):
    rng = random.Random(5)
    prices = [
        Fraction(cents, 100)
        for cents in (3200, 3201, 3203, 3125, 2560, 3215, 3333, 6400)
    ]
    closes = {f"S{n:02d}": rng.choices(prices, k=43) for n in range(40)}
    daily_df = daily(spark, make_bars(closes, days_before_event=21))

    def pct_change(new, old, digits):
        return round((new - old) / old * 100, digits)

    returns = {
        symbol: [pct_change(new, old, 4) for old, new in zip(series, series[1:])]
        for symbol, series in closes.items()
    }
    expected_daily = [
        (
            float(returns[symbol][day - 1]),
            float(round(sum(series[day - 29 : day + 1]) / 30, 2)),
        )
        for symbol, series in closes.items()
        for day in range(29, 43)
    ]
    moving_avg_df = daily_df.filter("moving_avg_30d IS NOT NULL")
    assert (
        values(
            moving_avg_df,
            "daily_return_pct",
            "moving_avg_30d",
            order=["symbol", "date"],
        )
        == expected_daily
    )

    shifts = {
        symbol: round(statistics.mean(series[20:]), 4)
        - round(statistics.mean(series[:20]), 4)
        for symbol, series in returns.items()
    }
    expected_metrics = {
        symbol: (
            float(shifts[symbol]),
            round(statistics.stdev(returns[symbol][20:]), 4),
            float(pct_change(series[-1], series[21], 2)),
        )
        for symbol, series in closes.items()
    }
    metrics_df = impact.compute_stock_metrics(daily_df)
    actual_metrics = collect_by_key(
        metrics_df,
        "symbol",
        "performance_shift",
        "post_volatility",
        "post_cumulative_return_pct",
    )
    assert actual_metrics == expected_metrics
    median = float(round(statistics.median(shifts.values()), 2))
    assert values(
        impact.sector_impact(metrics_df), "stock_count", "median_performance_shift"
    ) == [(40, median)]


@pytest.mark.parametrize("first_day", [date(2025, 1, 20), date(2026, 4, 1)])
def test_incremental_build_matches_full_build_after_long_trading_halts(
    spark, first_day
):
    rng = random.Random(2)
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(470)]
    trading_days = {"DAILY": days, "WEEKLY": days[::7], "HALTED": days[:50] + days[-9:]}
    trading_days |= {"NEW": days[-5:], "GONE": days[:9]}
    bars = [
        {"symbol": symbol, "date": day, "close": rng.choice([None, *range(10, 30)])}
        for symbol, symbol_days in trading_days.items()
        for day in symbol_days
    ]
    inputs = (
        create_df(spark, BARS.schema, bars),
        create_df(spark, "index_members"),
        create_df(spark, SECTORS_SCHEMA),
    )
    expected = [
        row
        for row in collect_records(silver_daily(*inputs))
        if row["date"] >= first_day
    ]
    assert_rows_equal(
        collect_records(build_silver_daily_since(first_day, *inputs)), expected
    )


def test_compute_stock_metrics(spark):
    closes = {
        "A": [100, 110, 99, 108.9, 130.68],
        "BEFORE": [0, 1, 2],
        "GAP": [None, None, 5, 6, None],
    }
    metrics_df = impact.compute_stock_metrics(
        daily(spark, make_bars(closes, days_before_event=3))
    )
    assert collect_by_key(metrics_df, "symbol", *metrics_df.columns[3:]) == {
        "A": (2, 2, 0, 15, 14.1421, 7.0711, -1, 20, 15, 130.68),
        "BEFORE": (1, 0, 100, None, None, None, None, None, None, None),
        "GAP": (0, 1, None, 20, None, None, None, None, None, 6),
    }


def test_sector_impact_counts_all_stocks_and_defaults_median_to_zero(spark):
    shifts = [
        ("A", 0.1),
        ("A", 0.3),
        ("A", None),
        ("a", None),
        ("tie", 0.04),
        ("tie", 0.05),
        ("low", -0.155),
    ]
    metrics_df = create_df(
        spark,
        METRICS_SCHEMA,
        [{"sector": sector, "performance_shift": shift} for sector, shift in shifts],
    )
    sectors_df = impact.sector_impact(metrics_df)
    assert collect_by_key(
        sectors_df, "sector", "stock_count", "median_performance_shift", "impact_label"
    ) == {
        "A": (3, 0.2, "strong_positive"),
        "a": (1, 0, "neutral"),
        "tie": (2, 0.04, "neutral"),
        "low": (1, -0.16, "strong_negative"),
    }


def test_bucketed_median_matches_exact_median(spark):
    rng = random.Random(9)
    shifts = {
        f"{size} stocks, spread {spread}, try {attempt}": [
            25 * rng.randint(-spread, spread) for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 10, 11)
        for spread in (2, 8, 400)
        for attempt in range(30)
    }
    stocks = [
        {"sector": sector, "performance_shift": units / 1e4}
        for sector in shifts
        for units in shifts[sector]
    ]
    expected = {
        sector: float(round(Fraction(statistics.median(sector_shifts)) / 10_000, 2))
        for sector, sector_shifts in shifts.items()
    }
    actual_df = impact.sector_impact(
        create_df(
            spark, METRICS_SCHEMA, stocks + [{"sector": sector} for sector in shifts]
        )
    )
    assert collect_by_key(actual_df, "sector", "median_performance_shift") == expected


def test_sector_winners_and_losers_are_sorted_by_descending_shift(spark):
    stocks = [("seven", str(n), float(n)) for n in range(1, 8)]
    stocks += [*(("tied", symbol, 0.0) for symbol in "abcdef"), ("none", "z", None)]
    metrics_df = create_df(
        spark,
        METRICS_SCHEMA,
        [
            dict(zip(("sector", "symbol", "performance_shift"), stock))
            for stock in stocks
        ],
    )
    summary_df = impact.sector_summary(
        impact.sector_impact(metrics_df), metrics_df
    ).selectExpr(
        "sector",
        "array_join(top_5_winners.symbol, '') AS winners",
        "array_join(top_5_losers.symbol, '') AS losers",
    )
    assert collect_by_key(summary_df, "sector", "winners", "losers") == {
        "seven": ("76543", "54321"),
        "tied": ("abcde", "bcdef"),
        "none": ("", ""),
    }


def test_ranking_and_company_dimension(spark):
    returns = {"b": 5.0, "B": 5.0, "NO_PROFILE": 9.0, "UNRANKED": None}
    common_fields = {"sector": "Energy", "performance_shift": 0.2, "pre_days": 3}
    stocks = [
        {"symbol": symbol, "post_cumulative_return_pct": return_pct, **common_fields}
        for symbol, return_pct in returns.items()
    ]
    metrics_df = create_df(spark, METRICS_SCHEMA, stocks)
    profile_rows = [
        ("b", "Bee"),
        ("B", None),
        ["UNRANKED"],
        ("NO_BARS", None, "Energy", ""),
    ]
    profiles_df = create_df(spark, "company_profiles", profile_rows)
    sectors_df = impact.sector_impact(metrics_df)
    ranks_df = impact.rank_stocks(metrics_df)
    ranking_df = impact.stock_ranking(
        ranks_df, impact.stock_metrics(metrics_df, sectors_df), profiles_df
    )
    assert values(ranking_df, "rank", "symbol", "full_name") == [
        (1, "NO_PROFILE", ""),
        (2, "B", None),
        (3, "b", "Bee"),
    ]

    enriched_df = impact.enrich_companies(
        profiles_df,
        sector_map(profiles_df, create_df(spark, "index_members")),
        metrics_df,
        sectors_df,
    )
    companies_df = star.dim_company(
        star.company_keys(profiles_df),
        star.build_company_attributes(enriched_df, metrics_df),
        ranks_df,
    )
    columns = (
        "company_sk",
        "symbol",
        "industry",
        "impact_label",
        "rank",
        "performance_shift",
        "pre_days",
    )
    assert values(companies_df, *columns) == [
        (1, "B", "Unknown", "unknown", 2, 0.2, 3),
        (2, "NO_BARS", "Unknown", "strong_positive", None, None, None),
        (3, "UNRANKED", "Unknown", "unknown", None, None, 3),
        (4, "b", "Unknown", "unknown", 3, 0.2, 3),
    ]


def test_every_raw_bar_has_one_outcome(spark):
    bar_keys = [
        ("A", "2026-01-05"),
        ("A", "2026-1-5"),
        ("A", "2026-01-06"),
        ("A", None),
    ]
    bar_keys += [("X", "never"), ("X", "2026-01-05")]
    bar_keys += [("B", "2026-01-05"), ("C", "2026-01-05")]
    outcomes_df = star.count_bar_outcomes(
        history=create_df(
            spark, "price_history", [(seq, *key) for seq, key in enumerate(bar_keys)]
        ),
        members=create_df(spark, "index_members", "ABC"),
        sectors=create_df(spark, SECTORS_SCHEMA, [("A", "Energy")]),
        companies=create_df(spark, "symbol string", "AC"),
        known_sectors=create_df(spark, "sector string", [["Energy"]]),
    )
    assert collect_by_key(outcomes_df, "outcome", "row_count", "symbol_count") == {
        "bad_date": (2, 2),
        "superseded": (1, 1),
        "not_member": (1, 1),
        "no_company": (1, 1),
        "no_sector": (1, 1),
        "loaded": (2, 1),
    }
