from datetime import date

import pytest

from eventlens.operators import prices
from eventlens.operators.sectors import sector_map
from eventlens.reports import companies, inputs, live, sectors, series
from eventlens.sources.tables import ACCEPTED_TICKS, DIM_COMPANY
from tests.support import NAN, collect_by_key, create_df, parse_utc, values

SECTORS_SCHEMA = "sector string, median_performance_shift double, stock_count bigint, impact_label string"
DAYS = [date(2025, 12, 30), date(2025, 12, 31), date(2026, 1, 1)]
PERIODS = ["pre", "pre", "post"]


def test_shift_at_flat_threshold_is_excluded_from_direction_counts(spark):
    sectors_df = create_df(
        spark,
        SECTORS_SCHEMA,
        [
            ("b", 0.2),
            ("a", 0.2),
            ("edge", 0.05),
            ("zero", 0.0),
            ("x", -0.1),
            ("y", -0.1),
        ],
    )
    kpis_df = sectors.market_kpis(create_df(spark, "symbol string", "AB"), sectors_df)
    assert tuple(kpis_df.first()) == (2, 6, 2, 2, 1, "a", 0.2, "y", -0.1)
    assert values(
        sectors.sector_leaderboard(sectors_df),
        "position",
        "sector",
        "strength_pct",
        "direction",
    )[1:5] == [
        (2, "b", 100, "up"),
        (3, "edge", 25, "flat"),
        (4, "zero", 0, "flat"),
        (5, "x", 50, "down"),
    ]
    headlines = values(
        sectors.headline_sectors(sectors_df), "side", "position", "sector"
    )
    assert headlines == [
        ("down", 1, "x"),
        ("down", 2, "y"),
        ("up", 1, "a"),
        ("up", 2, "b"),
    ]


def test_sector_reports_handle_empty_input_and_zero_shift(spark):
    empty_df = create_df(spark, SECTORS_SCHEMA)
    assert tuple(sectors.market_kpis(empty_df, empty_df).first()) == (
        0,
        0,
        0,
        0,
        0,
        "-",
        0,
        "-",
        0,
    )
    assert values(
        sectors.sector_leaderboard(create_df(spark, SECTORS_SCHEMA, [("a", 0.0)])),
        "strength_pct",
    ) == [0]


@pytest.mark.parametrize(
    ("days", "bridges"),
    [(slice(0, 3), [("post", DAYS[1])]), (slice(0, 2), []), (slice(2, 3), [])],
)
def test_bridge_point_requires_both_periods(spark, days, bridges):
    points = list(zip(DAYS, PERIODS, [1.0, 2.0, 3.0]))[days]
    timeline_df = series.bridged_timeline(
        create_df(spark, "date date, period string, market_avg_return double", points)
    )
    assert values(timeline_df.filter("is_bridge"), "series", "date") == bridges
    assert (
        values(
            timeline_df.filter("NOT is_bridge"), "date", "series", "market_avg_return"
        )
        == points
    )


def test_stock_bridge_point_uses_last_non_null_close(spark):
    closes = {"A": [1.0, None, 0.0], "B": [1.0, 2.0, None]}
    facts = [
        (symbol, *point)
        for symbol, symbol_closes in closes.items()
        for point in zip(DAYS, PERIODS, symbol_closes)
    ]
    aligned_df = series.align_period_series(
        create_df(spark, "symbol string, date date, period string, close double", facts)
    )
    actual = values(aligned_df, "pre_close", "post_close", order=["symbol", "date"])
    assert actual == [(1, 1), (None, 0), (1, None), (2, None)]


def test_weekly_pivot_round_trips_selected_sectors(spark):
    rows = [("b", "2025-W52", 0.0), ("c", "2026-W00", 1.0), ("a", "2026-W01", 2.0)]
    weekly_df = create_df(
        spark, "sector string, week_key string, avg_daily_return_pct double", rows
    )
    pivot_df = series.pivot_weekly_sector_returns(weekly_df, ["c", "b"])
    monday = date(2025, 12, 29)
    assert values(pivot_df, *pivot_df.columns) == [
        ("2025-W52", monday, ["b", "c"], 0, None),
        ("2026-W00", monday, ["b", "c"], None, 1),
    ]
    assert (
        values(
            series.weekly_sector_series(pivot_df), "sector", "week_key", "avg_return"
        )
        == rows[:2]
    )


def test_missing_close_does_not_mask_earlier_valid_close(spark):
    bars = [
        ("A", 1, 100.0),
        ("A", 2, None),
        ("A", 3, 1.0),
        ("A", 3, 125.0),
        ("A", 3, NAN),
    ]
    bars += [("Z", 1, 0.0), ("Z", 2, 5.0)]
    rows = [
        {
            "seq": seq,
            "symbol": symbol,
            "bar_time": parse_utc(f"2026-04-0{day} 04:00"),
            "close_price": close,
        }
        for seq, (symbol, day, close) in enumerate([*bars, ("ONCE", 1, 1.0)])
    ]
    daily_df = create_df(spark, "recent_bars", rows)
    assert collect_by_key(
        prices.get_latest_daily_change(daily_df), "symbol", "change_pct"
    ) == {"A": 25, "Z": None}
    closes_df = prices.get_last_valid_close(
        daily_df,
        create_df(
            spark, "minute_bars", [(1, "M", parse_utc("2026-04-03 14:00"), -1.0)]
        ),
    )
    actual = collect_by_key(closes_df, "symbol", "daily_close", "intraday_close")
    assert actual == {
        "A": (125, None),
        "Z": (5, None),
        "ONCE": (1, None),
        "M": (None, -1),
    }


def test_display_price_follows_source_precedence(spark):
    companies_df = create_df(
        spark,
        "symbol string, post_latest_close double",
        [("A", 3.0), ("B", 3.0), ("C", 3.0), "D", "E"],
    )
    closes = [("A", 2.0, 4.0), ("B", 2.0, 4.0), ("C", None, 4.0), ("D", None, 4.0)]
    display_prices_df = prices.get_display_prices(
        companies_df,
        create_df(spark, ACCEPTED_TICKS.schema, [(1, "A", 0.0)]),
        create_df(
            spark, "symbol string, intraday_close double, daily_close double", closes
        ),
    )
    actual = values(display_prices_df, "price", "source", order=["symbol"])
    assert actual == [
        (0, "live"),
        (2, "intraday"),
        (3, "post_close"),
        (4, "daily"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("ticking", "helped", "hurt"),
    [("", "ABC", "BAC"), ("BC", "BC", "BC"), ("X", "", "")],
)
def test_top_movers_use_live_symbols_or_all_companies_when_no_ticks(
    spark, ticking, helped, hurt
):
    shifts = {"A": 2.0, "B": 1.0, "C": None}
    rows = [
        {"symbol": symbol, "performance_shift": shift}
        for symbol, shift in shifts.items()
    ]
    companies_df = create_df(spark, DIM_COMPANY.schema, rows)
    empty_prices_df, empty_changes_df = (
        create_df(spark, f"symbol string, {name} double")
        for name in ("price", "change_pct")
    )
    movers_df = companies.top_movers(
        companies_df,
        create_df(spark, "symbol string", ticking),
        empty_prices_df,
        empty_changes_df,
    )
    assert (
        "".join(values(movers_df, "symbol", order=["side", "position"]))
        == hurt + helped
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [("\u00a0ab-c\t", ["negative"]), (" ", []), ("' OR true OR '", [])],
)
def test_symbol_lookup(spark, search, found):
    rows = [
        {"symbol": symbol, "impact_label": "strong_negative"} for symbol in ("AB-C", "")
    ]
    companies_df = create_df(spark, DIM_COMPANY.schema, rows)
    assert (
        values(
            companies.lookup_symbol(
                companies_df, create_df(spark, ACCEPTED_TICKS.schema), search
            ),
            "tone",
        )
        == found
    )


@pytest.mark.parametrize(
    ("newest_first", "banner"),
    [
        ([("spike", "A"), ("extreme_down", "B")], [("critical", ["B"])]),
        (
            [
                ("crash", "B"),
                ("volume_spike", "V"),
                *[("spike", "A")] * 3,
                ("spike", "LATE"),
            ],
            [("warning", ["A", "B"])],
        ),
        ([("volume_spike", "V")], []),
    ],
)
def test_alert_digest_shows_highest_severity_tier(spark, newest_first, banner):
    rows = [
        (position, f"alert_{name}", symbol)
        for position, (name, symbol) in enumerate(newest_first, 1)
    ]
    digest_df = live.alert_digest(
        create_df(spark, "position int, status string, symbol string", rows)
    )
    assert values(digest_df, "tier", "symbols") == banner


def test_gaps_count_market_sessions_not_calendar_days(spark):
    sessions = [date(2026, 1, day) for day in (5, 6, 7, 9, 12)]
    bars = [(f"S{n}", day) for n in range(20) for day in sessions]
    bars += [("HALTED", day) for day in (sessions[1], date(2026, 1, 10), sessions[4])]
    gaps_df = inputs.find_history_gaps(
        create_df(spark, "symbol string, date date", bars)
    )
    halted_gap, *other_gaps = values(gaps_df, *gaps_df.columns)
    assert halted_gap == (
        "HALTED",
        sessions[1],
        sessions[4],
        3,
        pytest.approx(4000 / 21 / 3),
    )
    assert [gap[1:] for gap in other_gaps] == [(sessions[2], sessions[3], 1, 0)] * 20


def test_full_outage_reports_gap_for_every_symbol(spark):
    bars = [
        (f"S{n}", day)
        for n in range(100)
        for day in (date(2026, 1, 6), date(2026, 1, 23))
    ]
    gaps_df = inputs.find_history_gaps(
        create_df(spark, "symbol string, date date", bars)
    )
    assert values(gaps_df, "missing_sessions", "turnout_pct") == [(12, 0)] * 100


def test_near_total_outage_reports_gap_for_every_affected_symbol(spark):
    sessions = [date(2026, 1, day) for day in (6, 7, 8)]
    bars = [
        (f"S{n}", day)
        for n in range(100)
        for day in sessions
        if day != sessions[1] or n < 5
    ]
    gaps_df = inputs.find_history_gaps(
        create_df(spark, "symbol string, date date", bars)
    )
    assert values(gaps_df, "missing_sessions", "turnout_pct") == [(1, 5.0)] * 95


def test_load_preview_counts_closes_overwritten_by_null(spark):
    schema = "symbol string, date date, close double"
    existing_df = create_df(
        spark,
        schema,
        [
            (symbol, DAYS[0], close)
            for symbol, close in zip("ABCD", [1.0, 1.0, None, 1.0])
        ],
    )
    incoming_df = create_df(
        spark,
        schema,
        [
            (symbol, DAYS[0], close)
            for symbol, close in zip("ABCE", [2.0, None, None, None])
        ],
    )
    assert tuple(inputs.count_load_changes(existing_df, incoming_df).first()) == (
        DAYS[0],
        1,
        2,
        1,
        1,
    )


def test_refresh_preview_distinguishes_malformed_from_missing_responses(spark):
    stale_df = create_df(spark, "symbol string, reason string", "ABCD")
    # All response bodies, including the malformed ones, are synthetic test data.
    payloads = [
        ("A", '{"sector": "Energy"}'),
        ("A", "{"),
        ("B", '{"sector": ""}'),
        ("C", None),
    ]
    responses = [
        (seq, symbol, parse_utc("2026-04-28"), body)
        for seq, (symbol, body) in enumerate(payloads)
    ]
    outcomes_df = inputs.classify_refresh_outcomes(
        stale_df, create_df(spark, "profile_responses", responses)
    )
    actual = values(outcomes_df, "answers", "outcome", order=["symbol"])
    assert actual == [
        (2, "fetched"),
        (1, "fetched_without_sector"),
        (1, "broken"),
        (0, "unanswered"),
    ]


def test_alias_candidate_uses_majority_profile_sector(spark):
    member_rows = [
        *((symbol, None, "Computing") for symbol in "ABCD"),
        ("E", None, "Financials"),
        ("F", None, "Media"),
    ]
    members_df = create_df(spark, "index_members", member_rows)
    profile_sectors = zip(
        "ABCE", ["Technology", "Technology", "Energy", "Financial Services"]
    )
    profiles_df = create_df(
        spark,
        "company_profiles",
        [(symbol, None, sector) for symbol, sector in profile_sectors],
    )
    candidates_df = inputs.find_alias_candidates(
        members_df, sector_map(profiles_df, members_df)
    )
    assert values(candidates_df, *candidates_df.columns) == [
        ("Computing", "Technology", 2, 3, 1)
    ]
