"""Batch tests for tick parsing, scoring, message formatting and the watchlist."""

import json
from dataclasses import replace
from datetime import timedelta

from eventlens.operators import messages, replay, scoring, ticks, watchlist
from eventlens.operators.reconciling import reconcile
from eventlens.plans.building import read_star
from eventlens.settings import DEFAULT_SETTINGS
from eventlens.sources.tables import ACCEPTED_TICKS
from tests.support import INF, NAN, collect_by_key, create_df, parse_utc, values

NOON = parse_utc("2026-04-15 12:00:00")
COMPANIES_SCHEMA = "symbol string, performance_shift double, sector string, market_cap bigint, impact_label string"
BASELINES_SCHEMA = "symbol string, base_price double, baseline_volume double, sector string, impact_label string"


def test_malformed_field_does_not_drop_trade_or_frame(spark):
    # All payloads, including the malformed ones, are synthetic.
    invalid_trades = '7, null, [], "{\\"s\\":\\"X\\"}", {"s":1}, {"s":""}, {"S":"X"}'
    trades = invalid_trades + ', {"s":" a","p":"1","v":1.5}, {"s":"B","p":1e999}'
    valid_trades = '[{"s":"X","p":1,"v":1}]'
    payloads = [
        f'{{"data":[{trades}],"type":"trade","extra":{{}}}}',
        None,
        "",
        '{"type":"ping"}',
        '{"type":"trade"}',
    ]
    payloads += [
        f'{{"type":"Trade","data":{valid_trades}}}',
        f'{{"type":"trade","data":{valid_trades}',
    ]
    payloads += [f'[{{"type":"trade","data":{valid_trades}}}]']
    payloads += [
        f'{{"type":"trade","data":{valid_trades}}} more',
        f'{{"type":"trade","data":{valid_trades[1:-1]}}}',
    ]
    frames_df = create_df(
        spark,
        "trade_frames",
        [(seq, NOON, payload) for seq, payload in enumerate(payloads)],
    )
    actual = values(
        ticks.flatten_frames(frames_df), "seq", "pos", "symbol", "price", "volume"
    )
    assert actual == [(0, 7, " a", None, 1.5), (0, 8, "B", None, None)]


def test_tick_validation_reports_first_rejection_reason(spark):
    raw_ticks = [
        (1, "", NAN, INF, None),
        (2, "A", INF, 1.0, "n/a"),
        (3, "A", 1.0, 1.0, "2026-04-15"),
    ]
    raw_ticks.append((4, " a", -1.0, NAN, "2026-04-15 12:00:00"))
    validated_df = ticks.validate_ticks(create_df(spark, "trade_ticks", raw_ticks))
    assert values(validated_df, "seq", "price", "volume", "ts", "outcome") == [
        (1, None, None, None, "no_symbol"),
        (2, None, 1, None, "no_price"),
        (3, 1, 1, None, "bad_time"),
        (4, -1, None, NOON, "accepted"),
    ]


def test_late_tick_does_not_replace_newer_tick(spark):
    rows = [
        (1, "A", 9.0, 9.0, NOON),
        (2, "A", 2.0, None, NOON),
        (3, "A", 3.0, 3.0, NOON - timedelta(seconds=1)),
    ]
    latest_df = ticks.latest_ticks(create_df(spark, ACCEPTED_TICKS.schema, rows))
    assert values(latest_df, "seq", "price", "volume") == [(2, 2, None)]


def test_baselines_use_exact_date_and_only_positive_volumes(spark):
    day = DEFAULT_SETTINGS.baseline_date
    volumes = [999, *[10] * 29, None, 0, -5, 40]
    fact_rows = [
        ("A", day + timedelta(days=offset), -2.0 - offset, volume)
        for offset, volume in enumerate(volumes)
    ]
    fact_rows += [("ZERO", day, 0.0, 3), ("NEARBY", day - timedelta(days=1), 5.0, 0)]
    companies_df = create_df(
        spark, COMPANIES_SCHEMA, [["A"], ["ZERO"], ["NEARBY"], ["NO_BARS"]]
    )
    fact_df = create_df(
        spark, "symbol string, date date, close double, volume bigint", fact_rows
    )
    baselines_df = scoring.compute_live_baselines(companies_df, fact_df)
    assert collect_by_key(baselines_df, "symbol", "base_price", "baseline_volume") == {
        "A": (-2, 11),
        "ZERO": (None, 3),
        "NEARBY": (None, None),
        "NO_BARS": (None, None),
    }


def test_scoring_at_threshold_boundaries(spark):
    cases = [
        ("A", 110.0, None, 10, ["alert_extreme_up"]),
        ("A", 105.0, 199.0, 5, ["alert_spike"]),
        ("A", 104.99996, None, 5, ["normal"]),
        ("A", 100.0, 200.0, 0, ["alert_volume_spike"]),
        ("A", 95.0, None, -5, ["alert_crash"]),
        ("HURT", 96.0, None, -4, ["normal"]),
        (
            "HURT",
            90.0,
            200.0,
            -10,
            ["alert_extreme_down", "alert_event_sensitive", "alert_volume_spike"],
        ),
        ("BELOW_ZERO", 50.0, 1e9, 0, ["normal"]),
        ("NEW", 135.0, 1e9, 0, ["normal"]),
        ("NEW", 142.5, None, 5.5556, ["alert_spike"]),
    ]
    baselines = [
        ("A", 100.0, 100.0, "S", "neutral"),
        ("HURT", 100.0, 100.0, "S", "negative"),
        ("BELOW_ZERO", -1.0),
    ]
    ticks_df = create_df(
        spark,
        ACCEPTED_TICKS.schema,
        [(seq, *case[:3]) for seq, case in enumerate(cases)],
    )
    baselines_df = scoring.resolve_scoring_baselines(
        create_df(spark, BASELINES_SCHEMA, baselines),
        scoring.get_first_prices(ticks_df),
    )
    scored_df = scoring.score_ticks(ticks_df, baselines_df)
    expected = [(impact, alerts, alerts[0]) for *_, impact, alerts in cases]
    assert (
        values(scored_df, "impact_pct", "alert_types", "status", order=["seq"])
        == expected
    )


def test_alert_message_formatting(spark):
    requests = [
        (
            1,
            NOON,
            "TEST",
            "alert_spike",
            123.45,
            7.5,
            "Energy",
            500_000.9,
            100_000.0,
            "positive",
        ),
        (2, NOON, "B", "ALERT_SPIKE", -3.0, -12.3, "", 5.0, 0.0, None),
        (3, NOON, "B", "alert_crash", 1234.5, 0.0, None, NAN, 1.0, None),
        (4, NOON, "B", "alert_crash", NAN, 0.0),
    ]
    valid_df = messages.filter_valid_requests(
        create_df(spark, "alert_requests", requests)
    )
    payloads = collect_by_key(
        messages.with_webhook_payload(
            messages.with_alert_content(valid_df), "raised_at"
        ),
        "seq",
        "message",
    )
    embeds = {
        seq: json.loads(message)["embeds"][0] for seq, message in payloads.items()
    }
    assert {seq: (embed["title"], embed["color"]) for seq, embed in embeds.items()} == {
        1: ("Price Spike", 0x22C55E),
        2: ("ALERT_SPIKE", 0x6B7280),
        3: ("Price Drop", 0xEF4444),
    }
    assert {
        seq: [field["value"] for field in embed["fields"]]
        for seq, embed in embeds.items()
    } == {
        1: [
            "**TEST**",
            "$123.45",
            "+7.50%",
            "Energy",
            "positive",
            "500,000 (5.0× baseline)",
        ],
        2: ["**B**", "$-3.00", "-12.30%"],
        3: ["**B**", "$1234.50", "+0.00%"],
    }
    assert embeds[1]["description"] == "At least 5% above its base price"
    assert embeds[1]["timestamp"] == "2026-04-15T12:00:00.000Z"


def test_suppressed_request_references_last_alert_sent_before_arrival(spark):
    arrivals = zip(["spike", "crash", *["spike"] * 5], [0, 1, 299, 300, 10, 599, 600])
    requests = [
        (seq, NOON + timedelta(seconds=second), "A", alert_type, 1.0, 1.0)
        for seq, (alert_type, second) in enumerate(arrivals)
    ]
    invalid_request = (-1, NOON, "A", "spike", 1.0, INF)
    decisions_df = replay.compute_cooldown_decisions(
        create_df(spark, "alert_requests", [invalid_request, *requests, *requests])
    )
    assert values(decisions_df, "blocked_by", order=["seq"]) == [
        None,
        None,
        0,
        None,
        3,
        3,
        None,
    ]


def test_ticks_are_reconciled_against_same_day_bar(spark):
    day = parse_utc("2026-04-15")
    trades = [(1, "A", 12.0, 23), (2, "A", 9.0, 1), (3, "A", 5.0, 24), (4, "B", 1.0, 0)]
    rows = [
        (seq, symbol, price, None, day + timedelta(hours=hour))
        for seq, symbol, price, hour in trades
    ]
    bars = [("A", day.date(), 9.0, 11.0, 10.0), ("B", day.date(), 2.0, None, 0.0)]
    schema = "symbol string, date date, low double, high double, close double"
    reconciled_df = reconcile(
        create_df(spark, ACCEPTED_TICKS.schema, rows), create_df(spark, schema, bars)
    )
    actual = values(
        reconciled_df,
        "tick_close",
        "has_bar",
        "close_gap_pct",
        "ticks_outside",
        order=["symbol", "date"],
    )
    assert actual == [(12, True, 20, 1), (5, False, None, None), (1, True, None, None)]


def test_watchlist_is_filled_in_tier_order(spark):
    settings = replace(
        DEFAULT_SETTINGS, watchlist_size=7, watchlist_per_side=1, watchlist_flagships=1
    )
    companies = [
        ("W1", 0.9, "a", 999),
        ("W2", 0.9, "calm", 5),
        ("CONTROL", 0.8, "calm", 5),
        ("W3", 0.7, "calm", None),
        ("W4", 0.6, "calm", None),
        ("L1", -0.5, "c", 7),
        ("L2", -0.5, "c", 9),
        ("BIG", None, "b", 1),
    ]
    sectors = [
        ("a", "positive"),
        ("b", "negative"),
        ("c", "negative"),
        ("calm", "neutral"),
    ]
    presets = [(1, "control", "W1"), (2, "control", "CONTROL")]
    presets += [(3, "default", "BIG"), (5, "default", "D2"), (4, "default", "D1")]
    watchlist_df = watchlist.build_watchlist(
        create_df(spark, COMPANIES_SCHEMA, companies),
        create_df(spark, "sector string, impact_label string", sectors),
        create_df(spark, "watch_presets", presets),
        settings,
    )
    assert values(watchlist_df, "position", "symbol", "tier") == [
        (1, "W1", "winner"),
        (2, "L2", "loser"),
        (3, "BIG", "flagship"),
        (4, "CONTROL", "control"),
        (5, "W2", "filler"),
        (6, "W3", "filler"),
        (7, "D1", "default"),
    ]


def test_watchlist_falls_back_to_presets_without_star_schema(spark, warehouse):
    presets = [(100, "control", "S7"), *((n, "default", f"S{n}") for n in range(51))]
    star = read_star(warehouse)
    watchlist_df = watchlist.build_watchlist(
        star.dim_company, star.dim_sector, create_df(spark, "watch_presets", presets)
    )
    assert values(watchlist_df, "symbol", order=["position"]) == [
        "S7",
        *(f"S{n}" for n in range(50) if n != 7),
    ]
