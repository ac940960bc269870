"""Tests for alert follow-through and maximum drawdowns, using hand-computed expected values."""

from datetime import date, timedelta

from eventlens.operators.drawdowns import compute_max_drawdowns
from eventlens.operators.follow_through import compute_follow_through
from tests.support import collect_by_key, create_df, parse_utc

START = parse_utc("2026-04-15 14:03:20")


def timestamp_at(offset_seconds: int):
    return START + timedelta(seconds=offset_seconds)


def test_follow_through_uses_only_ticks_after_alert_and_within_horizon(spark):
    alerts = [
        (1, "up", "A", timestamp_at(0), 100),
        (2, "down", "A", timestamp_at(100), 0),
        (3, "up", "A", timestamp_at(301), 5),
    ]
    alerts.append((4, "up", "a", timestamp_at(0), 1))
    ticks = [
        (-1, 1, []),
        (0, 100, ["up"]),
        (1, -3, ["down"]),
        (100, 120, []),
        (300, 110, ["up"]),
        (301, 999, ["up"]),
    ]
    follow_through_df = compute_follow_through(
        create_df(
            spark,
            "seq bigint, alert_type string, symbol string, ts timestamp, price double",
            alerts,
        ),
        create_df(
            spark,
            "symbol string, ts timestamp, price double, alert_types array<string>",
            [
                ("A", timestamp_at(offset_seconds), price, alert_types)
                for offset_seconds, price, alert_types in ticks
            ],
        ),
        timedelta(seconds=300),
    )
    assert collect_by_key(follow_through_df, "seq", *follow_through_df.columns[5:]) == {
        1: (3, -3, 120, 110, True, 10),
        2: (2, 110, 999, 999, False, None),
        3: (0, None, None, None, None, None),
        4: (0, None, None, None, None, None),
    }


def test_max_drawdown_breaks_ties_by_earliest_trough_and_latest_peak(spark):
    def date_at(offset: int) -> date:
        return date(2025, 12, 30) + timedelta(days=offset)

    # The first two closing prices are in the pre-event period.
    closes_by_symbol = {
        "twice": [500, 100, 100, 50, 100, 200, 100, 300],
        "from before": [80, None, 60, 0, -5, 79],
        "never falls": [900, 10, 10, 11],
        "new": [None, None, 4, 3, 5],
        "gone": [9, 1],
    }
    rows = [
        (symbol, "Energy", date_at(offset), close, "pre" if offset < 2 else "post")
        for symbol, closes in closes_by_symbol.items()
        for offset, close in enumerate(closes)
    ]
    drawdowns_df = compute_max_drawdowns(
        create_df(
            spark,
            "symbol string, sector string, date date, close double, period string",
            rows,
        )
    )
    assert collect_by_key(drawdowns_df, "symbol", *drawdowns_df.columns[2:]) == {
        "twice": (-50, date_at(2), 100, date_at(3), 50, date_at(4)),
        "from before": (-25, date_at(0), 80, date_at(2), 60, None),
        "never falls": (0, None, None, None, None, None),
        "new": (-25, date_at(2), 4, date_at(3), 3, date_at(4)),
    }
