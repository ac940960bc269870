"""Fuzz the parsers with randomly corrupted text and compare with Python's standard library. All data is synthetic."""

import json
import math
import random
import re
from datetime import UTC, date, datetime

from eventlens.functions.times import parse_date, parse_timestamp
from eventlens.operators.profiles import parse_latest_profiles
from eventlens.operators.ticks import flatten_frames
from tests.support import create_df, values

ELEMENTS = [
    '{"s":"A","p":12.5,"v":100}',
    '{"v":1e2,"s":"\\u00e9 ","p":-0.25,"c":["x",{"s":"inner"}]}',
    '{"s":"B","p":"3","v":[1]}',
    '{"s":7,"p":1}',
    '{"s":"C","data":[{"s":"inner"}],"type":"trade"}',
    "null",
]
NON_OBJECTS = ["7", '""', '"{\\"s\\":\\"X\\"}"', "[]", '[{"s":"X"}]', "true"]
REPEATED_KEYS = [
    '{"s":"old","s":"new","p":1,"p":2}',
    '{"s":"D","c":1,"c":2}',
    '{"p":{"c":1,"c":2},"s":"E","v":2}',
]


def corrupt_text(rng: random.Random, text: str, alphabet: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 2])):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.choice([0, 1, 1, 9]) :]
        )
    return text


def parse_expected_trades(payload: str) -> list[tuple]:
    def to_finite_float(value: object) -> float | None:
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    try:
        document = json.loads(payload)
    except ValueError:
        return []
    match document:
        case {"type": "trade", "data": list(elements)}:
            return [
                (
                    pos,
                    element["s"],
                    to_finite_float(element.get("p")),
                    to_finite_float(element.get("v")),
                )
                for pos, element in enumerate(elements)
                if isinstance(element, dict)
                and isinstance(element.get("s"), str)
                and element["s"]
            ]
    return []


def test_trade_frame_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    payloads = []
    for _ in range(30_000):
        elements_json = ",".join(
            rng.choices(ELEMENTS * 2 + NON_OBJECTS + REPEATED_KEYS, k=3)
        )
        extra_field = rng.choice(
            ['"more":[{"type":"ping","s":"X"}]', '"end_marker":"x"']
        )
        fields = rng.sample(
            ['"type":"trade"', f'"data":[{elements_json}]', extra_field], 3
        )
        payloads.append(
            corrupt_text(rng, f"{{{','.join(fields)}}}", '{}[],:" 0.e-\\\n')
        )
    trades = flatten_frames(
        create_df(
            spark,
            "trade_frames",
            [(seq, None, text) for seq, text in enumerate(payloads)],
        )
    )
    actual = set(values(trades, "seq", "pos", "symbol", "price", "volume"))
    expected = {
        (seq, *trade)
        for seq, text in enumerate(payloads)
        for trade in parse_expected_trades(text)
    }
    assert len(expected) > 10_000
    assert sorted({payloads[seq] for seq, *_ in actual ^ expected}, key=len)[:5] == []


def test_profile_response_parsing_matches_standard_library(spark):
    def parse_expected_profile(body: str) -> list[tuple]:
        try:
            response = json.loads(body)
        except ValueError:
            return []
        if not isinstance(response, dict):
            return []
        sector = response.get("sector")
        market_cap = response.get("marketCap")
        return [
            (
                sector if type(sector) is str else None,
                (
                    market_cap
                    if type(market_cap) is int and abs(market_cap) < 2**63
                    else None
                ),
            )
        ]

    rng = random.Random(3)
    field_values = [
        '"E"',
        '"12"',
        '""',
        '"_a\\"b\\\\"',
        "12",
        "-0",
        "1.0",
        "1e3",
        str(2**64),
        "true",
        "null",
        "[1]",
        "{}",
    ]
    field_values += ['{"raw":1,"raw":2}', '{"a":{"r":1,"r":2},"sector":"inner"}']
    bodies = []
    for _ in range(20_000):
        keys = rng.choices(["sector", "marketCap", "Sector", "end_marker"], k=3)
        fields = ",".join(f'"{key}":{rng.choice(field_values)}' for key in keys)
        bodies.append(corrupt_text(rng, f"{{{fields}}}", '{}[],:" 0.e-\\\n'))
    bodies.append(json.dumps({"sector": '"\\é' * 20_000}))
    responses = create_df(
        spark,
        "profile_responses",
        [(seq, str(seq), None, body) for seq, body in enumerate(bodies)],
    )
    actual = set(
        values(
            parse_latest_profiles(responses, responses),
            "symbol",
            "sector",
            "market_cap",
        )
    )
    expected = {
        (str(seq), *profile)
        for seq, body in enumerate(bodies)
        for profile in parse_expected_profile(body)
    }
    assert len(expected) > 5_000
    assert (
        sorted({bodies[int(seq)] for seq, *_ in actual ^ expected}, key=len)[:5] == []
    )


def test_date_and_timestamp_parsing_matches_standard_library(spark):
    def parse_strict(
        target_type: type, pattern: str, text: str, **kwargs: object
    ) -> date | None:
        try:
            return target_type(
                *map(int, re.fullmatch(pattern, text, re.ASCII).groups()), **kwargs
            )
        except (AttributeError, ValueError):
            return None

    rng = random.Random(2)
    seed_texts = [
        "2024-02-29 23:59:59",
        "2026-10-30 04:00:00",
        "2026-1-5",
        "0001-01-01 00:00:00",
    ]
    texts = [
        corrupt_text(rng, rng.choice(seed_texts), "0123469-:+. TZ\n")
        for _ in range(30_000)
    ]
    df = create_df(spark, "place int, x string", enumerate(texts))
    parsed_df = df.selectExpr(
        "place", f"{parse_date('x')} AS day", f"{parse_timestamp('x')} AS time"
    )
    assert values(parsed_df, "day", "time", order=["place"]) == [
        (
            parse_strict(date, r"(\d{4})-(\d\d?)-(\d\d?)", text[:10]),
            parse_strict(
                datetime,
                r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)",
                text,
                tzinfo=UTC,
            ),
        )
        for text in texts
    ]
