import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest

from eventlens.functions import json_values, labels, numbers, text, times
from eventlens.functions.binomial import binomial_critical_value
from eventlens.functions.sql import columns, literal
from eventlens.settings import DEFAULT_SETTINGS, Settings
from tests.support import (
    INF,
    NAN,
    collect_by_key,
    create_df,
    collect_records,
    create_session,
    parse_utc,
    values,
)


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def apply(request, spark):
    """Return a function that evaluates a SQL expression on inputs in column `x`. Runs in two session time zones."""
    session = create_session(spark, {"spark.sql.session.timeZone": request.param})

    def evaluate(expression: str, data_type: str, inputs) -> list:
        df = create_df(session, f"place int, x {data_type}", enumerate(inputs))
        return values(
            df.selectExpr("place", f"{expression} AS result"), "result", order=["place"]
        )

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(expression: str, data_type: str, cases: dict) -> None:
        assert dict(zip(cases, apply(expression, data_type, cases))) == cases

    return assert_cases


def test_literals_round_trip_including_quotes_and_variable_syntax(spark):
    samples = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "'; --",
        "\n…",
        -0.15,
        1e-7,
        3,
        True,
        None,
        date(2026, 1, 1),
    ]
    samples.append(parse_utc("2026-03-08 10:30:00.000001"))
    df = spark.range(1).selectExpr(
        *(f"{literal(sample)} AS c{index}" for index, sample in enumerate(samples))
    )
    assert list(collect_records(df)[0].values()) == samples


def test_finite_or_null(apply):
    assert apply(
        numbers.finite_or_null("x"), "double", [NAN, INF, -INF, None, 0.0, -1e308]
    ) == [None] * 4 + [0.0, -1e308]


@pytest.mark.parametrize("digits", [2, 4])
def test_rounding_matches_decimal_arithmetic(apply, digits):
    rng = random.Random(digits)
    decimals = [
        Decimal(rng.randrange(-(10**exponent), 10**exponent)).scaleb(-digits - 1)
        for exponent in range(1, 15)
        for _ in range(500)
    ]
    rounded = apply(
        numbers.round_half_even("x", digits), "double", map(float, decimals)
    )
    assert rounded == [float(round(value, digits)) for value in decimals]


@pytest.mark.parametrize("order", [(1e13, 0.0003, -1e13), (1e13, -1e13, 0.0003)])
def test_exact_mean_preserves_precision_with_extreme_values(spark, order):
    df = create_df(spark, "x double", [[value] for value in order]).coalesce(1)
    assert df.selectExpr(numbers.exact_mean("x", 4)).first()[0] == 0.0001


@pytest.mark.parametrize(
    ("chance", "level"),
    [(Fraction(1, 2), Fraction(1, 40)), (Fraction(1, 20), Fraction(1, 2480))],
)
def test_binomial_critical_values_match_exact_fractions(check, chance, level):
    def compute_critical_value(n: int) -> int:
        success_weight = chance.numerator
        failure_weight = chance.denominator - chance.numerator
        tails = accumulate(
            math.comb(n, k) * success_weight**k * failure_weight ** (n - k)
            for k in range(n + 1)
        )
        return sum(tail <= level * chance.denominator**n for tail in tails) - 1

    cases = {n: compute_critical_value(n) for n in [*range(160), 999, 1_500]}
    check(
        binomial_critical_value("x", float(chance), literal(float(level))),
        "bigint",
        cases,
    )


def test_binomial_critical_value_matches_normal_approximation_for_large_samples(apply):
    (critical_value,) = apply(
        binomial_critical_value("x", 0.5, "0.025D"), "bigint", [4_000_000_000]
    )
    assert critical_value == math.floor(2e9 - 1.959964 * 1e9**0.5 - 0.5)


def test_fast_bround_matches_builtin_bround(apply):
    rng = random.Random(0)
    near_ties = [
        (rng.randrange(-(10**exponent), 10**exponent) + 0.5) / 1e4
        for exponent in range(1, 18)
        for _ in range(200)
    ]
    inputs = [
        *near_ties,
        *(value + rng.random() / 1e4 for value in near_ties),
        -1e-9,
        1e308,
        INF,
        NAN,
        None,
    ]
    assert all(
        apply(f"{numbers.fast_bround('x', 4)} <=> bround(x, 4)", "double", inputs)
    )


def test_rounding_edge_cases(apply):
    huge, missing, tiny, near_tie = apply(
        numbers.round_half_even("x", 2), "double", [1e308, None, -0.001, 10.005 + 2e-15]
    )
    assert (huge, missing, near_tie) == (1e308, None, 10.0)
    assert math.copysign(1, tiny) == 1


def test_exact_mean_matches_fractions_regardless_of_partitioning(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(-30_000, 30_000) for _ in range(2 + key % 5)]
        for key in range(600)
    }
    df = create_df(
        spark,
        "key int, x double",
        [(key, scaled_value / 1e4) for key in groups for scaled_value in groups[key]],
    )
    mean_columns = columns(
        f"{numbers.exact_mean('x', 4)} AS fine",
        f"{numbers.exact_mean('x', 4, rounded_to=2)} AS coarse",
    )
    exact_means = {
        key: Fraction(sum(scaled_values), len(scaled_values) * 10_000)
        for key, scaled_values in groups.items()
    }
    expected = {
        key: (float(round(mean, 4)), float(round(mean, 2)))
        for key, mean in exact_means.items()
    }
    assert (
        collect_by_key(
            df.repartition(5).groupBy("key").agg(*mean_columns), "key", "fine", "coarse"
        )
        == expected
    )


def test_parse_date(check):
    valid = [
        "2026-01-05",
        "2026-1-5",
        "2026-01-05 04:00:00",
        "2026-01-05T00:00:00Z",
        "2026-01-05junk",
    ]
    invalid = [
        None,
        "",
        "2026",
        "2026-01",
        "20260105",
        "2026-02-30",
        "2026-1-5 04:00",
        " 2026-1-5",
        "2026-1-5\n",
    ]
    invalid += ["0000-01-01", "26-01-05", "２０２６-01-05"]
    check(
        times.parse_date("x"),
        "string",
        dict.fromkeys(valid, date(2026, 1, 5)) | dict.fromkeys(invalid),
    )


def test_parse_timestamp(check):
    invalid = [
        None,
        "2026-04-22",
        "2026-04-22T10:00:00",
        "2026-04-31 10:00:00",
        "2026-04-22 24:00:00",
    ]
    invalid += [
        "2026-04-22 10:00:60",
        "2026-4-22 10:00:00",
        "2026-04-22 10:00:00 ",
        "2026-04-22 10:00:00.5",
    ]
    # This time falls in the daylight saving gap in Los Angeles.
    valid = {"2026-03-08 02:30:00": parse_utc("2026-03-08 02:30:00")}
    check(times.parse_timestamp("x"), "string", valid | dict.fromkeys(invalid))


def test_parse_date_or_timestamp(check):
    timestamp_strings = [
        "2026-04-22 10:00:00",
        "2026-04-22T10:00:00",
        "2026-04-22T10:00:00Z",
    ]
    timestamp_cases = dict.fromkeys(timestamp_strings, parse_utc("2026-04-22 10:00"))
    invalid = dict.fromkeys(
        ["2026-4-22", "2026-04-22Z", "2026-04-22 10:00", "2026-04-22T10:00:00+01:00"]
    )
    check(
        times.parse_date_or_timestamp("x"),
        "string",
        {"2026-04-22": parse_utc("2026-04-22")} | timestamp_cases | invalid,
    )


def test_timestamp_formatting_and_date_conversion_use_utc(apply):
    timestamp_strings = [
        "2026-03-08 02:30:00",
        "2026-11-01 09:30:00",
        "1969-12-31 23:59:59",
    ]
    timestamps = [parse_utc(f"{value}.999999") for value in timestamp_strings]
    assert (
        apply(times.format_timestamp("x"), "timestamp", timestamps) == timestamp_strings
    )
    assert apply(times.to_utc_date("x"), "timestamp", timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_age_rounds_down(apply):
    timestamps = [
        DEFAULT_SETTINGS.as_of - timedelta(days=30),
        DEFAULT_SETTINGS.as_of - timedelta(days=30, seconds=-1),
    ]
    timestamps.append(DEFAULT_SETTINGS.as_of + timedelta(microseconds=1))
    assert apply(
        times.age_in_days("x", DEFAULT_SETTINGS.as_of), "timestamp", timestamps
    ) == [30, 29, -1]


def test_calendar_keys_match_standard_library(apply):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(30 * 366)]
    assert apply(times.date_key("x"), "date", days) == [
        int(f"{day:%Y%m%d}") for day in days
    ]
    assert apply(times.week_key("x"), "date", days) == [f"{day:%Y-W%W}" for day in days]
    mondays = [day - timedelta(days=day.weekday()) for day in days]
    assert apply(times.week_start(times.week_key("x")), "date", days) == mondays


def test_normalize_symbol(check):
    check(
        text.normalize_symbol("x"),
        "string",
        {"\u00a0AB.C.d\t\n": "AB-C-d", "A B": "A B", "\u3000": "", None: None},
    )


def test_truncate_text_counts_code_points(check):
    check(
        text.truncate_text("x", 5),
        "string",
        {"abcde": "abcde", "abcd\u00a0ef": "abcd…", "𝒜𝒜𝒜𝒜𝒜𝒜": "𝒜𝒜𝒜𝒜𝒜…"},
    )


def test_number_formatting(check):
    check(
        text.format_signed("x", 2, "+"),
        "double",
        {7.5: "+7.50", -0.001: "-0.00", -0.0: "+0.00", 0.125: "+0.12"},
    )
    check(
        text.format_whole("x"),
        "double",
        {1234567.9: "1,234,567", -0.5: "0", 1e20: "100,000,000,000,000,000,000"},
    )


def test_parse_json_object_accepts_only_a_single_complete_object(check):
    # The malformed documents are synthetic test data.
    valid = ["{}", ' {"a": 1}\n', '{"other": {"b": 1, "b": 2}}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "7",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', '{"a": 1, "other": [1,}', '{"a": [1{]}']
    valid += [
        '{"a": {"b": 1, "b": 2}}',
        '{"end_marker": "x", "sealed": 1, "seal": [], "broken": "x"}',
    ]
    invalid += [
        '{},{"end_marker":true}]} junk',
        '{}],"sealed":[{}',
        '{},{"seal":true}]}',
        '{"a": "\\"}',
    ]
    is_valid_object = f"{json_values.parse_json_object('x', 'a: string')} IS NOT NULL"
    check(
        is_valid_object,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize(
    ("reader", "readable"),
    [
        (json_values.json_string, {'"12"': "12", '"\\u00e9 "': "é "}),
        (json_values.json_integer, {"12": 12, str(2**63 - 1): 2**63 - 1}),
        (
            json_values.json_number,
            {
                "12": 12,
                "12.0": 12,
                "1e2": 100,
                str(2**63 - 1): 2.0**63,
                str(2**63): 2.0**63,
            },
        ),
    ],
)
def test_json_readers_return_null_on_type_mismatch(check, reader, readable):
    json_literals = [
        '"12"',
        '"\\u00e9 "',
        "12",
        "12.0",
        "1e2",
        str(2**63 - 1),
        str(2**63),
        "true",
        "null",
        "[12]",
        '{"a":1}',
    ]
    document = json_values.parse_json_object(
        """concat('{"leaf":', x, '}')""", "leaf: string"
    )
    check(reader(f"{document}.leaf"), "string", dict.fromkeys(json_literals) | readable)


def test_impact_label_boundaries(check):
    cases = {
        0.15: "strong_positive",
        0.05: "positive",
        -0.05: "neutral",
        -0.15: "negative",
        -0.16: "strong_negative",
    }
    check(labels.impact_label("x", DEFAULT_SETTINGS), "double", cases)


def test_sector_aliases_are_configurable(check):
    check(
        labels.canonical_sector("x", DEFAULT_SETTINGS),
        "string",
        {"Financials": "Financial Services", "energy": "energy"},
    )
    check(
        labels.canonical_sector("x", Settings(sector_aliases=())),
        "string",
        {"Financials": "Financials"},
    )


def test_settings_reject_naive_datetime_and_misordered_cutoffs():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime(2026, 1, 1))
    with pytest.raises(ValueError, match="highest"):
        Settings(label_cutoffs=((0.0, "neutral"), (0.1, "positive")))
