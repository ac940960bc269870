import json
import logging
from datetime import date

import pytest

from eventlens.operators import bars, members, profiles
from eventlens.plans import loading
from eventlens.plans.gate import QualityError
from eventlens.sources import vendors
from eventlens.sources.landing import Landing, MissingColumns
from eventlens.sources.tables import BARS, MEMBERS, PROFILES
from tests.support import (
    INF,
    NAN,
    create_arrow_table,
    collect_by_key,
    create_df,
    write_landing_file,
    collect_records,
    parse_utc,
    values,
)

DAY = date(2026, 1, 5)


def create_members_df(spark, *symbols):
    return create_df(
        spark,
        "index_members",
        [{"symbol": symbol, "gics_sector": "Energy"} for symbol in symbols],
    )


def create_listing_df(spark, count: int):
    return create_df(
        spark,
        "member_listing",
        [(seq, f"N{seq}", None, "Energy") for seq in range(count)],
    )


def test_clean_members_normalizes_filters_and_deduplicates(spark):
    listing_df = create_df(
        spark,
        "member_listing",
        [
            (1, "AB.C", "no sector", "\u00a0"),
            (2, " AB-C\n", "first", "Energy"),
            (3, "AB.C", "second", "Media"),
            (4, "ab.c", None, "energy"),
            (5, "\t", "no symbol", "Energy"),
            (6, None, "no symbol", "Retail"),
        ],
    )
    assert collect_by_key(
        members.clean_members(listing_df), "symbol", "company_name"
    ) == {"AB-C": "first", "ab-c": None}
    assert tuple(members.build_row_count_report(listing_df, 503).first()) == (
        6,
        3,
        1,
        2,
        2,
        493,
        523,
        False,
    )


def test_diff_members_distinguishes_null_from_empty_string(spark):
    old_df = create_df(
        spark,
        "index_members",
        [("SAME", None, "E"), ("EDIT", None, "E"), ("GONE", None, "E")],
    )
    new_df = create_df(
        spark,
        "index_members",
        [("SAME", None, "E"), ("EDIT", "", "E"), ("NEW", None, "M")],
    )
    changes_df = members.diff_members(
        old_df, new_df, create_df(spark, BARS.schema, [("GONE", DAY)])
    )
    assert collect_by_key(
        changes_df, "symbol", "change", "old_sector", "new_sector", "stored_days"
    ) == {
        "EDIT": ("changed", "E", "E", 0),
        "GONE": ("removed", "E", None, 1),
        "NEW": ("added", None, "M", 0),
    }


@pytest.mark.parametrize(
    ("listed", "replaced"), [(48, False), (49, True), (52, True), (53, False)]
)
def test_member_list_is_replaced_only_within_row_count_tolerance(
    spark, warehouse, listed, replaced
):
    warehouse.save(MEMBERS, create_members_df(spark, *(f"OLD{n}" for n in range(50))))
    result = loading.load_member_list(warehouse, create_listing_df(spark, listed))
    assert (result.replaced, result.members.count()) == (replaced, listed)
    assert warehouse.read(MEMBERS).count() == (listed if replaced else 50)


def test_initial_load_requires_at_least_one_member(spark, warehouse):
    with pytest.raises(QualityError, match="0 members"):
        loading.load_member_list(warehouse, create_listing_df(spark, 0)).require()
    loading.load_member_list(warehouse, create_listing_df(spark, 1)).require()


def test_listing_missing_required_column_is_rejected(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "member_listing",
        create_arrow_table(
            "seq bigint, symbol string, security_name string", [(1, "A", "A")]
        ),
    )
    with pytest.raises(MissingColumns, match="gics_sector"):
        Landing(spark, str(tmp_path)).read_strictly("member_listing")


def test_read_member_csv_parses_quoted_fields_and_validates_columns(spark, tmp_path):
    csv_path = tmp_path / "members.csv"
    csv_path.write_text(
        "Founded,Symbol,Security,GICS Sector,GICS Sub-Industry,Headquarters Location\n"
        '1901,AB.C,"The ""First"",\nInc.",Energy,Oil,Here\n'
        "1902,AB-C,Second,Media,,There\n"
    )
    cleaned_df = members.clean_members(vendors.read_member_csv(spark, str(csv_path)))
    assert values(cleaned_df, *cleaned_df.columns) == [
        ("AB-C", 'The "First",\nInc.', "Energy", "Oil", "Here")
    ]
    csv_path.write_text("Symbol,Security\nA,B\n")
    with pytest.raises(MissingColumns, match="GICS Sector"):
        vendors.read_member_csv(spark, str(csv_path))


def test_read_history_keeps_entire_latest_record_per_symbol_and_date(
    spark, tmp_path, caplog
):
    history = [
        (9, "A", "2026-1-5", NAN, INF, -1.0, None, 0),
        (1, "A", "2026-01-05 04:00:00", 1.0, 1.0, 1.0, 1.0, 1),
        (2, "a", "2026-01-05", 2.0, 2.0, 2.0, 0.0, None),
        (10, "A", "2026-02-30"),
        (11, "A", None),
    ]
    write_landing_file(tmp_path, "price_history", history)
    with caplog.at_level(logging.INFO, "eventlens"):
        cleaned_df = loading.read_history(Landing(spark, str(tmp_path)))
    assert values(cleaned_df, *cleaned_df.columns) == [
        ("A", DAY, None, None, -1, None, 0),
        ("a", DAY, 2, 2, 2, 0, None),
    ]
    assert "2 stored bars were rejected" in caplog.text


def test_daily_load_overwrites_with_nulls_and_is_idempotent(spark, warehouse):
    warehouse.save(MEMBERS, create_members_df(spark, "A"))
    warehouse.save(
        BARS,
        create_df(
            spark,
            BARS.schema,
            [(symbol, DAY, 1.0, 1.0, 1.0, 1.0, 1) for symbol in "AX"],
        ),
    )
    recent_bars = [
        (2, "A", parse_utc("2026-01-05 05:00"), 2.0),
        (1, "A", parse_utc("2026-01-05 06:00"), 3.0, 3.0, 3.0, 3.0, 3),
    ]
    recent_bars += [
        (3, "A", parse_utc("2026-01-06 05:00")),
        (4, "X", parse_utc("2026-01-05 05:00"), 9.0),
    ]
    for _ in range(2):
        loading.load_daily_bars(warehouse, create_df(spark, "recent_bars", recent_bars))
        stored = values(warehouse.read(BARS), "symbol", "date", "open", "close")
        assert stored == [
            ("A", DAY, 2, None),
            ("A", date(2026, 1, 6), None, None),
            ("X", DAY, 1, 1),
        ]


def test_backfill_upserts_each_measure_independently(spark, warehouse):
    warehouse.save(MEMBERS, create_members_df(spark, "A", "B"))
    warehouse.save(
        BARS, create_df(spark, BARS.schema, [("A", DAY, 1.0, 1.0, 1.0, 1.0, 1)])
    )
    downloads = [
        (
            2,
            DAY,
            [
                None,
                {"symbol": "A", "open_price": 3.0},
                {"symbol": "A", "open_price": 4.0, "high_price": NAN},
            ],
        ),
        (
            1,
            DAY,
            [
                {"symbol": "A", "open_price": 2.0, "high_price": 2.0},
                {"symbol": "B", "close_price": INF},
            ],
        ),
        (3, DAY, [{"symbol": "OUTSIDER", "close_price": 5.0}, {"close_price": 5.0}]),
        (4, DAY, None),
        (5, DAY, []),
    ]
    for _ in range(2):
        loading.backfill_bars(warehouse, create_df(spark, "backfill_panels", downloads))
        assert values(warehouse.read(BARS), "symbol", *bars.MEASURES) == [
            ("A", 4, 2, 1, 1, 1)
        ]


def test_unpivot_download_handles_wide_and_flat_formats(spark):
    measures = "Open double, High double, Low double, Close string, Volume double"
    bar = (1.0, 2.0, NAN, "1.5", 300.0)
    wide_rows = [
        ("2026-01-05", bar, (None, None, None, "n/a", NAN)),
        ("soon", bar, bar),
    ]
    wide_df = create_df(
        spark,
        f"Date string, `A-B` struct<{measures}>, `C.D` struct<{measures}>",
        wide_rows,
    )
    flat_df = create_df(
        spark, f"Date timestamp, {measures}", [(parse_utc("2026-01-05 05:00"), *bar)]
    )
    for panels_df in (
        vendors.unpivot_download(wide_df),
        vendors.unpivot_download(flat_df, "A-B"),
    ):
        bars_df = bars.build_panel_bars(
            panels_df, create_members_df(spark, "A-B", "C.D")
        )
        assert values(bars_df, *bars_df.columns) == [("A-B", DAY, 1, 2, None, 1.5, 300)]


def test_nothing_is_loaded_without_member_list(spark, warehouse):
    loading.load_daily_bars(
        warehouse, create_df(spark, "recent_bars", [(1, "A", parse_utc("2026-01-05"))])
    )
    with pytest.raises(loading.NoMemberList):
        loading.backfill_bars(warehouse, create_df(spark, "backfill_panels"))
    with pytest.raises(loading.NoMemberList):
        loading.refresh_profiles(warehouse, create_df(spark, "profile_responses"))
    assert not warehouse.has(BARS)


def test_find_stale_profiles_reports_reasons(spark):
    stored = {
        "EMPTY": ("", "2020-01-01 00:00:00"),
        "ISO": ("Energy", "2026-04-28T00:00:00"),
        "DUE": (" ", "2026-03-30 00:00:00"),
        "ALMOST": ("Energy", "2026-03-30 00:00:01"),
        "FUTURE": ("Energy", "2030-01-01 00:00:00"),
    }
    rows = [
        {"symbol": symbol, "sector": sector, "updated_at": updated_at}
        for symbol, (sector, updated_at) in stored.items()
    ]
    profiles_df = create_df(spark, "company_profiles", [*rows, ["FORMER"]])
    stale_df = profiles.find_stale_profiles(
        create_members_df(spark, "NEW", *stored), profiles_df
    )
    assert collect_by_key(stale_df, "symbol", "reason", "age_days") == {
        "NEW": ("no_profile", None),
        "EMPTY": ("no_sector", None),
        "ISO": ("bad_time", None),
        "DUE": ("old", 30),
    }


def test_profile_refresh_skips_malformed_responses(spark, warehouse):
    warehouse.save(
        MEMBERS, create_members_df(spark, "NEW", "BLANKED", "FAILED", "FRESH")
    )
    stored = [("BLANKED", "Old", "E"), ("FAILED", "Old", "E")]
    stored.append(("FRESH", "Old", "E", None, 1, None, "2026-04-28 00:00:00"))
    warehouse.save(PROFILES, create_df(spark, "company_profiles", stored))
    # All responses, including the malformed ones, are synthetic.
    payloads = [
        ("NEW", json.dumps({"longName": "Early"})),
        (
            "NEW",
            json.dumps(
                {"longName": " Né ", "sector": 7, "Industry": "Oil", "marketCap": "12"}
            ),
        ),
        ("NEW", '{"longName": "Cut off'),
        ("BLANKED", "{}"),
        ("FAILED", "[]"),
        ("FRESH", json.dumps({"longName": "Not asked for"})),
    ]
    fetched_at = parse_utc("2026-04-28 18:00:00.9")
    responses = [
        (seq, symbol, fetched_at, body) for seq, (symbol, body) in enumerate(payloads)
    ]
    result = loading.refresh_profiles(
        warehouse, create_df(spark, "profile_responses", responses)
    )
    assert (result.fetched, result.fresh, result.failed) == (2, 1, 1)
    assert [
        tuple(row.values())
        for row in collect_records(warehouse.read(PROFILES).orderBy("symbol"))
    ] == [
        ("BLANKED", None, None, None, None, None, "2026-04-28 18:00:00"),
        ("FAILED", "Old", "E", None, None, None, None),
        stored[-1],
        ("NEW", " Né ", None, None, None, None, "2026-04-28 18:00:00"),
    ]
