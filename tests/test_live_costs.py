"""Per-key and per-tick cost tests for the live pipeline: per-tick cost must not grow with the number of symbols."""

from unittest import mock

from eventlens.functions import text
from eventlens.sources import tables
from eventlens.sources.landing import Landing
from eventlens.sources.storage import new_folder_writer
from eventlens.streaming import alerts
from eventlens.streaming.relay import Relay
from eventlens.streaming.spacing import build_candidate_runs
from tests.support import INF, NAN, create_df, write_landing_file, parse_utc, values


def test_interleaved_alerts_are_grouped_into_one_run_per_key_before_cooldown(
    spark, warehouse, tmp_path
):
    for file_index in range(6):
        price, tick_time = (
            106 if file_index else 100
        ), f"2026-04-15 14:{3 * file_index:02}:00"
        write_landing_file(
            tmp_path,
            "trade_ticks",
            [(50 * file_index + n, f"S{n}", price, 1, tick_time) for n in range(50)],
        )
    with mock.patch.object(Relay, "note_all_read"):
        alerts.start_alerting(
            Landing(spark, str(tmp_path)).stream("trade_ticks"), warehouse
        ).awaitTermination()
    relayed_df = spark.read.parquet(f"{warehouse.root}/_relays/raised_alerts/*")
    assert relayed_df.count() == 250
    assert (
        build_candidate_runs(relayed_df, ["symbol", "alert_type"], "ts").count() == 50
    )
    assert values(warehouse.read(tables.TICK_OUTBOX), "seq") == [
        seq for seq in range(300) if seq // 50 % 2
    ]


def test_number_formatting_matches_format_string(spark):
    edge_cases_df = create_df(
        spark,
        "x double",
        [[x] for x in (None, NAN, INF, -INF, -0.0, 0.995, 999.9999, 1e10, 1e15, 1e300)],
    )
    ties_df = spark.range(-3_000, 3_000).selectExpr("id / 1000")
    df = edge_cases_df.union(ties_df).union(
        spark.range(20_000).selectExpr("randn(1) * pow(10, id % 22 - 4)")
    )
    expr_pairs = [(text.format_whole("x"), "format_string('%,.0f', x - mod(x, 1))")]
    for digits in (0, 1, 2):
        reference_expr = f"format_string('%s%.{digits}f', if(x < 0, '-', '+'), bround(abs(x), {digits}))"
        expr_pairs.append((text.format_signed("x", digits, "+"), reference_expr))
    assert (
        df.filter(
            " OR ".join(
                f"{actual} IS DISTINCT FROM {expected}"
                for actual, expected in expr_pairs
            )
        ).collect()
        == []
    )


def test_scored_ticks_are_saved_without_rebuilding_array_columns(
    spark, warehouse, capsys
):
    tick = {
        "seq": 1,
        "ts": parse_utc("2026-04-15 14:00"),
        "alert_types": ["alert_crash", "alert_volume_spike"],
    }
    scored_df = create_df(
        spark, f"outcome string, {tables.SCORED_TICKS.schema}", [tick]
    ).localCheckpoint()
    with mock.patch(
        "eventlens.sources.warehouse.new_folder_writer", side_effect=new_folder_writer
    ) as mock_writer:
        stored_df = warehouse.save(tables.SCORED_TICKS, scored_df)
    (written_df,) = mock_writer.call_args.args
    written_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert "outcome" not in written_df.columns
    assert values(stored_df, *tick) == [tuple(tick.values())]
