"""Micro-batch cost and state tests: work must scale with the batch's keys and time range, not the full history."""

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlens import cli
from eventlens.plans.probing import filter_by_time_spans
from eventlens.queries import live
from eventlens.settings import Settings
from eventlens.sources import tables
from eventlens.sources.landing import Landing
from eventlens.streaming import alerts, tick_tables
from eventlens.streaming.checkpoints import Checkpoint
from eventlens.streaming.runner import Stages
from eventlens.streaming.spacing import (
    read_last_emit_times,
    build_candidate_runs,
    throttle_stream,
)
from tests.support import (
    INF,
    create_df,
    write_landing_file,
    count_rows_scanned,
    unreadable,
    parse_utc,
    values,
)
from tests.test_spacing import (
    GAP,
    SCHEMA,
    START,
    throttle_sequentially,
    generate_events,
)

SHORT_INTERVAL = timedelta(milliseconds=20)


@pytest.fixture
def ticks(spark, tmp_path) -> DataFrame:
    (tmp_path / "trade_ticks.parquet").mkdir()
    return Landing(spark, str(tmp_path)).stream("trade_ticks")


@pytest.fixture
def space(spark, tmp_path):
    """Provide a function that appends rows to a throttled stream and returns all rows emitted so far."""

    def process_batch(df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(f"{tmp_path}/in")
        throttled_df = throttle_stream(
            spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"),
            ["key"],
            "ts",
            GAP,
        )
        writer = throttled_df.writeStream.trigger(availableNow=True)
        writer.start(
            f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return spark.read.parquet(f"{tmp_path}/out")

    return process_batch


@contextmanager
def running(stream: Stages | StreamingQuery) -> Iterator[Stages | StreamingQuery]:
    try:
        yield stream
    finally:
        stream.stop()


def make_tick(
    seq: int, symbol: str, price: float, minute_second: str, volume: float | None = 1.0
) -> tuple:
    return seq, symbol, price, volume, f"2026-04-15 14:{minute_second}"


def state_of_last_batch(stream: StreamingQuery):
    return [progress for progress in stream.recentProgress if progress.numInputRows][
        -1
    ].stateOperators[0]


def test_throttle_matches_sequential_reference_across_batches_and_restarts(
    spark, space, tmp_path
):
    rows = generate_events()
    for lower, upper in ((-(2**64), 20), (20, 500), (200, 2**63)):
        emitted_df = space(
            create_df(
                spark, SCHEMA, [row for row in rows if lower < row[1] <= upper]
            ).repartition(5)
        )
    expected = throttle_sequentially(rows, GAP)
    assert values(emitted_df, "key", "seq", "ts") == expected
    state_df = read_last_emit_times(spark, f"{tmp_path}/checkpoint", "key string")
    assert dict(values(state_df, "key", "passed_at")) == {
        key: ts for key, _, ts in expected
    }


@pytest.mark.parametrize(
    ("count", "step_micros"),
    [(600_000, 100), (400_000, 4_000_000)],
    ids=["burst", "no pause"],
)
def test_throttle_matches_sequential_reference_for_hot_key(
    spark, space, count, step_micros
):
    emitted_df = space(
        spark.range(count).selectExpr(
            "'A' AS key", "id AS seq", f"timestamp_micros(id * {step_micros}) ts"
        )
    )
    assert values(emitted_df, "seq") == list(
        range(0, count, -(-5_000_000 // step_micros))
    )


def test_hot_key_is_deduplicated_by_timestamp_before_shuffle(spark):
    df = spark.range(0, 600_000, 1, 8).selectExpr(
        "'A' AS key", "id AS seq", "timestamp_seconds(id div 10000) AS ts"
    )
    runs = values(build_candidate_runs(df, ["key"], "ts"), "rows", "n_bytes")
    assert len(runs) == 8
    assert (
        sum(len(pa.decompress(*run, "zstd", asbytes=True).splitlines()) for run in runs)
        < 60 + 8
    )


def test_hot_key_with_distinct_timestamps_is_compressed_before_shuffle(spark):
    fields = [
        "'alert_spike' AS alert_type",
        "round(100 + rand(1), 2) AS price",
        "'Consumer Cyclical' AS sector",
    ]
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "'A' key", "id seq", "timestamp_micros(id * 997) ts", *fields
    )
    sizes_df = build_candidate_runs(df, ["key"], "ts").selectExpr(
        "sum(length(arrivals) + length(rows))", "sum(n_bytes)"
    )
    shuffled_bytes, uncompressed_bytes = sizes_df.first()
    assert shuffled_bytes < min(200_000 * 32, uncompressed_bytes / 3)


def test_lost_executor_state_is_restored_from_checkpoint(
    spark, ticks, warehouse, tmp_path
):
    state_store = getattr(
        getattr(
            spark._jvm.org.apache.spark.sql.execution.streaming.state, "StateStore$"
        ),
        "MODULE$",
    )
    write_landing_file(
        tmp_path,
        "trade_ticks",
        [make_tick(1, "A", 100, "00:00"), make_tick(2, "A", 106, "00:01")],
    )
    with running(
        alerts.start_alerting(ticks, warehouse, every=SHORT_INTERVAL)
    ) as pipeline:
        pipeline.processAllAvailable()
        state_store.stop()
        write_landing_file(
            tmp_path,
            "trade_ticks",
            [make_tick(3, "A", 107, "05:00"), make_tick(4, "A", 108, "05:01")],
        )
        pipeline.processAllAvailable()
    assert values(warehouse.read(tables.TICK_OUTBOX), "seq", "base_price") == [
        (2, 100),
        (4, 100),
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse, tmp_path):
    for seq, second in enumerate((0, 299, 300, 599, 600)):
        write_landing_file(
            tmp_path,
            "alert_requests",
            [(seq, START + timedelta(seconds=second), "A", "alert_spike", 106, 6)],
        )
    files = sorted((tmp_path / "alert_requests.parquet").iterdir())
    for age, path in enumerate(reversed(files)):
        os.utime(path, (time.time() - age,) * 2)
    limit_args = ["--megabytes-per-batch", str(2.5 * files[0].stat().st_size / 2**20)]
    assert (
        cli.main(
            [
                "notify",
                "--input",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
                *limit_args,
            ]
        )
        == 0
    )
    assert Checkpoint(warehouse, "notifier").last_finished() == 2
    assert values(warehouse.read(tables.REQUEST_OUTBOX), "seq") == [0, 2, 4]


def test_active_cooldowns_are_evaluated_as_of_latest_valid_request(spark, tmp_path):
    def make_request(seq: int, second: int, symbol: str, price: float = 106) -> tuple:
        return seq, START + timedelta(seconds=second), symbol, "alert_spike", price, 6

    write_landing_file(tmp_path, "alert_requests", [])
    assert live.running_cooldowns(spark, str(tmp_path)).collect() == []
    just_expired = make_request(1, 0, "A")
    throttled = [make_request(2, 1, "B"), make_request(3, 300, "B")]
    late = make_request(4, 200, "C")
    write_landing_file(
        tmp_path,
        "alert_requests",
        [just_expired, *throttled, late, make_request(5, 900, "D", INF)],
    )
    cooldowns = values(
        live.running_cooldowns(spark, str(tmp_path)), "symbol", "quiet_until"
    )
    assert cooldowns == [
        ("B", START + timedelta(seconds=301)),
        ("C", START + timedelta(seconds=500)),
    ]


def test_throttle_preserves_values_and_breaks_ties_by_frame_position(spark, space):
    schema = f"{SCHEMA}, pos int, row string, at double, arrivals bigint"
    first = (
        None,
        1,
        START + timedelta(microseconds=1),
        0,
        'two\nlines "𝒜"',
        -INF,
        2**63 - 1,
    )
    second = ("", 1, parse_utc("0001-01-01"), 1, None, 0.1 + 0.2, None)
    emitted_df = space(
        create_df(spark, schema, [(*first[:3], 2), second, first]).repartition(3)
    )
    assert values(emitted_df, *emitted_df.columns) == [first, second]


def test_batch_accesses_state_only_for_its_keys_with_bounded_job_count(
    spark, ticks, warehouse, tmp_path
):
    def count_jobs() -> int:
        return sum(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
            for query in pipeline
        )

    write_landing_file(
        tmp_path,
        "trade_ticks",
        [make_tick(n, f"S{n // 2}", 100 + n % 2 * 6, "00:00") for n in range(4_000)],
    )
    with running(
        alerts.start_alerting(ticks, warehouse, every=SHORT_INTERVAL)
    ) as pipeline:
        pipeline.processAllAvailable()
        jobs_before = count_jobs()
        new_ticks = [
            make_tick(5_000 + n, f"S{n % 2}", 106, "04:00" if n % 2 else "05:00")
            for n in range(200)
        ]
        with unreadable(warehouse.current(tables.SCORED_TICKS)), unreadable(
            warehouse.current(tables.TICK_OUTBOX)
        ):
            write_landing_file(
                tmp_path, "trade_ticks", [*new_ticks, make_tick(6_000, "", 1, "05:00")]
            )
            pipeline.processAllAvailable()
        first_price_state, cooldown_state = map(state_of_last_batch, pipeline)
        assert 0 < count_jobs() - jobs_before <= 12
    assert (first_price_state.numRowsTotal, first_price_state.numRowsUpdated) == (
        2_000,
        2,
    )
    assert (cooldown_state.numRowsTotal, cooldown_state.numRowsUpdated) == (2_000, 1)
    for state in (first_price_state, cooldown_state):
        assert state.customMetrics["rocksdbGetCount"] <= 4
        assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert values(
        warehouse.read(tables.TICK_OUTBOX).filter("seq >= 5000"), "seq", "base_price"
    ) == [(5_000, 100)]


def test_restart_applies_new_cooldown_and_baseline_date_and_preserves_state(
    spark, ticks, warehouse, tmp_path
):
    def run_alerting(settings: Settings, *new_ticks: tuple) -> None:
        write_landing_file(tmp_path, "trade_ticks", new_ticks)
        alerts.start_alerting(ticks, warehouse, settings).awaitTermination()

    old_settings = Settings()
    new_settings = Settings(
        cooldown=timedelta(minutes=10), baseline_date=date(2025, 12, 31)
    )
    old_date = old_settings.baseline_date
    new_date = new_settings.baseline_date
    closes = [(1, "A", old_date, 100), (1, "A", new_date, 200), (2, "B", old_date, 10)]
    fact_rows = [
        dict(zip(("company_sk", "symbol", "date", "close"), row, strict=True))
        for row in closes
    ]
    star = {tables.DIM_COMPANY: [(1, "A"), (2, "B")], tables.FACT_DAILY: fact_rows}
    warehouse.replace(
        *(
            warehouse.stage(table, create_df(spark, table.schema, rows))
            for table, rows in star.items()
        )
    )

    run_alerting(
        old_settings, make_tick(1, "A", 106, "00:00"), make_tick(2, "B", 10.25, "00:00")
    )
    run_alerting(
        new_settings,
        make_tick(3, "A", 212, "06:00"),
        make_tick(4, "A", 212, "10:00"),
        make_tick(0, "B", 11, "01:00"),
    )
    assert values(warehouse.read(tables.TICK_OUTBOX), "seq", "base_price") == [
        (0, 10.25),
        (1, 100),
        (4, 200),
    ]
    options = [
        "--as-of",
        "2026-04-15T14:11:00",
        "--cooldown",
        "600",
        "--save",
        f"{tmp_path}/held",
    ]
    assert cli.main(["cooldowns", "--warehouse", warehouse.root, *options]) == 0
    cooldowns_df = spark.read.parquet(f"{tmp_path}/held")
    assert values(cooldowns_df, "symbol", "alert_type", "quiet_until") == [
        ("A", "alert_spike", parse_utc("2026-04-15 14:20"))
    ]


def test_alert_relay_storage_stays_bounded_without_data_loss(
    ticks, warehouse, tmp_path
):
    with running(
        alerts.start_alerting(ticks, warehouse, every=SHORT_INTERVAL)
    ) as pipeline:
        for n in range(5):
            write_landing_file(
                tmp_path,
                "trade_ticks",
                [
                    make_tick(2 * n, "A", 100, f"{n}0:00"),
                    make_tick(2 * n + 1, "A", 106, f"{n}0:00"),
                ],
            )
            pipeline.processAllAvailable()
    write_landing_file(
        tmp_path,
        "trade_ticks",
        [make_tick(10, "A", 106, "44:59"), make_tick(11, "A", 106, "45:00")],
    )
    alerts.start_alerting(ticks, warehouse).awaitTermination()
    assert values(warehouse.read(tables.TICK_OUTBOX), "seq") == [1, 3, 5, 7, 9, 11]
    assert len(list(Path(warehouse.root, "_relays/raised_alerts").iterdir())) == 2


def test_baseline_load_failure_aborts_startup(spark, ticks, warehouse):
    def failing_loader() -> DataFrame:
        time.sleep(0.2)
        raise OSError("no star")

    with pytest.raises(OSError, match="no star"):
        alerts.start_scoring(ticks, failing_loader, warehouse, every=SHORT_INTERVAL)
    assert spark.streams.active == []


def test_updating_one_symbol_does_not_read_or_write_other_symbols(
    spark, ticks, warehouse, tmp_path
):
    fields = [
        "id AS seq",
        "string(id) AS symbol",
        "1D AS price",
        "'2026-04-15 14:30:00' AS tick_time",
    ]
    spark.range(1_000_000).selectExpr(*fields).write.mode("append").parquet(
        f"{tmp_path}/trade_ticks.parquet"
    )
    with running(
        tick_tables.start_latest_ticks(ticks, warehouse, SHORT_INTERVAL)
    ) as stream:
        stream.processAllAvailable()
        with unreadable(previous_snapshot := warehouse.current(tables.LATEST_TICKS)):
            write_landing_file(
                tmp_path,
                "trade_ticks",
                [
                    make_tick(2_000_000, "7", 2, "31:00"),
                    make_tick(2_000_001, "7", 3, "29:00"),
                ],
            )
            stream.processAllAvailable()
        state = state_of_last_batch(stream)
    assert (state.numRowsTotal, state.numRowsUpdated) == (1_000_000, 1)
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert (
        replace(
            previous_snapshot,
            folders=warehouse.current(tables.LATEST_TICKS).folders[1:],
        ).rows.count()
        == 1
    )
    assert dict(
        warehouse.read(tables.LATEST_TICKS).groupBy("price").count().collect()
    ) == {1: 999_999, 2: 1}


def test_batch_with_very_late_tick_scans_few_rows(spark, warehouse):
    def probe(*seconds: int, **limits: int) -> DataFrame:
        batch_df = create_df(
            spark,
            "ts timestamp",
            [
                [parse_utc("1970-01-01") + timedelta(seconds=second)]
                for second in seconds
            ],
        )
        return filter_by_time_spans(snapshot, batch_df, **limits).selectExpr(
            "unix_seconds(ts) AS second"
        )

    # One tick every two seconds for two days, in shuffled order.
    shuffled_df = spark.range(86_400).selectExpr(
        "id seq", "'A' symbol", "timestamp_seconds(id * 7919 % 86400 * 2) ts"
    )
    snapshot = warehouse.stage(tables.UNIQUE_TICKS, shuffled_df.coalesce(1))
    recent_seconds = range(172_790, 172_800)
    late_same_day_second = 86_410
    missing_second = 50_001
    result_df = probe(*recent_seconds, late_same_day_second)
    assert values(result_df, "second") == [late_same_day_second, *recent_seconds[::2]]
    assert count_rows_scanned(result_df) < 2 * 2_200
    assert count_rows_scanned(probe(missing_second)) == 0
    sparse_seconds = range(0, 172_800, 346)
    for max_spans in (0, 7, 1_000):
        assert set(
            values(probe(*sparse_seconds, max_spans=max_spans), "second")
        ) >= set(sparse_seconds)


def test_late_ticks_update_stored_bar_and_duplicates_are_ignored(
    ticks, warehouse, tmp_path
):
    def ingest_and_read_bars(*new_ticks: tuple) -> list[tuple]:
        write_landing_file(tmp_path, "trade_ticks", new_ticks)
        tick_tables.start_minute_bars(ticks, warehouse).awaitTermination()
        measures = ["open", "high", "low", "close", "volume", "tick_count"]
        return values(warehouse.read(tables.LIVE_BARS), *measures, order=["bar_time"])

    assert ingest_and_read_bars(
        make_tick(1, "A", 5, "00:30", None), make_tick(2, "A", 9, "00:30")
    ) == [(5, 5, 5, 5, None, 1)]
    expected = [(6, 6, -1, -1, 2, 3), (7, 7, 7, 7, 1, 1)]
    assert (
        ingest_and_read_bars(
            make_tick(3, "A", 7, "01:00"),
            make_tick(4, "A", -1, "00:59"),
            make_tick(5, "A", 6, "00:00"),
        )
        == expected
    )
    snapshot = warehouse.current(tables.LIVE_BARS)
    assert (
        ingest_and_read_bars(
            make_tick(6, "A", 99, "00:00"),
            make_tick(7, "A", 99, "00:30"),
            make_tick(8, "A", 99, "00:59"),
        )
        == expected
    )
    assert warehouse.current(tables.LIVE_BARS) == snapshot
