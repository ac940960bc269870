"""Test that streams fed incrementally, with restarts and crashes in between, match the batch result over all rows."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.operators.scoring import compute_live_baselines
from eventlens.operators.star import StarSchema
from eventlens.operators.ticks import decode_ticks, encode_ticks
from eventlens.plans.study import Study
from eventlens.settings import Settings
from eventlens.sources import tables
from eventlens.sources.landing import SCHEMAS, Landing
from eventlens.sources.scratch import materialize
from eventlens.sources.topics import (
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
    deduplicate_messages,
)
from eventlens.sources.warehouse import MicroBatch
from eventlens.streaming import alerts, feed, tick_tables
from tests.support import (
    INF,
    NAN,
    SimulatedCrash,
    assert_rows_equal,
    crashing_before,
    run_crosscheck,
    create_df,
    write_landing_file,
    collect_records,
    sample,
    values,
)

KAFKA_LOG_SCHEMA = "offset bigint, partition int, value binary, headers array<struct<key string, value binary>>"


@pytest.fixture(scope="module")
def recorded(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def star(spark, recorded) -> StarSchema:
    return StarSchema(
        *map(materialize, Study.from_landing(spark, str(recorded)).unkeyed_star)
    )


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path))


@contextmanager
def crashing_before_a_topic():
    with patch.object(
        FolderTopic, "publish", side_effect=SimulatedCrash("is gone")
    ), pytest.raises(Exception, match="is gone"):
        yield


def split_in_half(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    return table.slice(0, len(table) // 2), table.slice(len(table) // 2)


def test_trade_log_deduplicates_frames_regardless_of_lateness(
    landing, warehouse, recorded, tmp_path
):
    first_half, second_half = split_in_half(sample(recorded, "trade_frames"))
    for batch in (second_half, first_half, second_half):
        write_landing_file(tmp_path, "trade_frames", batch)
    feed.start_trade_log(
        landing.stream("trade_frames", files_per_batch=1), warehouse
    ).awaitTermination()
    assert_rows_equal(
        collect_records(warehouse.read(tables.TRADES)),
        run_crosscheck("flatten_frames_stream", recorded),
    )


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (tick_tables.start_validation, tables.ACCEPTED_TICKS, "accepted_ticks"),
        (tick_tables.start_deduplication, tables.UNIQUE_TICKS, "dedupe_tick_stream"),
        (tick_tables.start_latest_ticks, tables.LATEST_TICKS, "latest_tick_stream"),
        (tick_tables.start_minute_bars, tables.LIVE_BARS, "live_minute_bars_stream"),
    ],
)
def test_tick_tables_resume_after_crash(
    landing, warehouse, recorded, tmp_path, start, table, statement
):
    first_half, second_half = split_in_half(sample(recorded, "trade_ticks"))
    write_landing_file(tmp_path, "trade_ticks", first_half)
    start(landing.stream("trade_ticks"), warehouse).awaitTermination()
    write_landing_file(tmp_path, "trade_ticks", second_half)
    with crashing_before(table):
        start(landing.stream("trade_ticks"), warehouse).awaitTermination()
    start(landing.stream("trade_ticks"), warehouse).awaitTermination()
    assert_rows_equal(
        collect_records(warehouse.read(table)),
        run_crosscheck(statement, recorded),
        ignoring=["seconds"],
    )


def test_late_duplicate_ticks_are_dropped(landing, warehouse, tmp_path):
    batches = [
        [
            (2, "A", 2.0, 1.0, "2026-04-15 14:00:00"),
            (1, "A", 1.0, 1.0, "2026-04-15 14:00:00"),
        ]
    ]
    batches.append([(3, "A", 3.0, 1.0, "2026-04-28 14:00:00")])
    batches.append(
        [
            (4, "A", 4.0, 1.0, "2026-04-15 14:00:00"),
            (5, "A", 5.0, 1.0, "2026-04-15 13:59:59"),
        ]
    )
    write_landing_file(tmp_path, "trade_ticks", [])
    query = tick_tables.start_deduplication(
        landing.stream("trade_ticks"), warehouse, timedelta(milliseconds=100)
    )
    try:
        for batch in batches:
            write_landing_file(tmp_path, "trade_ticks", batch)
            query.processAllAvailable()
    finally:
        query.stop()
    tick_tables.start_deduplication(
        landing.stream("trade_ticks"), warehouse
    ).awaitTermination()
    assert values(warehouse.read(tables.UNIQUE_TICKS), "seq") == [1, 3, 5]


def test_scoring_recovers_from_crash_between_any_two_writes(
    landing, warehouse, star, recorded, tmp_path
):
    def run_scoring() -> None:
        baselines_df = compute_live_baselines(star.dim_company, star.fact_daily)
        alerts.start_scoring(
            landing.stream("trade_ticks"), baselines_df, warehouse
        ).awaitTermination()

    first_half, second_half = split_in_half(sample(recorded, "trade_ticks"))
    write_landing_file(tmp_path, "trade_ticks", first_half)
    run_scoring()
    write_landing_file(tmp_path, "trade_ticks", second_half)
    for crash in (
        crashing_before(tables.SCORED_TICKS),
        crashing_before_a_topic(),
        crashing_before(tables.TICK_OUTBOX),
    ):
        with crash:
            run_scoring()
    run_scoring()

    scored_ticks = collect_records(warehouse.read(tables.SCORED_TICKS))
    sent_alerts = collect_records(warehouse.read(tables.TICK_OUTBOX))
    assert_rows_equal(
        scored_ticks,
        run_crosscheck("score_tick_stream", recorded),
        ignoring=["pos", "stored_at"],
    )
    assert_rows_equal(
        sent_alerts,
        run_crosscheck("sent_alerts", recorded),
        ignoring=["pos", "message"],
    )
    assert len(scored_ticks) + warehouse.read(tables.UNSCORED_TICKS).count() == len(
        first_half
    ) + len(second_half)
    assert all(
        json.loads(row["message"])["embeds"][0]["fields"][0]["value"]
        == f"**{row['symbol']}**"
        for row in sent_alerts
    )


def test_replay_with_changed_baselines_sends_alerts_from_stored_ticks(
    spark, landing, warehouse, tmp_path
):
    def run_scoring(base_price: float) -> None:
        schema = "symbol string, base_price double, baseline_volume double, sector string, impact_label string"
        baselines_df = create_df(spark, schema, [("A", base_price)])
        alerts.start_scoring(
            landing.stream("trade_ticks"), baselines_df, warehouse
        ).awaitTermination()

    write_landing_file(
        tmp_path, "trade_ticks", [(1, "A", 106.0, 1.0, "2026-04-15 14:00:00")]
    )
    with crashing_before(tables.TICK_OUTBOX):
        run_scoring(100.0)
    run_scoring(105.0)
    assert values(warehouse.read(tables.SCORED_TICKS), "base_price", "status") == [
        (100, "alert_spike")
    ]
    assert values(warehouse.read(tables.TICK_OUTBOX), "base_price", "alert_type") == [
        (100, "alert_spike")
    ]


def test_notifier_is_idempotent_when_completed_batch_is_replayed(
    landing, warehouse, recorded, tmp_path
):
    def run_notifier() -> None:
        alerts.start_notifier(
            landing.stream("alert_requests"), warehouse
        ).awaitTermination()

    first_half, second_half = split_in_half(sample(recorded, "alert_requests"))
    write_landing_file(tmp_path, "alert_requests", first_half)
    run_notifier()
    # Spark replays a batch whose commit marker is missing.
    for marker in (tmp_path / "warehouse/_checkpoints/notifier/commits").iterdir():
        marker.unlink()
    write_landing_file(
        tmp_path, "alert_requests", pa.concat_tables([second_half, first_half])
    )
    run_notifier()
    run_notifier()
    sent_alerts = collect_records(warehouse.read(tables.REQUEST_OUTBOX))
    assert_rows_equal(
        sent_alerts,
        run_crosscheck("outbox_wording", recorded),
        ignoring=["description", "message"],
    )


def test_live_pipeline_resumes_each_stage_after_crash(
    spark, landing, warehouse, star, recorded, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    presets_df = Landing(spark, str(recorded)).read("watch_presets")

    def run_pipeline() -> None:
        for query in alerts.start_live_pipeline(
            landing.stream("trade_frames"), topic, star, presets_df, warehouse
        ):
            query.awaitTermination()

    first_half, second_half = split_in_half(sample(recorded, "trade_frames"))
    write_landing_file(tmp_path, "trade_frames", first_half)
    run_pipeline()
    write_landing_file(
        tmp_path, "trade_frames", pa.concat_tables([second_half, first_half])
    )
    with crashing_before_a_topic():
        run_pipeline()
    run_pipeline()

    published_ticks = collect_records(decode_ticks(topic.read()))
    assert_rows_equal(
        published_ticks,
        run_crosscheck("published_ticks", recorded),
        ignoring=["message"],
    )
    assert list(json.loads(published_ticks[0]["message"])) == [
        "symbol",
        "price",
        "volume",
        "timestamp",
    ]
    sent_alerts = collect_records(warehouse.read(tables.TICK_OUTBOX))
    assert_rows_equal(
        sent_alerts,
        run_crosscheck("feed_to_alert_stream", recorded),
        ignoring=["baseline_volume", "message"],
    )


@pytest.mark.parametrize("sent_first", [False, True])
def test_replay_with_changed_throttle_measures_gap_from_published_tick(
    spark, landing, warehouse, star, tmp_path, sent_first
):
    class FailingTopic(FolderTopic):
        def publish(self, messages, batch):
            if sent_first:
                super().publish(messages, batch)
            raise OSError("the topic went away")

    def run_feed(
        topic: FolderTopic, throttle_seconds: int, *frame_seconds: int
    ) -> None:
        payload = json.dumps({"type": "trade", "data": [{"s": "A", "p": 1.0, "v": 1}]})
        write_landing_file(
            tmp_path,
            "trade_frames",
            [
                (n, datetime(2026, 4, 15, 14, 0, n, tzinfo=UTC), payload)
                for n in frame_seconds
            ],
        )
        presets_df = create_df(spark, SCHEMAS["watch_presets"], [(1, "control", "A")])
        frames_df = landing.stream("trade_frames")
        settings = Settings(throttle=timedelta(seconds=throttle_seconds))
        feed.start_trade_feed(
            frames_df, topic, star, presets_df, warehouse, settings
        ).awaitTermination()

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    with pytest.raises(StreamingQueryException, match="went away"):
        run_feed(FailingTopic(spark, topic.folder), 10, 0, 6)
    run_feed(topic, 5, 8)
    assert values(topic.read(), "seq") == [0, 8]


def test_ticks_round_trip_through_topic(spark, warehouse, tmp_path):
    ticks = [
        (1, 'a "B"\\\n é𝒜 ', 0.1 + 0.2, 1.5, "n/a"),
        (2, "", 5e-324, 1.7e308, ""),
        (3, None, None, None, None),
    ]
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def publish_and_record(rows: list[tuple], batch_id: int) -> None:
        ticks_df = create_df(spark, SCHEMAS["trade_ticks"], rows).selectExpr(
            "*", "0 AS pos"
        )
        topic.publish(encode_ticks(ticks_df), MicroBatch("test", batch_id))
        tick_tables.start_recording(topic, warehouse).awaitTermination()

    publish_and_record(ticks, 0)
    publish_and_record(ticks, 0)
    publish_and_record([(4, "A", NAN, -INF, None)], 1)
    stored_df = warehouse.read(tables.RAW_TICKS)
    assert values(stored_df, *stored_df.columns) == [*ticks, (4, "A", None, None, None)]


def test_kafka_records_preserve_order_per_symbol_and_tolerate_malformed_messages(spark):
    ticks_df = create_df(
        spark, SCHEMAS["trade_ticks"], [(seq, "É", float(seq)) for seq in (3, 1, 2)]
    )
    records = collect_records(
        to_kafka_records(encode_ticks(ticks_df.selectExpr("*", "0 AS pos")), "feed")
    )
    assert {record["key"] for record in records} == {"É".encode()}
    # The malformed message is synthetic test data.
    kafka_log = [
        (offset, 7, value)
        for offset, value in enumerate(
            [*(record["value"] for record in records), b"\xff{", None]
        )
    ]
    received_df = decode_ticks(
        from_kafka_records(create_df(spark, KAFKA_LOG_SCHEMA, kafka_log))
    )
    assert values(received_df, "price", order=["seq"]) == [1, 2, 3, None, None]


def test_redelivered_kafka_batch_is_scored_and_stored_once(spark, warehouse, tmp_path):
    def deliver(*records: dict) -> None:
        """Append records to a directory that simulates the broker's log, then run the alerting stream."""
        new_records = [
            {"offset": len(kafka_log) + n, "partition": 0} | record
            for n, record in enumerate(records)
        ]
        kafka_log.extend(new_records)
        create_df(spark, KAFKA_LOG_SCHEMA, new_records).coalesce(1).write.mode(
            "append"
        ).parquet(log_dir)
        messages_df = deduplicate_messages(
            from_kafka_records(
                spark.readStream.schema(KAFKA_LOG_SCHEMA).parquet(log_dir)
            ),
            timedelta(7),
        )
        alerts.start_alerting(
            decode_ticks(messages_df).drop("message"), warehouse
        ).awaitTermination()

    def build_batch(producer_id: str, *prices: int) -> list[dict]:
        ticks_df = create_df(
            spark,
            "trade_ticks",
            [(price, "A", price, 1, "2026-04-15 14:00:00") for price in prices],
        )
        return collect_records(
            to_kafka_records(
                encode_ticks(ticks_df.selectExpr("*", "0 AS pos")), producer_id
            )
        )

    kafka_log, log_dir = [], str(tmp_path / "log")
    first_batch = build_batch("feed", 1, 2)
    second_batch = build_batch("feed", 3)
    record_without_id = {"value": build_batch("feed", 4)[0]["value"]}
    deliver(*first_batch)
    deliver(
        *first_batch,
        *second_batch,
        *second_batch,
        *build_batch("another feed", 2),
        record_without_id,
        record_without_id,
    )
    assert values(warehouse.read(tables.SCORED_TICKS), "price", order=["seq"]) == [
        1,
        2,
        3,
        2,
        4,
        4,
    ]
