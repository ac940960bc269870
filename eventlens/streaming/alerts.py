"""Streaming jobs that score ticks and write alerts to an outbox, rate-limited by a cooldown.

An outbox is an append-only table with one preformatted JSON `message` per alert, for a sender to deliver.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.labels import NORMAL
from eventlens.operators.messages import (
    filter_valid_requests,
    with_webhook_payload,
    with_alert_content,
)
from eventlens.operators.scoring import (
    get_first_prices,
    compute_live_baselines,
    raised_alerts,
    score_ticks,
    resolve_scoring_baselines,
)
from eventlens.operators.star import StarSchema
from eventlens.operators.ticks import (
    ACCEPTED,
    accepted_ticks,
    decode_ticks,
    validate_ticks,
)
from eventlens.plans.baselines import published_baselines
from eventlens.plans.housekeeping import Expiry
from eventlens.plans.parallel import run_in_background, run_in_parallel
from eventlens.plans.probing import filter_by_time_spans
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources import tables
from eventlens.sources.counting import RowCounter
from eventlens.sources.records import from_records
from eventlens.sources.scratch import materialize
from eventlens.sources.topics import Topic
from eventlens.sources.warehouse import MicroBatch, Warehouse
from eventlens.streaming.checkpoints import Checkpoint
from eventlens.streaming.feed import start_trade_feed
from eventlens.streaming.relay import Relay
from eventlens.streaming.runner import Stages, StreamRunner, chain_stages
from eventlens.streaming.spacing import read_last_emit_times, throttle_stream

Baselines = DataFrame | Callable[[], DataFrame]

_SENDER_NAMES = {tables.TICK_OUTBOX: "tick_alerts", tables.REQUEST_OUTBOX: "notifier"}
_COOLDOWN_KEYS = ("symbol", "alert_type")
# Upper bound on the sender's trigger interval, so that alerts do not wait for a second full interval.
_SENDER_TRIGGER_INTERVAL = timedelta(milliseconds=100)
# A batch has only as many partitions as its source. Writing it to files of this size increases parallelism.
_TICKS_PER_FILE = 1 << 16
# With one open writer per validation outcome, a task can partition its ticks by outcome without sorting them.
_MAX_OPEN_FILES = 8


def start_alerting(
    ticks: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
    expiry: Expiry | None = None,
) -> Stages:
    """Run `start_scoring` against the published star schema. The cooldown and baseline date may change on restart."""
    baselines = partial(published_baselines, warehouse, settings)
    return start_scoring(ticks, baselines, warehouse, settings, every, expiry=expiry)


def start_scoring(
    ticks: DataFrame,
    baselines: Baselines,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
    *,
    send_alerts: bool = True,
    expiry: Expiry | None = None,
) -> Stages:
    """Score and store every accepted tick, then send the resulting alerts.

    `baselines` is the output of `compute_live_baselines`, or a function that builds it. It is materialized once, while
    the first batch is being validated. If that fails, this call stops the stream and raises the error. Without
    `every`, it blocks until all available ticks are stored and their alerts sent.
    """
    spark = warehouse.spark
    relay = Relay(warehouse, "raised_alerts", tables.RAISED_ALERT_SCHEMA)
    baselines_future = run_in_background(
        spark, lambda: materialize(baselines() if callable(baselines) else baselines)
    )

    def score_batch(
        accepted: DataFrame, first_prices: DataFrame, batch: MicroBatch
    ) -> None:
        if warehouse.has_taken(tables.SCORED_TICKS, batch):
            # Baselines may differ on replay, so derive the alerts from the rows that the first attempt committed.
            stored = filter_by_time_spans(
                warehouse.current(tables.SCORED_TICKS), accepted
            )
            scored = stored.join(accepted, ["seq", "pos"], "left_semi")
            may_have_alerts = True
        else:
            batch_baselines = materialize(
                resolve_scoring_baselines(
                    baselines_future.result().join(first_prices, "symbol", "left_semi"),
                    first_prices,
                )
            )
            alert_counter = RowCounter(
                score_ticks(accepted, batch_baselines, settings),
                f"status != '{NORMAL}'",
            )
            staged = warehouse.stage(
                tables.SCORED_TICKS,
                alert_counter.rows.withColumn("stored_at", current_timestamp()),
            )
            warehouse.append(staged, batch)
            scored = staged.rows
            may_have_alerts = alert_counter.value() > 0
        if send_alerts and may_have_alerts:
            relay.send(_cluster_by_cooldown_key(raised_alerts(scored)), batch)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_rejected = f"outcome != '{ACCEPTED}'"
        rejected_counter = RowCounter(batch_df, is_rejected)
        # The batch runs in the stream's cloned session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        partitioned = materialize(
            rejected_counter.rows,
            reader=spark,
            rows_per_file=_TICKS_PER_FILE,
            partition_by=["outcome"],
        )
        first_prices = partitioned.filter("outcome IS NULL").select(
            "symbol", "first_price"
        )

        def write_rejected() -> None:
            if rejected_counter.value():
                warehouse.append(
                    warehouse.stage(
                        tables.UNSCORED_TICKS, partitioned.filter(is_rejected)
                    ),
                    batch,
                )

        run_in_parallel(
            spark,
            lambda: score_batch(
                partitioned.filter(f"outcome = '{ACCEPTED}'"), first_prices, batch
            ),
            write_rejected,
        )
        if expiry:
            expiry.run_if_due(warehouse, tables.SCORED_TICKS)

    def start_downstream() -> Stages:
        baselines_future.result()
        return Stages(
            [_start_tick_sender(relay, warehouse, settings, every)]
            if send_alerts
            else []
        )

    runner = StreamRunner(
        "scoring",
        warehouse,
        process_batch,
        [tables.SCORED_TICKS, tables.UNSCORED_TICKS],
        "update",
    )
    return chain_stages(
        runner.start(_with_first_prices(ticks), every), start_downstream, every
    )


def start_notifier(
    requests: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Send alerts requested by external systems. Redelivered requests are deduplicated."""
    return _start_sender(
        filter_valid_requests(requests),
        "raised_at",
        tables.REQUEST_OUTBOX,
        warehouse,
        settings,
        every,
    )


def start_live_pipeline(
    frames: DataFrame,
    topic: Topic,
    star: StarSchema,
    presets: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
    *,
    baselines: Baselines | None = None,
    expiry: Expiry | None = None,
) -> Stages:
    """Start all stages from raw frames to the outbox.

    `topic` decouples the feed from scoring, so they can restart independently. Pass `baselines` if they are cheaper
    to obtain than by a full scan of the fact table.
    """
    if baselines is None:
        baselines = compute_live_baselines(star.dim_company, star.fact_daily, settings)

    def start_downstream() -> Stages:
        ticks = decode_ticks(topic.stream()).drop("message")
        return start_scoring(
            ticks, baselines, warehouse, settings, every, expiry=expiry
        )

    return chain_stages(
        start_trade_feed(frames, topic, star, presets, warehouse, settings, every),
        start_downstream,
        every,
    )


def read_active_cooldowns(
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    now: Column | None = None,
) -> DataFrame:
    """Return the cooldowns active at `now`, with their expiry times, per `outbox`, symbol and alert type.

    `now` defaults to `settings.as_of`. This reads the senders' checkpoints, so they do not need to be running.
    """
    spark = warehouse.spark
    key_schema = "symbol string, alert_type string"
    checkpoints = {
        outbox.name: Checkpoint(warehouse, sender_name)
        for outbox, sender_name in _SENDER_NAMES.items()
    }
    state_dfs = (
        read_last_emit_times(spark, checkpoint.folder, key_schema).withColumn(
            "outbox", lit(outbox)
        )
        for outbox, checkpoint in checkpoints.items()
        if checkpoint.last_finished() >= 0
    )
    last_sent = reduce(
        DataFrame.unionByName,
        state_dfs,
        from_records(spark, [], f"outbox string, {key_schema}, passed_at timestamp"),
    )
    cooldowns = last_sent.withColumn(
        "quiet_until", col("passed_at") + lit(settings.cooldown)
    )
    active_cooldowns = cooldowns.filter(
        col("quiet_until") > (settings.as_of if now is None else now)
    )
    return active_cooldowns.withColumnRenamed("passed_at", "last_sent_at")


def _with_first_prices(ticks: DataFrame) -> DataFrame:
    """Union the validated ticks with one `first_price` row for each symbol in the micro-batch.

    The price is a streaming aggregate in update mode. Earlier batches sort first, so it never changes once set.
    """
    ticks_with_pos = (
        ticks if "pos" in ticks.columns else ticks.withColumn("pos", lit(0))
    )
    rejected_tick_time = when(col("outcome") != ACCEPTED, col("tick_time"))
    validated = validate_ticks(ticks_with_pos).withColumn(
        "tick_time", rejected_tick_time
    )
    accepted = accepted_ticks(ticks).withColumn("batch_time", current_timestamp())
    return validated.unionByName(
        get_first_prices(accepted, "struct(batch_time, seq)"), allowMissingColumns=True
    )


def _cluster_by_cooldown_key(alerts: DataFrame) -> DataFrame:
    """Cluster alerts by cooldown key, so that the sender packs each key into one run. Skewed keys are split.

    In arrival order, each key would have a run in every block of rows, giving symbols times blocks runs in total.
    """
    # Sorting by one hash is much faster than by two strings. A hash collision only interleaves the two keys.
    return alerts.hint("rebalance", "symbol").sortWithinPartitions(
        xxhash64(*_COOLDOWN_KEYS)
    )


def _start_tick_sender(
    relay: Relay, warehouse: Warehouse, settings: Settings, every: timedelta | None
) -> StreamingQuery:
    start_query = partial(
        _start_sender, relay.stream(), "ts", tables.TICK_OUTBOX, warehouse, settings
    )
    if every:
        return start_query(min(every, _SENDER_TRIGGER_INTERVAL), relay.note_batch_read)
    checkpoint = Checkpoint(warehouse, _SENDER_NAMES[tables.TICK_OUTBOX])
    previous_batch_id = checkpoint.last_begun()
    query = start_query(None)
    query.awaitTermination()
    # The query also terminates when stopped. Only a batch started and committed in this run has drained the relay.
    if checkpoint.last_finished() > previous_batch_id:
        relay.note_all_read()
    return query


def _start_sender(
    alerts: DataFrame,
    time: str,
    outbox: tables.Table,
    warehouse: Warehouse,
    settings: Settings,
    every: timedelta | None,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    def apply_cooldown(cooldown: float) -> DataFrame:
        return throttle_stream(
            alerts, _COOLDOWN_KEYS, time, timedelta(seconds=cooldown)
        )

    def write_to_outbox(batch_df: DataFrame, batch: MicroBatch) -> None:
        warehouse.append(
            warehouse.stage(
                outbox,
                with_webhook_payload(with_alert_content(batch_df, settings), time),
            ),
            batch,
        )
        after_batch()

    runner = StreamRunner(_SENDER_NAMES[outbox], warehouse, write_to_outbox, [outbox])
    return runner.start_with_terms(
        apply_cooldown, {"cooldown": settings.cooldown.total_seconds()}, every
    )
