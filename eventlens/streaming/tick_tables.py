"""Streaming jobs that maintain tick tables without scoring."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.sql import columns
from eventlens.operators.minute_bars import assign_minute_buckets, compute_bar_upserts
from eventlens.operators.picking import keep_first, keep_last
from eventlens.operators.ticks import (
    accepted_ticks,
    decode_ticks,
    filter_rejected_ticks,
)
from eventlens.plans.housekeeping import Expiry
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.probing import filter_by_time_spans
from eventlens.plans.upserts import insert_new
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import (
    ACCEPTED_TICKS,
    LATEST_TICKS,
    LIVE_BARS,
    RAW_TICKS,
    TICK_QUARANTINE,
    UNIQUE_TICKS,
)
from eventlens.sources.topics import Topic
from eventlens.sources.warehouse import MicroBatch, Warehouse
from eventlens.streaming.runner import StreamRunner


def start_recording(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Store a topic's raw ticks exactly as sent, including invalid ones, for replays and backtests."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        warehouse.append(warehouse.stage(RAW_TICKS, decode_ticks(batch_df)), batch)

    return StreamRunner("recording", warehouse, process_batch, [RAW_TICKS]).start(
        topic.stream(), every
    )


def start_validation(
    ticks: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    expiry: Expiry | None = None,
) -> StreamingQuery:
    """Store the ticks that are valid for scoring, and quarantine the rest with their rejection reason."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append(
                warehouse.stage(ACCEPTED_TICKS, accepted_ticks(batch_df)), batch
            ),
            lambda: warehouse.append(
                warehouse.stage(TICK_QUARANTINE, filter_rejected_ticks(batch_df)), batch
            ),
        )
        if expiry:
            expiry.run_if_due(warehouse, ACCEPTED_TICKS)

    return StreamRunner(
        "validation", warehouse, process_batch, [ACCEPTED_TICKS, TICK_QUARANTINE]
    ).start(ticks, every)


def start_deduplication(
    ticks: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Store the first accepted tick for each symbol and second.

    Each batch is deduplicated against the stored ticks in its time ranges, so duplicates are detected however late
    they arrive, and no separate streaming state accumulates.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        insert_new(
            warehouse.stage(
                UNIQUE_TICKS, keep_first(accepted_ticks(batch_df), UNIQUE_TICKS.keys)
            ),
            batch,
        )

    return StreamRunner(
        "deduplication", warehouse, process_batch, [UNIQUE_TICKS]
    ).start(ticks, every)


def start_latest_ticks(
    ticks: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest accepted tick for each symbol.

    Partial aggregation shuffles one tick per symbol from each task, to be compared with the latest in the state store.
    Only the symbols in the batch are written, as revisions, and the table is never read.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        warehouse.append(warehouse.stage(LATEST_TICKS, batch_df), batch)

    latest_ticks = (
        accepted_ticks(ticks)
        .groupBy("symbol")
        .agg(*columns("max(struct(ts, seq, price, volume)) AS tick"))
    )
    runner = StreamRunner(
        "latest_ticks", warehouse, process_batch, [LATEST_TICKS], "update"
    )
    return runner.start(latest_ticks.select("symbol", "tick.*"), every)


def start_minute_bars(
    ticks: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one bar per symbol and minute. Late ticks are always applied, and redelivered ticks have no effect.

    Each batch reads only the stored bars for the minutes it covers, and upserts only new or changed bars.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_ticks = materialize(assign_minute_buckets(accepted_ticks(batch_df)))
        keys = list(LIVE_BARS.keys)
        revisions = filter_by_time_spans(warehouse.current(LIVE_BARS), new_ticks).join(
            new_ticks, keys, "left_semi"
        )
        existing_bars = materialize(keep_last(revisions, keys, LIVE_BARS.revision))
        warehouse.append(
            warehouse.stage(LIVE_BARS, compute_bar_upserts(existing_bars, new_ticks)),
            batch,
        )

    return StreamRunner("minute_bars", warehouse, process_batch, [LIVE_BARS]).start(
        ticks, every
    )
