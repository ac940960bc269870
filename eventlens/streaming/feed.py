"""Streaming ingestion from the raw feed into the trades table and the tick topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.sql import literals
from eventlens.functions.times import format_timestamp
from eventlens.operators.star import StarSchema
from eventlens.operators.ticks import encode_ticks, flatten_frames
from eventlens.operators.watchlist import build_watchlist
from eventlens.plans.upserts import insert_new
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.counting import RowCounter
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import TRADES
from eventlens.sources.topics import Topic
from eventlens.sources.warehouse import MicroBatch, Warehouse
from eventlens.streaming.runner import StreamRunner
from eventlens.streaming.spacing import throttle_stream


def start_trade_log(
    frames: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Store every trade in the feed, regardless of the watchlist. Frames are deduplicated however late they arrive."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        insert_new(warehouse.stage(TRADES, flatten_frames(batch_df.distinct())), batch)

    return StreamRunner("trade_log", warehouse, process_batch, [TRADES]).start(
        frames, every
    )


def start_trade_feed(
    frames: DataFrame,
    topic: Topic,
    star: StarSchema,
    presets: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Build the watchlist at startup and publish its trades to `topic`, at most one per symbol and throttle interval.

    Redelivered frames need no separate deduplication: they keep their original timestamp, so the throttle drops them.
    The watchlist and throttle interval may change on restart, and the throttle state carries over.
    """
    watchlist = build_watchlist(
        star.dim_company, star.dim_sector, presets, settings
    ).take(settings.watchlist_size)

    def throttle_trades(symbols: Sequence[str], throttle: float) -> DataFrame:
        trades = flatten_frames(frames).filter(f"symbol IN ({literals(symbols)})")
        return throttle_stream(
            trades, ["symbol"], "received_at", timedelta(seconds=throttle)
        )

    def publish_batch(trades: DataFrame, batch: MicroBatch) -> None:
        counter = RowCounter(
            encode_ticks(
                trades.selectExpr(
                    "*", f"{format_timestamp('received_at')} AS tick_time"
                )
            )
        )
        # A topic may skip a published batch or read a batch twice, but the stateful throttle must run exactly once.
        messages = materialize(counter.rows, reader=warehouse.spark)
        if counter.value():
            topic.publish(messages, batch)

    params = {
        "symbols": sorted(entry.symbol for entry in watchlist),
        "throttle": settings.throttle.total_seconds(),
    }
    return StreamRunner("trade_feed", warehouse, publish_batch).start_with_terms(
        throttle_trades, params, every
    )
