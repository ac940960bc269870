"""The live side over recorded traffic. The streams run until they have read all that the landing folder holds."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, timestamp_micros, unix_micros

from eventlens.functions.times import parse_timestamp
from eventlens.operators import messages, replay, ticks
from eventlens.operators import watchlist as picks
from eventlens.operators.follow_through import compute_follow_through
from eventlens.operators.picking import keep_first
from eventlens.operators.reconciling import reconcile
from eventlens.plans import loading
from eventlens.plans.gate import QualityError
from eventlens.plans.housekeeping import expire_ticks
from eventlens.plans.nightly import run_nightly
from eventlens.plans.study import LiveStudy, Study
from eventlens.queries.inputs import read_recorded_ticks, scored_ticks
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources import tables
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize, new_scratch_path
from eventlens.sources.topics import FolderTopic
from eventlens.sources.warehouse import Warehouse
from eventlens.streaming import alerts, feed, tick_tables

log = logging.getLogger(__name__)


def signed_winners_losers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The 15 stocks that the event helped most and the 15 that it hurt most."""
    return picks.select_winners_and_losers(
        Study.from_landing(spark, folder, settings).companies, settings
    )


def sector_flagships(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The largest company of each affected sector that is not already a top winner or loser."""
    study = Study.from_landing(spark, folder, settings)
    taken = picks.select_winners_and_losers(study.companies, settings)
    return picks.select_sector_flagships(
        study.companies, study.sector_impact, taken, settings
    )


def watchlist(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The 50 symbols to follow live, in order, each with the tier that put it there."""
    study = Study.from_landing(spark, folder, settings)
    presets = Landing(spark, folder).read("watch_presets")
    return picks.build_watchlist(
        study.companies, study.sector_impact, presets, settings
    )


def live_baselines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each company's base price, usual daily volume, sector and label, as live scoring uses them."""
    return LiveStudy.from_landing(spark, folder, settings).baselines


def alert_messages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every alert request worded as a chat message, without any cooldown."""
    requests = messages.filter_valid_requests(
        Landing(spark, folder).read("alert_requests")
    ).distinct()
    return messages.with_alert_content(requests, settings).select(
        "seq", "title", "description", "color", "fields"
    )


def flatten_frames_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trade in the raw feed."""
    warehouse = Warehouse.temporary(spark)
    feed.start_trade_log(
        Landing(spark, folder).stream("trade_frames"), warehouse
    ).awaitTermination()
    return warehouse.read(tables.TRADES)


def trade_feed_stream(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The ticks that the feed publishes: watched symbols only, at most one each every five seconds."""
    landing = Landing(spark, folder)
    topic = FolderTopic(spark, new_scratch_path(spark))
    star = Study.from_landing(spark, folder, settings).unkeyed_star
    frames = landing.stream("trade_frames")
    presets = landing.read("watch_presets")
    feed.start_trade_feed(
        frames, topic, star, presets, Warehouse.temporary(spark), settings
    ).awaitTermination()
    return ticks.decode_ticks(topic.read())


def validate_tick_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick with its typed time and its outcome: accepted, or the reason for its quarantine."""
    warehouse = Warehouse.temporary(spark)
    tick_tables.start_validation(
        Landing(spark, folder).stream("trade_ticks"), warehouse
    ).awaitTermination()
    accepted = warehouse.read(tables.ACCEPTED_TICKS).withColumn(
        "outcome", lit(ticks.ACCEPTED)
    )
    return accepted.unionByName(
        warehouse.read(tables.TICK_QUARANTINE).drop("tick_time")
    )


def dedupe_tick_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The first accepted tick of each symbol and second."""
    warehouse = Warehouse.temporary(spark)
    tick_tables.start_deduplication(
        Landing(spark, folder).stream("trade_ticks"), warehouse
    ).awaitTermination()
    return warehouse.read(tables.UNIQUE_TICKS)


def latest_tick_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest accepted tick."""
    warehouse = Warehouse.temporary(spark)
    tick_tables.start_latest_ticks(
        Landing(spark, folder).stream("trade_ticks"), warehouse
    ).awaitTermination()
    return warehouse.read(tables.LATEST_TICKS)


def live_minute_bars_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars of the first accepted tick of each symbol and second, with late ticks in their own minutes."""
    warehouse = Warehouse.temporary(spark)
    tick_tables.start_minute_bars(
        Landing(spark, folder).stream("trade_ticks"), warehouse
    ).awaitTermination()
    return warehouse.read(tables.LIVE_BARS).drop("seconds")


def score_tick_stream(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every accepted tick with its impact against the base price and the alerts that it raises."""
    return (
        _run_scoring(spark, folder, settings, send_alerts=False)
        .read(tables.SCORED_TICKS)
        .drop("pos", "stored_at")
    )


def tick_alert_stream(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The alerts that the ticks send: at most one per symbol and alert type every five minutes."""
    sent = _run_scoring(spark, folder, settings, send_alerts=True).read(
        tables.TICK_OUTBOX
    )
    return sent.drop("pos", "base_price", "message")


def alert_outbox_stream(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The requested alerts that the cooldown lets out, worded for the outbox."""
    warehouse = Warehouse.temporary(spark)
    alerts.start_notifier(
        Landing(spark, folder).stream("alert_requests"), warehouse, settings
    ).awaitTermination()
    return warehouse.read(tables.REQUEST_OUTBOX).drop("message")


def running_cooldowns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """What the stopped notifier was holding back at its newest request, and until when, read from its saved state."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    alerts.start_notifier(
        landing.stream("alert_requests"), warehouse, settings
    ).awaitTermination()
    (newest,) = (
        messages.filter_valid_requests(landing.read("alert_requests"))
        .agg(F.max(unix_micros("raised_at")))
        .first()
    )
    now = timestamp_micros(lit(newest).cast("bigint"))
    return alerts.read_active_cooldowns(warehouse, settings, now).drop("outbox")


def feed_to_alert_stream(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The alerts that the raw feed ends in, after watchlist, throttle, scoring and cooldown."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    study = LiveStudy.from_landing(spark, folder, settings)
    topic = FolderTopic(spark, new_scratch_path(spark))
    inputs = (
        landing.stream("trade_frames"),
        topic,
        study.unkeyed_star,
        landing.read("watch_presets"),
    )
    alerts.start_live_pipeline(
        *inputs, warehouse, settings, baselines=study.baselines
    ).awaitTermination()
    return warehouse.read(tables.TICK_OUTBOX).drop("baseline_volume", "message")


def tick_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The stored table of accepted ticks after those that are seven days old are expired from it."""
    warehouse = Warehouse.temporary(spark)
    warehouse.save(tables.ACCEPTED_TICKS, read_recorded_ticks(spark, folder))
    expire_ticks(warehouse, tables.ACCEPTED_TICKS, settings)
    return warehouse.read(tables.ACCEPTED_TICKS)


def live_store_to_nightly(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The tick table that the nightly run builds from the scored ticks that have not expired. None if it is blocked."""
    warehouse = _run_scoring(spark, folder, settings, send_alerts=False)
    expire_ticks(warehouse, tables.SCORED_TICKS, settings)
    try:
        run_nightly(spark, folder, warehouse.root, settings=settings)
    except QualityError as stop:
        log.error("%s", stop)
    stored = warehouse.read(tables.SILVER_TICKS)
    return stored.withColumn(
        "tick_time", expr(parse_timestamp("tick_time"))
    ).withColumnRenamed("tick_time", "ts")


def reconcile_ticks_with_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's ticks of a day against that day's bar: the gap between the closes and the prints out of range."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.import_legacy_tables(warehouse, landing, tables.MEMBERS, tables.BARS)
    loading.load_daily_bars(warehouse, landing.read("recent_bars"))
    unique = warehouse.stage(
        tables.UNIQUE_TICKS,
        keep_first(read_recorded_ticks(spark, folder), tables.UNIQUE_TICKS.keys),
    )
    traded_months = {day.replace(day=1) for day in unique.partitions}
    return reconcile(
        unique.rows,
        warehouse.current(tables.BARS).only(lambda month: month in traded_months).rows,
    )


def throttle_replay(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """How many trades and how much volume each symbol loses to the throttle."""
    return replay.compute_throttle_losses(
        Landing(spark, folder).read("trade_frames"), settings
    )


def cooldown_replay(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For every alert request, whether it went out, or which earlier alert held it back."""
    return replay.compute_cooldown_decisions(
        Landing(spark, folder).read("alert_requests"), settings
    )


def alert_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The alerts that the recorded ticks raise and send, per day, sector and type."""
    return replay.count_alerts(scored_ticks(spark, folder, settings), settings)


def alert_follow_through(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    horizon: timedelta | None = None,
) -> DataFrame:
    """For every sent alert, what the price did within the `horizon`, or the cooldown, and whether the alert held."""
    scored = scored_ticks(spark, folder, settings)
    scored = materialize(
        scored.select("seq", "symbol", "ts", "price", "alert_types", "status")
    )
    unique = keep_first(scored, tables.UNIQUE_TICKS.keys)
    return compute_follow_through(
        replay.sent_alerts(scored, settings), unique, horizon or settings.cooldown
    )


def _run_scoring(
    spark: SparkSession, folder: str, settings: Settings, send_alerts: bool
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    baselines = partial(live_baselines, spark, folder, settings)
    source = Landing(spark, folder).stream("trade_ticks")
    alerts.start_scoring(
        source, baselines, warehouse, settings, send_alerts=send_alerts
    ).awaitTermination()
    return warehouse
