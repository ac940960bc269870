"""Batch replay of recorded traffic using the same rules as the streaming jobs."""

from pyspark.sql import DataFrame

from eventlens.functions.sql import columns
from eventlens.functions.times import to_utc_date
from eventlens.operators.messages import filter_valid_requests
from eventlens.operators.running import with_running_max
from eventlens.operators.scoring import raised_alerts
from eventlens.operators.spacing import throttle
from eventlens.operators.ticks import flatten_frames
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.scratch import materialize


def compute_throttle_losses(
    frames: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay a recorded feed through the throttle and total the published and dropped trades and volume per symbol."""
    # Deduplicate frames by `seq`. The same shuffle is reused to aggregate each frame's trades by symbol.
    trades = flatten_frames(frames.dropDuplicates(["seq"]))
    candidates = materialize(
        trades.selectExpr(
            "*", "pos = min(pos) OVER (PARTITION BY seq, symbol) AS is_first"
        )
        .groupBy("seq", "symbol", "received_at")
        .agg(
            *columns(
                "count(*) AS trades",
                "sum(volume) FILTER (WHERE is_first) AS first_volume",
                "coalesce(sum(volume) FILTER (WHERE NOT is_first), 0) AS other_volume",
            )
        )
    )
    published = throttle(candidates, ["symbol"], "received_at", settings.throttle)
    decisions = candidates.join(
        published.withColumnRenamed("received_at", "published_at"),
        ["symbol", "seq"],
        "left",
    )
    aggs = columns(
        "count(published_at) AS published",
        "sum(trades) - count(published_at) AS dropped",
        "coalesce(sum(first_volume) FILTER (WHERE published_at IS NOT NULL), 0) AS published_volume",
        "coalesce(sum(first_volume) FILTER (WHERE published_at IS NULL), 0) + sum(other_volume) AS lost_volume",
        "max(published_at) AS last_published_at",
    )
    return decisions.groupBy("symbol").agg(*aggs)


def compute_cooldown_decisions(
    requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether each valid alert request was `sent` and, if not, the earlier alert it was `blocked_by`."""
    keys = ["symbol", "alert_type"]
    valid_requests = filter_valid_requests(requests).selectExpr(
        "seq", *keys, "raised_at"
    )
    sent = throttle(valid_requests, keys, "raised_at", settings.cooldown).selectExpr(
        "seq", "seq AS sent_seq"
    )
    decisions = with_running_max(
        valid_requests.distinct().join(sent, "seq", "left"),
        "last_sent",
        "sent_seq",
        ["seq"],
        keys,
    )
    return decisions.selectExpr(
        *valid_requests.columns,
        "sent_seq IS NOT NULL AS sent",
        "nullif(last_sent, seq) AS blocked_by",
    )


def sent_alerts(
    scored_ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `raised_alerts` that are not suppressed by the cooldown. Scans `scored_ticks` twice."""
    keys = ["symbol", "alert_type"]
    alerts = raised_alerts(scored_ticks)
    return alerts.join(
        throttle(alerts, keys, "ts", settings.cooldown), [*keys, "seq"], "left_semi"
    )


def count_alerts(
    scored_ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the alerts raised, and those that pass the cooldown, per day, sector and alert type."""
    keys = ["symbol", "alert_type"]
    alerts = materialize(
        raised_alerts(scored_ticks).selectExpr(
            *keys, "sector", "seq", "ts", "impact_pct"
        )
    )
    daily_keys = columns(f"{to_utc_date('ts')} AS day", *keys)
    sent_counts = (
        throttle(alerts, keys, "ts", settings.cooldown)
        .groupBy(daily_keys)
        .agg(*columns("count(*) AS sent"))
    )
    symbol_aggs = columns(
        "count(*) AS raised", "min(impact_pct) AS lowest", "max(impact_pct) AS highest"
    )
    per_symbol = (
        alerts.groupBy(*daily_keys, "sector")
        .agg(*symbol_aggs)
        .join(sent_counts, ["day", *keys], "left")
    )
    sector_aggs = columns(
        "sum(raised) AS raised",
        "coalesce(sum(sent), 0) AS sent",
        "count(*) AS symbol_count",
        "min(lowest) AS min_impact_pct",
        "max(highest) AS max_impact_pct",
    )
    return per_symbol.groupBy("day", "sector", "alert_type").agg(*sector_aggs)
