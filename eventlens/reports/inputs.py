"""Operational reports that preview load changes and identify gaps or inconsistencies in the inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from eventlens.functions.labels import canonical_sector
from eventlens.functions.sql import columns
from eventlens.operators.bars import KEYS
from eventlens.operators.merging import classify_changes
from eventlens.operators.profiles import parse_latest_profiles
from eventlens.settings import DEFAULT_SETTINGS, Settings


def count_load_changes(stored_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged bars per date, and those that would overwrite a stored close with null."""
    aggregations = columns(
        "count_if(change = 'insert') AS inserted",
        "count_if(change = 'update') AS updated",
        "count_if(change IS NULL) AS unchanged",
        "count_if(close IS NULL AND stored.close IS NOT NULL) AS closes_erased",
    )
    return (
        classify_changes(stored_bars, incoming_bars, KEYS)
        .groupBy("date")
        .agg(*aggregations)
    )


def classify_refresh_outcomes(
    stale_members: DataFrame, responses: DataFrame
) -> DataFrame:
    """Classify each stale member's refresh outcome from the responses. A profile fetched without a sector stays stale."""
    response_counts = responses.groupBy("symbol").count()
    fetched_profiles = parse_latest_profiles(responses, stale_members).selectExpr(
        "symbol", "coalesce(sector != '', false) AS has_sector"
    )
    outcome_expr = """
        CASE WHEN has_sector THEN 'fetched'
             WHEN NOT has_sector THEN 'fetched_without_sector'
             WHEN count > 0 THEN 'broken'
             ELSE 'unanswered' END"""
    refresh_status = stale_members.join(response_counts, "symbol", "left").join(
        fetched_profiles, "symbol", "left"
    )
    return refresh_status.selectExpr(
        "symbol",
        "reason",
        "coalesce(count, 0) AS answers",
        f"{outcome_expr} AS outcome",
    )


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading sessions between each symbol's consecutive bars.

    The first daily return after a gap spans the whole gap. Every weekday counts as a session, so days with no loaded
    data are also detected. `turnout_pct` is the mean bar count of the missing sessions as a percentage of the highest
    session bar count. A value near 0 indicates a holiday or a feed-wide outage.
    """
    daily_counts = bars.groupBy("date").count().filter("weekday(date) < 5")
    sessions = daily_counts.selectExpr(
        "*",
        "int(floor(datediff(date, DATE '1970-01-05') / 7)) * 5 + weekday(date) AS session",
        "sum(count) OVER (ORDER BY date) AS bars_so_far",
        "max(count) OVER () AS busiest",
    )
    symbol_window = "OVER (PARTITION BY symbol ORDER BY date)"
    # Safe to broadcast: at most one row per calendar day, regardless of the number of symbols.
    bar_intervals = bars.join(broadcast(sessions), "date").selectExpr(
        "symbol",
        f"lag(date) {symbol_window} AS last_before",
        "date AS first_after",
        f"session - lag(session) {symbol_window} - 1 AS missing_sessions",
        f"(bars_so_far - count - lag(bars_so_far) {symbol_window}) * 100 / busiest AS turnout_pct",
    )
    return bar_intervals.filter("missing_sessions > 0").withColumn(
        "turnout_pct", expr("turnout_pct / missing_sessions")
    )


def find_alias_candidates(
    members: DataFrame, sectors: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find member list sectors whose name differs from the most common sector in their members' profiles.

    Members without a profile sector fall back to the listed name and form a separate sector until
    `Settings.sector_aliases` maps it. `affected` counts those members, `profiled` counts members with a profile
    sector, and `agreeing` counts members whose profile sector matches the proposed alias.
    """
    listed_sectors = members.selectExpr(
        "symbol", f"{canonical_sector('gics_sector', settings)} AS listed_sector"
    )
    group_keys = columns(
        "listed_sector", "if(source = 'profile', sector, NULL) AS name"
    )
    aggregations = columns(
        "min_by(name, struct(-count, name)) FILTER (WHERE name IS NOT NULL) AS profile_sector",
        "max(count) FILTER (WHERE name IS NOT NULL) AS agreeing",
        "sum(count) FILTER (WHERE name IS NOT NULL) AS profiled",
        "sum(if(name IS NULL, count, 0)) AS affected",
    )
    pair_counts = listed_sectors.join(sectors, "symbol").groupBy(group_keys).count()
    return (
        pair_counts.groupBy("listed_sector")
        .agg(*aggregations)
        .filter("profile_sector != listed_sector")
    )
