"""Table definitions: the schema, key columns and partitioning of every stored table."""

from dataclasses import dataclass
from typing import Literal

from eventlens.functions.sql import Sql
from eventlens.functions.times import to_utc_date
from eventlens.sources.landing import SCHEMAS


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the month of a date column or by the UTC day of a timestamp column.

    `probed` optimizes the table for point lookups by timestamp: it is sorted by time and written with small pages
    and Bloom filters. If `slice` is set, each partition is subpartitioned by that expression.
    """

    by: Literal["month", "day"]
    column: str
    probed: bool = False
    slice: Sql | None = None

    def first_day(self) -> Sql:
        """Return a SQL expression for the start date of a row's partition."""
        return (
            f"trunc({self.column}, 'month')"
            if self.by == "month"
            else to_utc_date(self.column)
        )


@dataclass(frozen=True)
class Table:
    """A table definition. Tables that share a `group` are committed together atomically.

    If `revision` is set, upserts are merge-on-read: rows are appended and the highest revision per key is used.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    group: str | None = None
    revision: Sql | None = None


_MONTHLY_PARTITIONING = Partitioning("month", "date")
_BAR_SCHEMA = "open double, high double, low double, close double, volume bigint"
_TREND_SCHEMA = "daily_return_pct double, moving_avg_7d double, moving_avg_30d double"
_SECTOR_METRICS_SCHEMA = (
    "sector string, stock_count bigint, median_performance_shift double, avg_post_cumulative_return double, "
    "avg_post_volatility double, impact_label string"
)
_TOP_MOVERS_SCHEMA = "top_5_winners array<struct<symbol string, shift double>>, top_5_losers array<struct<symbol string, shift double>>"
_RANKING_METRICS_SCHEMA = (
    "performance_shift double, post_cumulative_return_pct double, pre_cumulative_return_pct double, "
    "post_volatility double, pre_volatility double, post_avg_daily_return double"
)
_TICK_SCHEMA = "seq bigint, symbol string, price double, volume double, ts timestamp"
_ALERT_CONTENT_SCHEMA = "title string, description string, color int, fields array<struct<name string, value string>>"

# Bronze: typed inputs, deduplicated by key.
MEMBERS = Table("members", SCHEMAS["index_members"], ("symbol",))
PROFILES = Table("profiles", SCHEMAS["company_profiles"], ("symbol",))
BARS = Table(
    "bars",
    f"symbol string, date date, {_BAR_SCHEMA}",
    ("symbol", "date"),
    _MONTHLY_PARTITIONING,
)

# Silver
SILVER_DAILY = Table(
    "silver_daily",
    f"symbol string, date date, {_BAR_SCHEMA}, {_TREND_SCHEMA}, sector string, industry string, period string",
    ("symbol", "date"),
    _MONTHLY_PARTITIONING,
)
# Source state as of the daily table's last sync, committed atomically with that table.
SILVER_UNIVERSE = Table(
    "silver_universe",
    "symbol string, sector string, industry string",
    ("symbol",),
    group=SILVER_DAILY.name,
)
SILVER_DIGESTS = Table(
    "silver_digests",
    "symbol string, month date, digest bigint",
    ("symbol", "month"),
    Partitioning("month", "month"),
    group=SILVER_DAILY.name,
)
STOCK_METRICS = Table(
    "stock_metrics",
    "symbol string, sector string, industry string, pre_days bigint, post_days bigint, pre_avg_daily_return double, "
    "post_avg_daily_return double, pre_volatility double, post_volatility double, pre_cumulative_return_pct double, "
    "post_cumulative_return_pct double, performance_shift double, impact_label string",
    ("symbol",),
    group="impact",
)
SECTOR_IMPACT = Table(
    "sector_impact", _SECTOR_METRICS_SCHEMA, ("sector",), group="impact"
)
COMPANIES = Table(
    "enrich_companies",
    "symbol string, full_name string, sector string, industry string, market_cap bigint, business_summary string, "
    "impact_label string, post_cumulative_return_pct double, performance_shift double, updated_at string",
    ("symbol",),
)
SILVER_TICKS = Table(
    "silver_ticks",
    "seq bigint, symbol string, tick_time string, price double, volume double, sector string, industry string, "
    "impact_label string",
    ("symbol", "tick_time"),
)

# Gold
SECTOR_SUMMARY = Table(
    "sector_summary", f"{_SECTOR_METRICS_SCHEMA}, {_TOP_MOVERS_SCHEMA}", ("sector",)
)
STOCK_RANKING = Table(
    "stock_ranking",
    "rank bigint, symbol string, full_name string, sector string, industry string, impact_label string, "
    f"{_RANKING_METRICS_SCHEMA}",
    ("symbol",),
)

# Star schema. Surrogate keys are regenerated on every build, so all four tables must come from the same build.
DIM_DATE = Table(
    "dim_date",
    "date_sk int, date date, year int, month int, quarter int, day_of_week string, is_weekend boolean, "
    "period string, week_key string",
    ("date_sk",),
    group="star",
)
DIM_COMPANY = Table(
    "dim_company",
    "company_sk bigint, symbol string, full_name string, sector string, industry string, market_cap bigint, "
    f"impact_label string, rank bigint, {_RANKING_METRICS_SCHEMA}, pre_days bigint, post_days bigint, post_latest_close double",
    ("company_sk",),
    group="star",
)
DIM_SECTOR = Table(
    "dim_sector",
    f"sector_sk bigint, {_SECTOR_METRICS_SCHEMA}, {_TOP_MOVERS_SCHEMA}",
    ("sector_sk",),
    group="star",
)
FACT_DAILY = Table(
    "fact_daily",
    "date_sk int, company_sk bigint, sector_sk bigint, symbol string, sector string, date date, period string, "
    f"week_key string, {_BAR_SCHEMA}, {_TREND_SCHEMA}",
    ("company_sk", "date_sk"),
    # Company keys are contiguous, so these ranges yield files of about 1.4 million rows regardless of table size.
    Partitioning("month", "date", slice="company_sk div 65536"),
    group="star",
)
STAR_TABLES = (DIM_DATE, DIM_COMPANY, DIM_SECTOR, FACT_DAILY)

# Streaming
TRADES = Table(
    "trades",
    "seq bigint, pos int, received_at timestamp, symbol string, price double, volume double",
    ("seq", "pos"),
    Partitioning("day", "received_at", probed=True),
)
RAW_TICKS = Table("raw_ticks", SCHEMAS["trade_ticks"])
ACCEPTED_TICKS = Table(
    "accepted_ticks", _TICK_SCHEMA, partitioning=Partitioning("day", "ts")
)
UNIQUE_TICKS = Table(
    "unique_ticks",
    _TICK_SCHEMA,
    ("symbol", "ts"),
    Partitioning("day", "ts", probed=True),
)
LATEST_TICKS = Table(
    "latest_ticks", _TICK_SCHEMA, ("symbol",), revision="struct(ts, seq)"
)
LIVE_BARS = Table(
    "live_minute_bars",
    "symbol string, bar_time timestamp, open double, high double, low double, close double, volume double, "
    "tick_count bigint, seconds bigint",
    ("symbol", "bar_time"),
    Partitioning("day", "bar_time", probed=True),
    revision="tick_count",
)
TICK_QUARANTINE = Table(
    "tick_quarantine", f"{_TICK_SCHEMA}, tick_time string, outcome string"
)
UNSCORED_TICKS = Table("unscored_ticks", TICK_QUARANTINE.schema)
SCORED_TICKS = Table(
    "scored_ticks",
    f"{_TICK_SCHEMA}, base_price double, baseline_volume double, sector string, impact_label string, impact_pct double, "
    "alert_types array<string>, status string, pos int, stored_at timestamp",
    partitioning=Partitioning("day", "ts"),
)
RAISED_ALERT_SCHEMA = (
    "seq bigint, pos int, alert_type string, symbol string, ts timestamp, price double, volume double, "
    "base_price double, impact_pct double, baseline_volume double, sector string, impact_label string"
)
TICK_OUTBOX = Table("tick_outbox", f"{RAISED_ALERT_SCHEMA}, message string")
REQUEST_OUTBOX = Table(
    "request_outbox",
    f"seq bigint, raised_at timestamp, symbol string, alert_type string, {_ALERT_CONTENT_SCHEMA}, message string",
)

# Dashboard datasets. They are displayed side by side, so they are committed together.
_COMPANY_SCHEMA = (
    "symbol string, full_name string, performance_shift double, price double"
)
_DASHBOARD_SCHEMAS = {
    "market_kpis": (
        "stock_count bigint, sector_count bigint, sectors_up bigint, sectors_down bigint, sectors_flat bigint, "
        "best_sector string, best_shift double, worst_sector string, worst_shift double"
    ),
    "headline_sectors": "side string, position int, sector string, median_performance_shift double",
    "fair_winners": "position int, symbol string, display_name string, performance_shift double, pre_days bigint",
    "sector_leaderboard": (
        "position int, sector string, median_performance_shift double, stock_count bigint, impact_label string, "
        "strength_pct double, direction string"
    ),
    "sector_drilldown": f"sector string, position bigint, {_COMPANY_SCHEMA}",
    "top_movers": f"side string, position int, {_COMPANY_SCHEMA}, daily_change_pct double",
    "bridged_timeline": "series string, date date, market_avg_return double, is_bridge boolean",
    "weekly_sector_series": "week_key string, week_start date, sector string, avg_return double",
    "live_price_board": "position int, symbol string, price double, volume double, impact_pct double, ts timestamp",
    "recent_alerts": (
        "position int, seq bigint, symbol string, price double, impact_pct double, status string, "
        "alert_name string, sector string, ts timestamp"
    ),
    "alert_digest": "tier string, symbols array<string>",
}
DASHBOARD_TABLES = {
    name: Table(name, schema, group="dashboard")
    for name, schema in _DASHBOARD_SCHEMAS.items()
}

# Operations
SILVER_STATE = Table(
    "silver_state",
    "last_processed_date date, run_at timestamp, records_processed bigint, built_from array<string>, "
    "event_date date, sector_aliases array<array<string>>",
)
SILVER_RUNS = Table(
    "silver_runs",
    "run_at timestamp, from_date date, records_processed bigint, inserted bigint, updated bigint, "
    "last_processed_date date",
)
RESTATEMENTS = Table(
    "restatements", "run_at timestamp, symbol string, reason string, since date"
)
BROKEN_PROFILE_LINES = Table("broken_profile_lines", "file string, line string")
AUDIT_LOG = Table(
    "audit_log",
    "run_id string, stage string, checked_at timestamp, "
    "summary struct<passed bigint, warnings bigint, critical bigint, total_checks bigint>, "
    "results array<struct<rule string, severity string, message string, details string, checked_at timestamp>>",
)
JOB_FAILURES = Table(
    "job_failures",
    "job string, task string, failed_at timestamp, error string, message string",
)
TASK_OUTBOX = Table(
    "task_outbox",
    "seq bigint, run_id bigint, job string, task string, attempt int, ended_at timestamp, stage string, title string, "
    "description string, color int, message string",
    ("seq",),
    Partitioning("day", "ended_at"),
)

APPEND_TABLES = (
    TRADES,
    RAW_TICKS,
    ACCEPTED_TICKS,
    UNIQUE_TICKS,
    LATEST_TICKS,
    LIVE_BARS,
    TICK_QUARANTINE,
    UNSCORED_TICKS,
    SCORED_TICKS,
    TICK_OUTBOX,
    REQUEST_OUTBOX,
    SILVER_RUNS,
    RESTATEMENTS,
    AUDIT_LOG,
    JOB_FAILURES,
    TASK_OUTBOX,
)
RETENTION_TABLES = (ACCEPTED_TICKS, SCORED_TICKS)
TABLES_BY_NAME = {
    table.name: table
    for table in (*globals().values(), *DASHBOARD_TABLES.values())
    if isinstance(table, Table)
}
