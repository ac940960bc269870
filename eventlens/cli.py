"""Run one job of the event study. Schedule these commands with whatever you already use."""

import argparse
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.ticks import latest_ticks
from eventlens.plans import loading
from eventlens.plans.baselines import published_baselines
from eventlens.plans.building import read_star
from eventlens.plans.dashboard import refresh_dashboard
from eventlens.plans.failures import recording_failure, report_exhausted_tasks
from eventlens.plans.gate import QualityError
from eventlens.plans.housekeeping import Expiry, compact, expire_ticks
from eventlens.plans.lookups import get_chart_points
from eventlens.plans.nightly import run_nightly, run_setup
from eventlens.plans.silver import restate_silver
from eventlens.queries.catalog import QUERIES
from eventlens.reports.companies import lookup_symbol
from eventlens.session import build_session
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources import tables, vendors
from eventlens.sources.landing import Landing, MissingColumns
from eventlens.sources.topics import FolderTopic, KafkaTopic
from eventlens.sources.warehouse import Warehouse
from eventlens.streaming import alerts, feed, tick_tables
from eventlens.streaming.runner import Stages

log = logging.getLogger("eventlens")

# However long a stream was down, one key's share of a batch must fit into the task that holds its state.
LIVE_BATCH_MEGABYTES = 256


@dataclass(frozen=True)
class Commands:
    """One method per command; its docstring is the command's help."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings

    @cached_property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.input)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def setup(self) -> None:
        """Bring up an empty warehouse: members, a year of bars, profiles and the star."""
        run_setup(self.spark, self.options.input, self.options.warehouse, self.settings)

    def nightly(self) -> None:
        """Load the day's bars and rebuild the study and its star."""
        run_nightly(
            self.spark,
            self.options.input,
            self.options.warehouse,
            settings=self.settings,
        )

    def members(self) -> None:
        """Replace the member list, if the new one has a plausible size."""
        with recording_failure(self.warehouse, "members", "load_member_list"):
            csv = self.options.csv
            listing = (
                vendors.read_member_csv(self.spark, csv)
                if csv
                else self.landing.read_strictly("member_listing")
            )
            loading.load_member_list(self.warehouse, listing, self.settings).require()

    def backfill(self) -> None:
        """Patch downloads into the stored bars and carry the corrections into the daily table."""
        with recording_failure(self.warehouse, "backfill", "backfill_bars"):
            if self.options.wide:
                panels = vendors.unpivot_download(
                    self.spark.read.parquet(self.options.wide), self.options.symbol
                )
            else:
                panels = self.landing.read("backfill_panels")
            corrected = loading.backfill_bars(self.warehouse, panels)
            if self.warehouse.has(tables.SILVER_DAILY):
                restate_silver(self.warehouse, corrected, self.settings)

    def profiles(self) -> None:
        """Refresh the company profiles that are missing or old."""
        with recording_failure(self.warehouse, "profiles", "refresh_profiles"):
            if self.options.json:
                loading.refresh_profiles_from_json(
                    self.warehouse, self.options.json, self.settings
                )
            else:
                loading.refresh_profiles(
                    self.warehouse,
                    self.landing.read("profile_responses"),
                    self.settings,
                )

    def dashboard(self) -> None:
        """Rebuild the dashboard's tables."""
        with recording_failure(self.warehouse, "dashboard", "refresh_dashboard"):
            refresh_dashboard(self.warehouse, self.landing, self.settings)

    def live(self) -> None:
        """Stream the feed through watchlist, throttle, scoring and cooldown into the outbox."""
        options = self.options
        if options.kafka:
            topic = KafkaTopic(
                self.spark, options.kafka, options.topic, options.messages_per_batch
            )
        else:
            topic = FolderTopic(
                self.spark,
                f"{self.warehouse.root}/_topics/{options.topic}",
                options.files_per_batch,
            )
        inputs = (
            self._stream("trade_frames"),
            topic,
            read_star(self.warehouse),
            self.landing.read("watch_presets"),
        )
        scoring = {
            "baselines": partial(published_baselines, self.warehouse, self.settings),
            "expiry": self._expiry(),
        }
        alerts.start_live_pipeline(
            *inputs, self.warehouse, self.settings, options.every, **scoring
        ).awaitTermination()

    def score(self) -> None:
        """Stream landed ticks through scoring and cooldown into the outbox; use it instead of `live`, not beside it."""
        ticks = self._stream("trade_ticks")
        every = self.options.every
        alerts.start_alerting(
            ticks, self.warehouse, self.settings, every, self._expiry()
        ).awaitTermination()

    def notify(self) -> None:
        """Stream other senders' alert requests through the cooldown into their outbox."""
        requests = self._stream("alert_requests")
        alerts.start_notifier(
            requests, self.warehouse, self.settings, self.options.every
        ).awaitTermination()

    def cooldowns(self) -> None:
        """List the symbols and alert types whose alerts are being held back, and until when."""
        self._deliver(alerts.read_active_cooldowns(self.warehouse, self.settings))

    def record(self) -> None:
        """Stream the feed into the trade table, and landed ticks into the tick tables and the minute bars."""
        ticks = self._stream("trade_ticks")
        warehouse = self.warehouse
        every = self.options.every
        streams = (
            feed.start_trade_log(self._stream("trade_frames"), warehouse, every),
            tick_tables.start_validation(ticks, warehouse, every, self._expiry()),
            tick_tables.start_deduplication(ticks, warehouse, every),
            tick_tables.start_latest_ticks(ticks, warehouse, every),
            tick_tables.start_minute_bars(ticks, warehouse, every),
        )
        Stages(streams).awaitTermination()

    def failures(self) -> None:
        """Word each task that the scheduler gave up on as a chat message in the task outbox."""
        report_exhausted_tasks(self.warehouse, self.landing.read("task_attempts"))

    def tidy(self) -> None:
        """Expire old ticks and compact the appended tables, while no stream and no other job is running."""
        for table in tables.RETENTION_TABLES:
            expire_ticks(self.warehouse, table, self.settings)
        for table in tables.APPEND_TABLES:
            compact(self.warehouse, table)

    def unused(self) -> None:
        """List the paths that no table uses any more, for your storage tooling to reclaim."""
        for path in self.warehouse.unused_paths():
            print(path)

    def sql(self) -> None:
        """Run Spark SQL over dim_date, dim_company, dim_sector and fact_daily."""
        read_star(
            self.warehouse, self.options.since, self.options.until
        ).register_views()
        self._deliver(self.spark.sql(self.options.statement))

    def table(self) -> None:
        """Read one stored table as it is published, such as the live minute bars or the restatements."""
        self._deliver(self.warehouse.read(tables.TABLES_BY_NAME[self.options.name]))

    def company(self) -> None:
        """Look up one company in the published star, with its newest scored price."""
        latest = latest_ticks(self.warehouse.read(tables.SCORED_TICKS))
        self._deliver(
            lookup_symbol(
                read_star(self.warehouse).dim_company, latest, self.options.search
            )
        )

    def charts(self) -> None:
        """Read the price charts of some companies and the weekly trends of some sectors from the published star."""
        self._deliver(
            get_chart_points(self.warehouse, self.options.search, self.options.sector)
        )

    def query(self) -> None:
        """Answer one named question straight from the landing folder."""
        query = QUERIES[self.options.name]
        offered = {
            "settings": self.settings,
            "symbol": self.options.symbol,
            "search": self.options.symbol,
        }
        taken = {
            name: value
            for name, value in offered.items()
            if value and name in signature(query).parameters
        }
        self._deliver(query(self.spark, self.options.input, **taken))

    def _stream(self, name: str) -> DataFrame:
        """A stream that keeps running takes files in the order of their landing anyway, so it can always be bounded."""
        megabytes = self.options.megabytes_per_batch
        if megabytes is None:
            megabytes = LIVE_BATCH_MEGABYTES if self.options.every else 0
        return self.landing.stream(
            name, self.options.files_per_batch, math.ceil(megabytes * 2**20)
        )

    def _expiry(self) -> Expiry | None:
        return Expiry(self.settings) if self.options.expire else None

    def _deliver(self, rows: DataFrame) -> None:
        if self.options.save:
            rows.write.parquet(self.options.save)
        else:
            rows.show(self.options.show, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a check or a missing input stopped it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    chosen = {
        field.name: getattr(options, field.name)
        for field in fields(Settings)
        if field.name in options
    }
    try:
        options.command(Commands(spark, options, Settings(**chosen)))
    except (QualityError, MissingColumns, loading.NoMemberList) as stop:
        log.error("%s", stop)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *, landing: bool = True, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if landing:
            options.add_argument("--input", required=True, help="the landing folder")
        if warehouse:
            options.add_argument(
                "--warehouse", required=True, help="the folder of the stored tables"
            )
        options.add_argument(
            "--event-date",
            type=date.fromisoformat,
            default=DEFAULT_SETTINGS.event_date,
            help="yyyy-mm-dd",
        )
        options.add_argument(
            "--as-of",
            type=_moment,
            default=datetime.now(UTC),
            help="ISO time to use for now",
        )
        return options

    for command in (
        Commands.setup,
        Commands.nightly,
        Commands.dashboard,
        Commands.failures,
    ):
        add(command)
    add(Commands.members).add_argument(
        "--csv", help="read this CSV file instead of the landed listing"
    )
    add(Commands.profiles).add_argument(
        "--json", help="read these JSON Lines files instead of the landed answers"
    )
    backfill = add(Commands.backfill)
    backfill.add_argument(
        "--wide", help="read this Parquet download, with a column per symbol, instead"
    )
    backfill.add_argument(
        "--symbol", help="the symbol of a --wide download that holds only one"
    )
    live, score, notify, record = map(
        add, (Commands.live, Commands.score, Commands.notify, Commands.record)
    )
    for options in (live, score, notify, record):
        options.add_argument(
            "--every",
            type=_seconds,
            help="seconds between batches; without it, catch up and end",
        )
        bound = options.add_mutually_exclusive_group()
        bound.add_argument(
            "--files-per-batch",
            type=int,
            help="leave further files to later batches, oldest first",
        )
        by_size = f"the same by their size; {LIVE_BATCH_MEGABYTES} with --every unless given, and 0 for no bound"
        bound.add_argument("--megabytes-per-batch", type=float, help=by_size)
    cooldowns = add(Commands.cooldowns, landing=False)
    for options in (live, score, notify, cooldowns):
        options.add_argument(
            "--cooldown",
            type=_seconds,
            default=DEFAULT_SETTINGS.cooldown,
            help="seconds between like alerts",
        )
    for options in (live, score):
        options.add_argument(
            "--baseline-date",
            type=date.fromisoformat,
            default=DEFAULT_SETTINGS.baseline_date,
            help="the day of base prices",
        )
    for options in (live, score, record):
        options.add_argument(
            "--expire",
            action="store_true",
            help="drop stored ticks as they reach the retention age",
        )
    live.add_argument(
        "--throttle",
        type=_seconds,
        default=DEFAULT_SETTINGS.throttle,
        help="seconds between a symbol's ticks",
    )
    live.add_argument(
        "--messages-per-batch",
        type=int,
        help="leave further Kafka messages to later batches",
    )
    live.add_argument(
        "--kafka",
        help="bootstrap servers; without them the tick topic is a folder in the warehouse",
    )
    live.add_argument("--topic", default="ticks", help="the name of the tick topic")
    for command in (Commands.tidy, Commands.unused):
        add(command, landing=False)
    sql = add(Commands.sql, landing=False)
    query = add(Commands.query, warehouse=False)
    sql.add_argument("statement")
    sql.add_argument(
        "--since", type=date.fromisoformat, help="read the fact only from this day on"
    )
    sql.add_argument(
        "--until", type=date.fromisoformat, help="read the fact only up to this day"
    )
    company = add(Commands.company, landing=False)
    charts = add(Commands.charts, landing=False)
    company.add_argument("search", help="a symbol, in any case")
    charts.add_argument("--search", nargs="+", default=[], help="symbols, in any case")
    charts.add_argument(
        "--sector", nargs="+", default=[], help="exact names of sectors"
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--symbol", help="for the queries about one company")
    table = add(Commands.table, landing=False)
    table.add_argument(
        "name",
        choices=sorted(tables.TABLES_BY_NAME),
        metavar="name",
        help="one of %(choices)s",
    )
    for options in (sql, table, company, charts, query, cooldowns):
        options.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        options.add_argument(
            "--save", help="write all rows to this new Parquet folder instead"
        )
    return parser


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
