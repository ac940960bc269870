"""Ingestion jobs that load landing zone data into the member, bar and profile tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row

from eventlens.functions.sql import columns
from eventlens.operators.bars import (
    deduplicate_history,
    build_panel_bars,
    build_session_bars,
    cast_history,
)
from eventlens.operators.members import clean_members, build_row_count_report
from eventlens.operators.merging import patch
from eventlens.operators.profiles import parse_latest_profiles, find_stale_profiles
from eventlens.plans.gate import QualityError
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.upserts import upsert
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.counting import RowCounter, WriteMetrics
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import (
    BARS,
    BROKEN_PROFILE_LINES,
    MEMBERS,
    PROFILES,
    Table,
)
from eventlens.sources.vendors import read_profile_json
from eventlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Landing zone inputs that hold the legacy system's data.
_LEGACY_INPUTS = {
    MEMBERS: "index_members",
    PROFILES: "company_profiles",
    BARS: "price_history",
}


class NoMemberList(RuntimeError):
    """Raised when a job requires the member list but none is stored."""


@dataclass(frozen=True)
class MemberLoadResult:
    """The cleaned member list, its `build_row_count_report` row, and whether it replaced the stored list."""

    members: DataFrame
    report: Row
    replaced: bool

    def require(self) -> None:
        """Raise `QualityError` unless the list was stored."""
        if not self.replaced:
            raise QualityError(
                MEMBERS.name,
                [f"{self.report.kept_rows} members are not a plausible number"],
            )


@dataclass(frozen=True)
class ProfileRefreshResult:
    """The new profiles, with counts of members fetched, skipped as fresh, or left stale without a valid response."""

    profiles: DataFrame
    fetched: int
    fresh: int
    failed: int
    broken_lines: int = 0


def read_history(
    landing: Landing, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Clean the landed bar history, persist it with `write` and return it. Log the count of rows with invalid dates."""
    null_date_counter = RowCounter(
        cast_history(landing.read("price_history")), "date IS NULL"
    )
    bars = write(deduplicate_history(null_date_counter.rows))
    log.info("%d stored bars were rejected for their date", null_date_counter.value())
    return bars


def import_legacy_tables(
    warehouse: Warehouse, landing: Landing, *tables: Table
) -> None:
    """Import members, profiles or bars from the legacy system, skipping tables that already exist in the warehouse."""

    def import_table(table: Table) -> None:
        if table is BARS:
            read_history(landing, partial(warehouse.save, BARS))
        else:
            warehouse.save(table, landing.read(_LEGACY_INPUTS[table]))

    missing = (
        table
        for table in tables
        if not warehouse.has(table) and landing.has(_LEGACY_INPUTS[table])
    )
    run_in_parallel(
        warehouse.spark, *(partial(import_table, table) for table in missing)
    )


def load_member_list(
    warehouse: Warehouse, listing: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> MemberLoadResult:
    """Replace the stored members with a scraped list if its row count is in range. The initial list need only be non-empty."""
    stored_count = warehouse.read(MEMBERS).count()
    report, staged = run_in_parallel(
        warehouse.spark,
        build_row_count_report(listing, stored_count, settings).first,
        lambda: warehouse.stage(MEMBERS, clean_members(listing)),
    )
    log.info(
        "dropped %d blank and %d repeated of %d rows",
        report.blank_rows,
        report.repeated_rows,
        report.raw_rows,
    )
    is_valid_count = report.in_range if stored_count else report.kept_rows > 0
    if is_valid_count:
        warehouse.replace(staged)
    else:
        log.error(
            "kept the %d stored members, since the new list has %d",
            stored_count,
            report.kept_rows,
        )
    return MemberLoadResult(staged.rows, report, is_valid_count)


def load_daily_bars(warehouse: Warehouse, recent_bars: DataFrame) -> None:
    """Upsert the members' recent session bars. Incoming bars are provider revisions and overwrite the entire stored row."""
    members = warehouse.read(MEMBERS)
    if members.isEmpty():
        log.warning("no members are stored, so no bars are loaded")
        return
    upsert(warehouse.stage(BARS, build_session_bars(recent_bars, members)))


def backfill_bars(warehouse: Warehouse, panels: DataFrame) -> DataFrame:
    """Merge wide-format panels into the stored bars without overwriting values with nulls. Return the incoming bars."""
    metrics = WriteMetrics(lambda _: columns("count(*) AS bars"))
    incoming = warehouse.stage(
        BARS, build_panel_bars(panels, _require_members(warehouse)), totals=metrics
    )
    (saved_count,), _ = run_in_parallel(
        warehouse.spark,
        metrics.of(incoming.rows).first,
        lambda: upsert(incoming, patch),
    )
    log.info("saved %d backfilled bars", saved_count)
    return incoming.rows


def refresh_profiles(
    warehouse: Warehouse, responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> ProfileRefreshResult:
    """Upsert the profile of every stale member that has a valid response."""
    members = _require_members(warehouse)
    stale = find_stale_profiles(members, warehouse.read(PROFILES), settings)
    staged = warehouse.stage(PROFILES, parse_latest_profiles(responses, stale))
    member_count, stale_count, fetched_count, _ = run_in_parallel(
        warehouse.spark,
        members.count,
        stale.count,
        staged.rows.count,
        lambda: upsert(staged),
    )
    result = ProfileRefreshResult(
        staged.rows,
        fetched_count,
        fresh=member_count - stale_count,
        failed=stale_count - fetched_count,
    )
    log.info(
        "profiles: %d fetched, %d skipped as fresh, %d failed",
        result.fetched,
        result.fresh,
        result.failed,
    )
    return result


def refresh_profiles_from_json(
    warehouse: Warehouse, path: str, settings: Settings = DEFAULT_SETTINGS
) -> ProfileRefreshResult:
    """Run `refresh_profiles` on JSON Lines files. Malformed lines are counted and quarantined until the next JSON load."""
    responses, malformed_df = read_profile_json(warehouse.spark, path)
    result = refresh_profiles(warehouse, responses, settings)
    if malformed_count := warehouse.save(BROKEN_PROFILE_LINES, malformed_df).count():
        log.warning(
            "%d broken lines were passed over; see the table %s",
            malformed_count,
            BROKEN_PROFILE_LINES.name,
        )
    return replace(result, broken_lines=malformed_count)


def _require_members(warehouse: Warehouse) -> DataFrame:
    members = warehouse.read(MEMBERS)
    if members.isEmpty():
        raise NoMemberList("no members are stored; load the member list first")
    return members
