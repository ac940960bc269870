"""Keep the silver daily table in sync with the bar, member and profile tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, greatest, lit

from eventlens.functions.sql import Sql, columns, literal
from eventlens.operators import restating
from eventlens.operators.daily import silver_daily, build_silver_daily_since
from eventlens.operators.merging import classify_changes
from eventlens.operators.quality import Rule
from eventlens.operators.sectors import sector_map
from eventlens.plans.checks import build_daily_rules
from eventlens.plans.gate import QualityGate, ValidationResult
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.upserts import find_overlapping_files, upsert
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.counting import WriteMetrics
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import (
    BARS,
    MEMBERS,
    PROFILES,
    RESTATEMENTS,
    SILVER_DAILY,
    SILVER_DIGESTS,
    SILVER_RUNS,
    SILVER_STATE,
    SILVER_UNIVERSE,
)
from eventlens.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunLogEntry:
    """One entry of the run log."""

    run_at: datetime
    from_date: date | None
    last_processed_date: date | None
    records_processed: int = 0
    inserted: int = 0
    updated: int = 0


@dataclass(frozen=True)
class _PendingChange:
    """An unpublished change: the quality-checked `recomputed` rows, a `counts` row for the log, and a `publish` callback."""

    recomputed: TableFiles
    counts: DataFrame
    publish: Callable[[], None]


def refresh_silver(
    gate: QualityGate,
    bars: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> ValidationResult:
    """Recompute the days since the high-water mark minus the lookback, or all days if there is no mark yet.

    The high-water mark advances only after the rows are validated and stored, so an interrupted run's days are
    reprocessed by the next run. Changing the event date or sector aliases forces a full rebuild.
    """
    warehouse = gate.warehouse
    state = _read_state(gate.warehouse)
    high_water_mark = state.last_processed_date if state else None
    start_date = (
        high_water_mark - settings.lookback
        if high_water_mark and _restore_build_settings(state, settings) == settings
        else None
    )
    inputs = (bars, members, sector_map(profiles, members, settings), settings)
    daily_df = (
        build_silver_daily_since(start_date, *inputs)
        if start_date
        else silver_daily(*inputs)
    )
    staged = gate.stage(
        SILVER_DAILY, daily_df, build_daily_rules(members), rearrange=False
    )
    stored = find_overlapping_files(staged).rows
    superseded = (
        stored.filter(f"date >= {literal(start_date)}") if start_date else stored
    )
    publish = partial(upsert if start_date else warehouse.replace, staged)
    change = _PendingChange(staged, _count_changes(superseded, staged.rows), publish)
    return _commit(
        gate,
        change,
        _RunLogEntry(datetime.now(UTC), start_date, high_water_mark),
        settings,
    )


def sync_silver(
    gate: QualityGate, settings: Settings = DEFAULT_SETTINGS
) -> ValidationResult:
    """Incrementally update the daily table to match a full rebuild from the stored members, profiles and bars.

    Recent days are recomputed for all symbols, as in `refresh_silver`. Older days are recomputed only for symbols that
    were added or removed, changed sector or industry, or had a historical bar corrected; these are logged in
    `RESTATEMENTS`. Only the first run or a changed event date triggers a full rebuild.
    """
    warehouse = gate.warehouse
    state = _read_state(gate.warehouse)
    bars = warehouse.current(BARS)
    members = warehouse.read(MEMBERS)
    sectors = sector_map(warehouse.read(PROFILES), members, settings)
    universe = warehouse.stage(
        SILVER_UNIVERSE, restating.build_universe(bars.rows, members, sectors)
    )
    run = _RunLogEntry(
        datetime.now(UTC), None, state.last_processed_date if state else None
    )
    if (
        run.last_processed_date
        and state.built_from
        and state.event_date == settings.event_date
    ):
        # Stored folders are immutable, so diffing their names finds the months that may have changed since the last run.
        changed_months = replace(
            bars, folders=tuple(set(bars.folders) ^ set(state.built_from))
        ).partitions
        start_date = run.last_processed_date - settings.lookback
        run = replace(
            run,
            from_date=(
                start_date.replace(day=1)
                if start_date.replace(day=1) in changed_months
                else start_date
            ),
        )
        change = _plan_incremental_update(
            gate,
            build_daily_rules(members),
            bars,
            changed_months,
            universe,
            run,
            settings,
        )
    else:
        change = _plan_full_rebuild(
            gate, build_daily_rules(members), bars, universe, settings
        )
    return _commit(gate, change, run, settings, built_from=bars.folders)


def restate_silver(
    warehouse: Warehouse, corrected: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the full history of the symbols in `corrected` and upsert the changed rows.

    Returns those rows with a `change` column of 'insert' or 'update'. Uses the event date, members and sectors
    from the last sync, if any, so that restated rows stay consistent with the rest of the table.
    """
    state = _read_state(warehouse)
    settings = _restore_build_settings(state, settings)
    symbols = materialize(corrected.select("symbol").distinct())
    if state and state.built_from:
        members = sectors = warehouse.read(SILVER_UNIVERSE)
    else:
        members = warehouse.read(MEMBERS)
        sectors = sector_map(warehouse.read(PROFILES), members, settings)
    bars, stored = (
        warehouse.read(table).join(symbols, "symbol", "left_semi")
        for table in (BARS, SILVER_DAILY)
    )
    diff_df = classify_changes(
        stored, silver_daily(bars, members, sectors, settings), SILVER_DAILY.keys
    )
    changes = materialize(diff_df.filter("change IS NOT NULL").drop("stored"))
    upsert(warehouse.stage(SILVER_DAILY, changes))
    return changes


def _plan_full_rebuild(
    gate: QualityGate,
    rules: Sequence[Rule],
    bars: TableFiles,
    universe: TableFiles,
    settings: Settings,
) -> _PendingChange:
    warehouse, daily_df = gate.warehouse, silver_daily(
        bars.rows, universe.rows, universe.rows, settings
    )
    stored = warehouse.current(SILVER_DAILY)
    # If the target table is empty, every row is an insert, so the counts can be collected during the write.
    insert_metrics = WriteMetrics(lambda _: _run_count_exprs("true", "false"))
    daily_df = daily_df if stored.folders else insert_metrics.watch(daily_df)
    recomputed, digests = run_in_parallel(
        warehouse.spark,
        lambda: gate.stage(SILVER_DAILY, daily_df, rules, rearrange=False),
        lambda: warehouse.stage(
            SILVER_DIGESTS, restating.compute_monthly_digests(bars.rows)
        ),
    )
    counts = (
        _count_changes(stored.rows, recomputed.rows)
        if stored.folders
        else insert_metrics.of(recomputed.rows)
    )
    return _PendingChange(
        recomputed, counts, partial(warehouse.replace, recomputed, universe, digests)
    )


def _plan_incremental_update(
    gate: QualityGate,
    rules: Sequence[Rule],
    bars: TableFiles,
    changed_months: set[date],
    universe: TableFiles,
    run: _RunLogEntry,
    settings: Settings,
) -> _PendingChange:
    """Stage recomputed rows for all symbols from `run.from_date` onward, and for stale symbols before that date."""
    warehouse = bars.warehouse
    start_month = run.from_date.replace(day=1)
    stored, old_universe, old_digests = warehouse.snapshot(
        SILVER_DAILY, SILVER_UNIVERSE, SILVER_DIGESTS
    )
    changed_bars = bars.only(lambda month: month in changed_months).rows
    digests = warehouse.stage(
        SILVER_DIGESTS, restating.compute_monthly_digests(changed_bars)
    )
    historical_months = {month for month in changed_months if month < start_month}
    digests_before, digests_after = (
        files.only(lambda month: month in historical_months).rows
        for files in (old_digests, digests)
    )
    stale_symbols = restating.find_stale_symbols(
        old_universe.rows,
        universe.rows,
        restating.find_corrected_symbols(digests_before, digests_after),
    )
    restatements = warehouse.stage(
        RESTATEMENTS, stale_symbols.withColumn("run_at", lit(run.run_at))
    )

    is_historical = col("date") < run.from_date
    inputs = (universe.rows, universe.rows, settings)
    daily_df = build_silver_daily_since(run.from_date, bars.rows, *inputs)
    affected_months = {month for month in stored.partitions if month >= start_month}
    if not restatements.rows.isEmpty():
        history_df = silver_daily(
            bars.rows.filter(is_historical).join(
                restatements.rows, "symbol", "left_semi"
            ),
            *inputs,
        )
        daily_df = daily_df.unionByName(
            restating.split_by_staleness(history_df, restatements.rows)[0]
        )
        # Find each symbol's months from the digests, which hold one row per month instead of one per day.
        symbol_months = old_digests.rows.union(digests.rows).selectExpr(
            "symbol", "month AS date"
        )
        stale_df = restating.split_by_staleness(
            symbol_months, restatements.rows.filter("reason != 'joined'")
        )[0]
        affected_months |= {
            month for (month,) in stale_df.select("date").distinct().collect()
        }
    affected_df = stored.only(lambda month: month in affected_months).rows
    stale_df, unchanged_df = restating.split_by_staleness(
        affected_df.filter(is_historical), restatements.rows
    )
    recomputed, copied = run_in_parallel(
        warehouse.spark,
        lambda: gate.stage(SILVER_DAILY, daily_df, rules, rearrange=False),
        lambda: warehouse.stage(SILVER_DAILY, unchanged_df, rearrange=False),
    )

    def publish() -> None:
        unchanged_digests = old_digests.only(lambda month: month not in changed_months)
        unchanged_partitions = stored.only(lambda month: month not in affected_months)
        warehouse.replace(
            unchanged_partitions,
            copied,
            recomputed,
            unchanged_digests,
            digests,
            universe,
        )
        warehouse.append(restatements)

    return _PendingChange(
        recomputed,
        _count_changes(
            affected_df.filter(~is_historical).unionByName(stale_df), recomputed.rows
        ),
        publish,
    )


def _commit(
    gate: QualityGate,
    change: _PendingChange,
    run: _RunLogEntry,
    settings: Settings,
    built_from: Sequence[str] = (),
) -> ValidationResult:
    """Record the validation result and, if it passed, publish the rows and then advance the high-water mark.

    The run is logged whether or not validation passes.
    """
    warehouse = gate.warehouse

    def validate_and_record() -> ValidationResult:
        validation = gate.check(change.recomputed)
        gate.record(validation)
        return validation

    def stage_run_metadata() -> tuple[TableFiles, TableFiles]:
        build_metadata = {
            "built_from": built_from,
            "event_date": settings.event_date,
            "sector_aliases": settings.sector_aliases,
        }
        record = asdict(_with_run_counts(run, change)) | build_metadata
        return warehouse.stage_records(SILVER_STATE, record), warehouse.stage_records(
            SILVER_RUNS, record
        )

    validation, (new_state, log_entry) = run_in_parallel(
        warehouse.spark, validate_and_record, stage_run_metadata
    )
    if not validation.passed:
        warehouse.append(warehouse.stage_records(SILVER_RUNS, asdict(run)))
        return validation
    change.publish()
    warehouse.replace(new_state)
    warehouse.append(log_entry)
    log.info("the daily table was recomputed from %s", run.from_date or "its beginning")
    return validation


def _with_run_counts(run: _RunLogEntry, change: _PendingChange) -> _RunLogEntry:
    """Return the log entry with the row counts and high-water mark that apply once the change is published."""
    high_water_mark = greatest("last_processed_date", lit(run.last_processed_date))
    return replace(
        run,
        **change.counts.withColumn("last_processed_date", high_water_mark)
        .first()
        .asDict(),
    )


def _count_changes(superseded: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compute the run's row counts by comparing `recomputed` with the stored rows it replaces."""
    old_digests, new_digests = (
        restating.compute_row_digests(df, SILVER_DAILY.keys)
        for df in (superseded, recomputed)
    )
    return classify_changes(old_digests, new_digests, SILVER_DAILY.keys).agg(
        *_run_count_exprs("change = 'insert'", "change = 'update'")
    )


def _run_count_exprs(is_insert: Sql, is_update: Sql) -> list[Column]:
    return columns(
        "count(*) AS records_processed",
        f"count_if({is_insert}) AS inserted",
        f"count_if({is_update}) AS updated",
        "max(date) AS last_processed_date",
    )


def _restore_build_settings(state: Row | None, settings: Settings) -> Settings:
    """Return `settings` with the event date and sector aliases that the stored table was built with, if recorded."""
    if state is None or state.event_date is None:
        return settings
    return replace(
        settings,
        event_date=state.event_date,
        sector_aliases=tuple(map(tuple, state.sector_aliases)),
    )


def _read_state(warehouse: Warehouse) -> Row | None:
    return warehouse.read(SILVER_STATE).first() if warehouse.has(SILVER_STATE) else None
