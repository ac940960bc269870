"""Stage, validate and publish a study's tables."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from eventlens.functions.sql import literal
from eventlens.operators.star import StarSchema
from eventlens.operators.ticks import silver_ticks
from eventlens.plans.checks import RULES
from eventlens.plans.gate import QualityGate, ValidationResult
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.study import StagedStudy, Study
from eventlens.sources import tables
from eventlens.sources.counting import RowCounter
from eventlens.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)

# A QualityGate also validates the tables it stages.
Stager = Warehouse | QualityGate


def stage_impact(stager: Stager, study: Study) -> list[TableFiles]:
    """Stage the stock metrics and sector impact tables. Both are published if the stock metrics pass validation."""
    return run_in_parallel(
        stager.spark,
        lambda: stager.stage(tables.STOCK_METRICS, study.stock_metrics),
        lambda: stager.stage(tables.SECTOR_IMPACT, study.sector_impact),
    )


def stage_ticks(stager: Stager, study: Study, ticks: DataFrame) -> TableFiles:
    """Stage the nightly tick table and log the row counts before and after deduplication."""
    sectors, sector_impact = run_in_parallel(
        stager.spark, lambda: study.stored_sector_map, lambda: study.sector_impact
    )
    input_counter = RowCounter(ticks)
    output_counter = RowCounter(
        silver_ticks(input_counter.rows, sectors, sector_impact)
    )
    staged = stager.stage(tables.SILVER_TICKS, output_counter.rows)
    log.info("%d raw ticks became %d", input_counter.value(), output_counter.value())
    return staged


def stage_star(stager: Stager, study: Study) -> list[TableFiles]:
    """Stage one study's three dimensions and fact table, and log how many daily rows were dropped from the fact."""

    def stage_fact() -> TableFiles:
        output_counter = RowCounter(study.fact_daily)
        input_count_df = study.sector_days.selectExpr("coalesce(sum(count), 0)")
        fact, (input_count,) = run_in_parallel(
            stager.spark,
            lambda: stager.stage(tables.FACT_DAILY, output_counter.rows),
            input_count_df.first,
        )
        log.info(
            "the fact skipped %d daily rows that lack a company or a sector",
            input_count - output_counter.value(),
        )
        return fact

    return run_in_parallel(
        stager.spark,
        lambda: stager.stage(tables.DIM_DATE, study.dim_date),
        lambda: stager.stage(tables.DIM_COMPANY, study.dim_company),
        lambda: stager.stage(tables.DIM_SECTOR, study.dim_sector),
        stage_fact,
    )


def stage_study(
    stager: Stager, study: Study, ticks: DataFrame | None
) -> list[TableFiles]:
    """Stage all tables derived from the daily table and return them with the star schema last.

    The tick table is skipped if `ticks` is None.
    """
    study = StagedStudy(study, stager.stage)
    staged_groups = run_in_parallel(
        stager.spark,
        lambda: stage_impact(stager, study),
        lambda: [study.staged_companies],
        lambda: [] if ticks is None else [stage_ticks(stager, study, ticks)],
        lambda: [study.staged_summary],
        lambda: [stager.stage(tables.STOCK_RANKING, study.stock_ranking)],
        lambda: stage_star(stager, study),
    )
    return [staged for group in staged_groups for staged in group]


def validate_all(
    gate: QualityGate, staged: Sequence[TableFiles]
) -> list[ValidationResult]:
    """Validate the staged tables that have data quality rules and return the results."""
    return run_in_parallel(
        gate.warehouse.spark,
        *(partial(gate.check, files) for files in staged if files.table in RULES),
    )


def publish_all(
    gate: QualityGate, staged: Sequence[TableFiles]
) -> list[ValidationResult]:
    """Validate the staged tables and record the results. If all pass, publish them in order, one group at a time."""
    results = validate_all(gate, staged)
    gate.record(*results)
    if all(result.passed for result in results):
        for _, group in groupby(
            staged, lambda files: files.table.group or files.table.name
        ):
            gate.warehouse.replace(*group)
    return results


def read_star(
    warehouse: Warehouse, start_date: date | None = None, end_date: date | None = None
) -> StarSchema:
    """Read a consistent snapshot of the published star schema. The tables are empty if it has not been published yet.

    The optional dates are inclusive bounds on the fact table. Monthly partitions outside the range are pruned.
    """
    *dimensions, fact = warehouse.snapshot(*tables.STAR_TABLES)
    fact_rows = fact.only(
        lambda month: (start_date or month).replace(day=1)
        <= month
        <= (end_date or month)
    ).rows
    for operator, bound in ((">=", start_date), ("<=", end_date)):
        fact_rows = (
            fact_rows.filter(f"date {operator} {literal(bound)}")
            if bound
            else fact_rows
        )
    return StarSchema(*(files.rows for files in dimensions), fact_rows)
