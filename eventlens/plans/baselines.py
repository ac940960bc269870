"""Compute live scoring baselines, reading only the required partitions of the published fact table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from eventlens.functions.sql import columns, literal
from eventlens.operators.scoring import compute_live_baselines
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import DIM_COMPANY, FACT_DAILY
from eventlens.sources.warehouse import Warehouse


def published_baselines(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exact `compute_live_baselines` result for the published star schema, without a full fact shuffle.

    The baseline date and recent months are enough for nearly every company. Older volumes are read only for companies
    with too few recent trading days, and only from the slices of the older partitions that contain those companies.
    """
    companies, fact = warehouse.snapshot(DIM_COMPANY, FACT_DAILY)
    baseline_date = settings.baseline_date
    n_days = settings.baseline_volume_days
    cutoff_month = (
        max(fact.partitions, default=date.max) - timedelta(days=1.5 * n_days)
    ).replace(day=1)
    recent_rows = fact.only(lambda month: month >= cutoff_month).rows
    older_files = fact.only(lambda month: month < cutoff_month)
    baseline_files = older_files.only(
        lambda month: month == baseline_date.replace(day=1)
    )
    required_rows = recent_rows.union(
        baseline_files.rows.filter(f"date = {literal(baseline_date)}")
    )

    trading_days = recent_rows.groupBy("symbol").agg(
        *columns("count_if(volume > 0) AS days")
    )
    company_keys = companies.rows.select("symbol", "company_sk")
    thinly_traded = materialize(
        company_keys.join(
            trading_days.filter(f"days >= {n_days}"), "symbol", "left_anti"
        )
    )
    older_volumes = older_files.rows_in_slices_of(thinly_traded).filter(
        f"volume > 0 AND date != {literal(baseline_date)}"
    )
    return compute_live_baselines(
        companies.rows,
        required_rows.unionByName(
            older_volumes.join(thinly_traded, "symbol", "left_semi")
        ),
        settings,
    )
