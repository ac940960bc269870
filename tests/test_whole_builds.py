"""Validate the two multi-table jobs (audit log and dashboard refresh) against each table's cross-check query."""

from eventlens.operators.scoring import compute_live_baselines
from eventlens.plans.building import read_star
from eventlens.plans.dashboard import refresh_dashboard
from eventlens.queries.inputs import stage_landed_star
from eventlens.queries.quality import dq_audit_log
from eventlens.settings import DEFAULT_SETTINGS
from eventlens.sources.landing import Landing
from eventlens.streaming.alerts import start_scoring
from tests.support import (
    INF,
    assert_rows_equal,
    collect_by_key,
    run_crosscheck,
    write_landing_file,
    collect_records,
)

# Data quality checks per table: (required columns, unique keys, valid ranges).
CHECKS = {
    "silver_daily": (
        "symbol date close",
        "symbol+date",
        {"close": (0, INF), "volume": (0, INF)},
    ),
    "stock_metrics": (
        "symbol sector",
        "symbol",
        {"pre_days": (0, INF), "post_days": (0, INF)},
    ),
    "enrich_companies": ("symbol sector", "symbol", {}),
    "silver_ticks": ("symbol tick_time price", "symbol+tick_time", {"price": (0, INF)}),
    "sector_summary": ("sector impact_label", "sector", {"stock_count": (0, INF)}),
    "stock_ranking": ("symbol rank sector", "symbol rank", {"rank": (1, INF)}),
    "dim_date": (
        "date_sk date year period week_key",
        "date_sk",
        {"year": (2020, 2030)},
    ),
    "dim_company": ("company_sk symbol sector", "company_sk symbol", {}),
    "dim_sector": ("sector_sk sector impact_label", "sector_sk sector", {}),
    "fact_daily": (
        "date_sk company_sk sector_sk close",
        "date_sk+company_sk",
        {"close": (0, INF), "volume": (0, INF)},
    ),
}


def compute_expected_severities(
    rows: list[dict], required_columns: str, unique_keys: str, ranges: dict
) -> list[str]:
    severities = []
    for column in required_columns.split():
        missing_count = sum(row[column] in (None, "") for row in rows)
        severities.append(
            "CRITICAL"
            if missing_count * 20 > len(rows)
            else "WARNING" if missing_count else "INFO"
        )
    for key in unique_keys.split():
        distinct_values = {
            tuple(row[column] for column in key.split("+")) for row in rows
        }
        severities.append("CRITICAL" if len(distinct_values) < len(rows) else "INFO")
    for column, (low, high) in ranges.items():
        severities.append(
            "INFO"
            if all(row[column] is None or low <= row[column] <= high for row in rows)
            else "WARNING"
        )
    return severities


def test_audit_log_matches_row_by_row_checks(spark, data_root):
    data_dir = data_root / "sf0.01"
    severities_by_stage = {
        stage: compute_expected_severities(run_crosscheck(stage, data_dir), *checks)
        for stage, checks in CHECKS.items()
    }
    # silver_daily contains only index members, so its referential integrity check always passes.
    severities_by_stage["silver_daily"].append("INFO")
    expected = {
        stage: (
            *map(severities.count, ("INFO", "WARNING", "CRITICAL")),
            len(severities),
        )
        for stage, severities in severities_by_stage.items()
    }
    assert (
        collect_by_key(
            dq_audit_log(spark, str(data_dir)),
            "stage",
            "passed",
            "warnings",
            "critical",
            "total_checks",
        )
        == expected
    )


def test_audit_log_continues_after_critical_failures_and_empty_tables(spark, tmp_path):
    write_landing_file(
        tmp_path, "price_history", [(1, "A", "1970-01-01", None, None, None, None, -1)]
    )
    write_landing_file(tmp_path, "index_members", [("A", None, "Energy")])
    write_landing_file(tmp_path, "company_profiles", [])
    write_landing_file(
        tmp_path,
        "trade_ticks",
        [(1, None, -1.0, None, "n/a"), (2, None, 5.0, None, "n/a")],
    )
    empty_table_results = dict.fromkeys(
        ["enrich_companies", "stock_ranking", "dim_company", "fact_daily"], (0, 0, 1)
    )
    assert collect_by_key(
        dq_audit_log(spark, str(tmp_path)), "stage", "passed", "warnings", "critical"
    ) == empty_table_results | {
        "silver_daily": (5, 1, 1),
        "stock_metrics": (5, 0, 0),
        "silver_ticks": (3, 1, 1),
        "sector_summary": (4, 0, 0),
        "dim_date": (6, 1, 0),
        "dim_sector": (5, 0, 0),
    }


def test_dashboard_tables_match_crosschecks_after_second_refresh(
    spark, warehouse, data_root
):
    data_dir = data_root / "sf0.01"
    landing = Landing(spark, str(data_dir))
    initial_datasets = refresh_dashboard(warehouse, landing)
    assert [name for name, df in initial_datasets.items() if not df.isEmpty()] == [
        "market_kpis"
    ]

    warehouse.replace(*stage_landed_star(warehouse, str(data_dir), DEFAULT_SETTINGS))
    star = read_star(warehouse)
    baselines_df = compute_live_baselines(star.dim_company, star.fact_daily)
    start_scoring(
        landing.stream("trade_ticks"), baselines_df, warehouse, send_alerts=False
    ).awaitTermination()
    datasets = refresh_dashboard(warehouse, landing)
    assert len(datasets) == 11
    for name, df in datasets.items():
        assert_rows_equal(collect_records(df), run_crosscheck(name, data_dir))
