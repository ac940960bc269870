"""Data quality reports on the raw inputs, and quality gate results."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from eventlens.functions.sql import pushdown_barrier
from eventlens.functions.times import parse_date
from eventlens.operators.members import build_row_count_report
from eventlens.operators.quality import (
    CompletenessRule,
    FreshnessRule,
    RangeRule,
    ReferentialIntegrityRule,
    Rule,
    UniquenessRule,
    evaluate_rules,
)
from eventlens.plans.building import validate_all, stage_study
from eventlens.plans.checks import YEAR_RANGE_RULE, build_daily_rules
from eventlens.plans.gate import QualityGate
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.study import Study
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.tables import AUDIT_LOG, SILVER_DAILY, Table
from eventlens.sources.warehouse import Warehouse


def dq_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in each required field of the raw inputs."""
    required_fields = {
        "price_history": ("symbol", "bar_date", "close_price"),
        "trade_ticks": ("symbol", "tick_time", "price"),
        "company_profiles": ("symbol", "sector"),
        "backfill_panels": ("bars",),
    }
    return _build_report(
        Landing(spark, folder),
        {
            name: list(map(CompletenessRule, fields))
            for name, fields in required_fields.items()
        },
    )


def dq_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys in each raw input."""
    unique_keys = {
        "price_history": "symbol+bar_date",
        "recent_bars": "symbol+bar_time",
        "trade_ticks": "symbol+tick_time",
        "member_listing": "symbol",
        "index_members": "symbol",
    }
    report = _build_report(
        Landing(spark, folder),
        {name: [UniquenessRule(key)] for name, key in unique_keys.items()},
    )
    return report.withColumnRenamed("field", "key_fields")


def dq_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative prices, negative volumes and out-of-range bar years in the raw inputs."""
    landing = Landing(spark, folder)
    year_expr = pushdown_barrier(f"year({parse_date('bar_date')})")
    bars = landing.read("price_history").selectExpr("*", f"{year_expr} AS year")
    bar_rules = [
        RangeRule("close_price", minimum=0),
        RangeRule("volume", minimum=0),
        YEAR_RANGE_RULE,
    ]
    reports = (
        _build_table_report("price_history", bars, bar_rules),
        _build_table_report(
            "trade_ticks", landing.read("trade_ticks"), [RangeRule("price", minimum=0)]
        ),
    )
    return _union(reports).drop("total")


def dq_freshness(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the age of the latest record in each raw input."""
    timestamp_fields = {
        "price_history": "bar_date",
        "trade_ticks": "tick_time",
        "company_profiles": "updated_at",
        "minute_bars": "bar_time",
    }
    rules = {
        name: [FreshnessRule(field, settings.as_of)]
        for name, field in timestamp_fields.items()
    }
    return _build_report(Landing(spark, folder), rules).drop("total")


def dq_referential(spark: SparkSession, folder: str) -> DataFrame:
    """Count symbols in the bars, profiles and ticks that are missing from the member list."""
    landing = Landing(spark, folder)
    table_names = ("price_history", "recent_bars", "company_profiles", "trade_ticks")
    rules = dict.fromkeys(
        table_names, [ReferentialIntegrityRule("symbol", landing.read("index_members"))]
    )
    return _build_report(landing, rules).select(
        "table_name", "orphan_count", "reference_count", "severity", "examples"
    )


def dq_member_count(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report what cleaning drops from the incoming member list and whether the remaining row count is within range."""
    landing = Landing(spark, folder)
    return build_row_count_report(
        landing.read("member_listing"), landing.read("index_members").count(), settings
    )


def dq_gate_publish(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run raw bars and cleaned daily rows through the same quality gate and report check and publish results."""
    gate = QualityGate(Warehouse.temporary(spark))
    study = Study.from_landing(spark, folder, settings)
    raw_bars = (
        Landing(spark, folder)
        .read("price_history")
        .withColumnsRenamed({"bar_date": "date", "close_price": "close"})
    )

    def publish_candidate(
        candidate_name: str, target_table: Table, rows: DataFrame
    ) -> DataFrame:
        result = gate.publish(target_table, rows, build_daily_rules(study.members))
        return gate.warehouse.read(target_table).agg(
            lit(candidate_name).alias("candidate"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in result.summary.items()
            ),
            lit(result.passed).alias("published"),
            F.count("*").alias("published_rows"),
        )

    publish_raw = partial(
        publish_candidate, "raw", Table("raw_bars", raw_bars.schema.toDDL()), raw_bars
    )
    return _union(
        run_in_parallel(
            spark,
            publish_raw,
            partial(publish_candidate, "clean", SILVER_DAILY, study.silver),
        )
    )


def dq_audit_log(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run the nightly checks and return the audit record for each of the ten gated tables, without publishing."""
    warehouse = Warehouse.temporary(spark)
    study = Study.from_landing(spark, folder, settings)
    gate = QualityGate(warehouse)
    staged_silver = warehouse.stage(SILVER_DAILY, study.silver)
    ticks = Landing(spark, folder).read("trade_ticks")
    daily_result, downstream_results = run_in_parallel(
        spark,
        lambda: gate.check(staged_silver, build_daily_rules(study.members)),
        lambda: validate_all(
            gate, stage_study(warehouse, study.over(staged_silver.rows), ticks)
        ),
    )
    gate.record(daily_result, *downstream_results)
    return warehouse.read(AUDIT_LOG).select("stage", "run_id", "summary.*")


def _build_report(landing: Landing, rules: Mapping[str, Sequence[Rule]]) -> DataFrame:
    return _union(
        _build_table_report(name, landing.read(name), table_rules)
        for name, table_rules in rules.items()
    )


def _build_table_report(name: str, rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    results = evaluate_rules(rows, rules)
    ordered_columns = sorted(results.columns, key=lambda column: column == "examples")
    return results.select(lit(name).alias("table_name"), *ordered_columns)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
