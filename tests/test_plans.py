"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from eventlens.operators.impact import compute_stock_metrics
from eventlens.operators.picking import top_n
from eventlens.operators.scoring import score_ticks
from eventlens.operators.ticks import accepted_ticks, flatten_frames
from eventlens.plans.study import Study
from eventlens.queries.study import fact_rejects
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize
from tests.support import create_session

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def landing(spark, data_root) -> Landing:
    """Return the sample landing zone with automatic broadcast joins disabled to simulate large tables."""
    options = NO_BROADCASTS | {"spark.sql.maxMetadataStringLength": "1000"}
    return Landing(create_session(spark, options), str(data_root / "sf0.001"))


def test_raw_bars_are_deduplicated_before_shuffle_by_symbol(landing, plan):
    plan_text = plan(
        compute_stock_metrics(Study.from_landing(landing.spark, landing.folder).silver)
    )
    bars_branch = plan_text[: plan_text.index("price_history")]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), 8\)", re.sub(r"#\d+", "", bars_branch)
    )
    assert shuffle_keys == ["symbol", "symbol, date"]
    assert "partial_max_by" in bars_branch.rpartition("Exchange")[2]
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,bar_date:string,close_price:double>"
        in plan_text
    )


def test_fact_rejects_scans_price_history_once(landing, plan):
    assert plan(fact_rejects(landing.spark, landing.folder)).count("price_history") == 1


def test_top_n_applies_limit_before_shuffle(landing, plan):
    ticks_df = landing.read("trade_ticks")
    assert "TakeOrderedAndProject(limit=3" in plan(top_n(ticks_df, 3, ["price"]))
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        plan(top_n(ticks_df, 3, ["price"], ["symbol"])),
    )


def test_filters_do_not_duplicate_parsing_expressions(landing, plan):
    plan_lines = plan(flatten_frames(landing.read("trade_frames"))).splitlines()
    (parse_line,) = (line for line in plan_lines if "from_json" in line)
    # The fallback from_json only runs on frames that the first one fails to parse.
    assert "posexplode(coalesce(" in parse_line
    assert parse_line.count("from_json(StructField(sealed") == 2
    assert plan(accepted_ticks(landing.read("trade_ticks"))).count("RLIKE") == 1


def test_scoring_uses_skew_join_for_hot_symbol_when_baselines_cannot_be_broadcast(
    spark, plan
):
    skew_options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    session = create_session(spark, NO_BROADCASTS | skew_options)
    ticks_df = session.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS symbol",
        "double(id) AS price",
        "1D AS volume",
    )
    baselines_df = session.range(1_000).selectExpr(
        "string(id) AS symbol",
        "1D AS base_price",
        "1D AS baseline_volume",
        "'neutral' AS impact_label",
    )
    status_counts_df = (
        score_ticks(ticks_df, materialize(baselines_df)).groupBy("status").count()
    )
    status_counts_df.collect()
    assert "SortMergeJoin(skew=true)" in plan(status_counts_df)
