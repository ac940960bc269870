import json

import pytest

from eventlens.operators.quality import (
    CompletenessRule,
    FreshnessRule,
    RangeRule,
    ReferentialIntegrityRule,
    UniquenessRule,
    evaluate_rules,
    results,
)
from eventlens.plans.gate import QualityGate, QualityError
from eventlens.sources.tables import AUDIT_LOG, Table
from eventlens.sources.warehouse import Warehouse
from tests.support import (
    INF,
    NAN,
    collect_by_key,
    create_df,
    collect_records,
    create_session,
    parse_utc,
    values,
)

PRICES = Table("prices", "symbol string, price double")
RULES = [
    CompletenessRule("symbol"),
    UniquenessRule("symbol"),
    RangeRule("price", minimum=0),
]


@pytest.fixture(scope="module")
def many_tasks(spark):
    return create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def test_completeness_tolerates_exactly_five_percent_missing(spark):
    rows = [
        (NAN if n else 0.0, " " if n >= 5 else "" if n else None, [1] if n >= 6 else [])
        for n in range(100)
    ]
    df = create_df(spark, "number double, word string, list array<int>", rows)
    results_df = evaluate_rules(df, [CompletenessRule(name) for name in df.columns])
    assert collect_by_key(results_df, "field", "total", "missing", "severity") == {
        "number": (100, 0, "INFO"),
        "word": (100, 5, "WARNING"),
        "list": (100, 6, "CRITICAL"),
    }


def test_uniqueness_counts_duplicates_and_treats_nulls_as_equal(spark):
    df = create_df(
        spark, "a string, b int", [("x", 1)] * 3 + [(None, 1)] * 2 + [("x", 2)]
    )
    (result,) = collect_records(evaluate_rules(df, [UniquenessRule("a+b")]))
    assert (result["duplicate_groups"], result["surplus_rows"], result["severity"]) == (
        2,
        3,
        "CRITICAL",
    )
    assert list(map(json.loads, result["examples"])) == [
        {"a": "x", "b": 1, "rows": 3},
        {"a": None, "b": 1, "rows": 2},
    ]


def test_examples_are_smallest_values_across_partitions(many_tasks):
    df = create_df(many_tasks, "n int", [[100 + n % 500] for n in range(1_000)])
    duplicates = evaluate_rules(df, [UniquenessRule("n")]).first()
    assert duplicates.duplicate_groups == 500
    assert [json.loads(example)["n"] for example in duplicates.examples] == [
        100,
        101,
        102,
    ]
    orphans = evaluate_rules(
        df,
        [
            ReferentialIntegrityRule(
                "n", create_df(many_tasks, "n int", [[n] for n in range(300)])
            )
        ],
    ).first()
    assert (orphans.orphan_count, orphans.examples) == (300, [300, 301, 302, 303, 304])


@pytest.mark.parametrize(
    "invalid",
    [[], [-1.0], [-INF, 11.0], [-2.0, -2.0, INF], [-5.0, -4.0, -3.0, 20.0, 30.0]],
)
def test_range_rule_samples_up_to_three_invalid_rows(spark, invalid):
    df = create_df(spark, "x double", [[x] for x in [0.0, 10.0, NAN, None, *invalid]])
    result = evaluate_rules(df, [RangeRule("x", 0, 10)]).first()
    assert (result.checked, result.invalid) == (3 + len(invalid), len(invalid))
    assert result.severity == ("WARNING" if invalid else "INFO")
    assert len(result.examples) == min(3, len(invalid))
    assert all(
        result.examples.count(example) <= invalid.count(example)
        for example in result.examples
    )


def test_freshness_allows_seven_full_days(spark):
    rows = [
        ("2026-04-21T00:00:01Z", "2026-04-21", "n/a", parse_utc("2026-04-29 00:00:01")),
        ("2026-04-31", "2026-4-28"),
    ]
    df = create_df(
        spark, "recent string, old string, unreadable string, future timestamp", rows
    )
    results_df = evaluate_rules(
        df, [FreshnessRule(name, parse_utc("2026-04-29")) for name in df.columns]
    )
    assert collect_by_key(results_df, "field", "age_days", "severity") == {
        "recent": (7, "INFO"),
        "old": (8, "WARNING"),
        "unreadable": (None, "WARNING"),
        "future": (-1, "INFO"),
    }


def test_referential_integrity_counts_distinct_orphans_and_skips_empty_reference(spark):
    df = create_df(spark, "symbol string", [["A"], ["a"], ["a"], [""], [None]])
    result = evaluate_rules(
        df,
        [
            ReferentialIntegrityRule(
                "symbol", create_df(spark, "symbol string", [["A"], ["B"]])
            )
        ],
    ).first()
    assert (
        result.orphan_count,
        result.reference_count,
        result.examples,
        result.severity,
    ) == (2, 2, ["", "a"], "WARNING")
    assert evaluate_rules(
        df, [ReferentialIntegrityRule("symbol", create_df(spark, "symbol string"))]
    ).isEmpty()


def test_empty_table_reports_single_critical_result(spark):
    empty_df = create_df(spark, PRICES.schema)
    assert values(
        evaluate_rules(empty_df, [CompletenessRule("symbol")]),
        "total",
        "missing",
        "severity",
    ) == [(0, 0, "CRITICAL")]
    assert evaluate_rules(empty_df, [UniquenessRule("symbol")]).isEmpty()
    assert values(
        results(empty_df, [*RULES, FreshnessRule("symbol", parse_utc("2026-04-29"))]),
        "severity",
    ) == ["CRITICAL"]


def test_quality_gate_publishes_on_warning_and_blocks_on_critical(spark, warehouse):
    first_gate = QualityGate(warehouse)
    second_gate = QualityGate(warehouse)
    first_gate.publish(
        PRICES, create_df(spark, PRICES.schema, [("A", -1.0)]), RULES
    ).require()
    blocked = second_gate.publish(
        PRICES, create_df(spark, PRICES.schema, [("B", 1.0), ("B", 2.0)]), RULES
    )
    with pytest.raises(
        QualityError, match="prices was not published: symbol: 1 keys repeat"
    ):
        blocked.require()
    assert values(warehouse.read(PRICES), "symbol") == ["A"]
    assert blocked.rows.count() == 2

    audit = collect_by_key(warehouse.read(AUDIT_LOG), "run_id", "summary", "results")
    assert audit[first_gate.run_id][0] == {
        "passed": 2,
        "warnings": 1,
        "critical": 0,
        "total_checks": 3,
    }
    assert audit[second_gate.run_id][0] == {
        "passed": 2,
        "warnings": 0,
        "critical": 1,
        "total_checks": 3,
    }
    warning = audit[first_gate.run_id][1][-1]
    assert (warning["rule"], warning["severity"]) == ("validity", "WARNING")
    assert json.loads(warning["details"]) == {
        "checked": 1,
        "invalid": 1,
        "examples": [-1],
    }
    assert warning["checked_at"] is not None


def test_failed_audit_write_does_not_block_publishing(
    spark, warehouse, monkeypatch, caplog
):
    def raise_disk_full(*_):
        raise OSError("no space")

    monkeypatch.setattr(Warehouse, "stage_records", raise_disk_full)
    QualityGate(warehouse).publish(
        PRICES, create_df(spark, PRICES.schema, [("A", 1.0)]), RULES
    )
    assert warehouse.has(PRICES)
    assert "could not append to the audit log" in caplog.text
