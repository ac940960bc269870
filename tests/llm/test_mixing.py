import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.llm.mixing import (
    apply_mix,
    named_weights,
    plan_mix,
    cyclic_weights,
    with_source_targets,
    trade_fractions,
)
from eventlens.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    sum_shuffle_metric,
    tokenize,
)
from tests.support import collect_by_key, create_df, values


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    rows = [(None, 600), ("é", 290), ("a", 0), ("Z", 100), ("B", 10)]
    sizes = create_df(spark, "source string, source_size bigint", rows)
    targets = with_source_targets(
        cyclic_weights([1, 2, 3])(sizes), budget_share=1.0, max_copies=3
    )
    expected = {"B": 30, "Z": 300, "a": 0, "é": 670 / 3, None: 1340 / 3}
    assert collect_by_key(targets, "source", "target") == pytest.approx(expected)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randint(1, 40), "en", rng.choice("aaabc")) for n in range(900)
    ]
    weights = named_weights({"a": 1, "b": 2, "c": 1})
    plan, repartitioned_plan = (
        plan_mix(docs, weights, fan_in=16).drop("identity").collect()
        for docs in (
            make_documents(spark, rows),
            make_documents(spark, rows[::-1]).repartition(5),
        )
    )
    assert sort_rows(plan) == sort_rows(repartitioned_plan)
    assert len(plan) == len(rows)
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in plan)
    for source in "abc":
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )


def test_trade_fractions_preserves_total_words_and_expected_copies():
    rng = np.random.default_rng(0)
    sizes = [50, 20, 7, 3, 1]
    expected_copies = [1.3, 0.9, 2.0, 0.25, 0.5]
    outcomes = np.array(
        [
            trade_fractions(
                pa.table(
                    {
                        "size": sizes,
                        "copies": expected_copies,
                        "turn": sizes,
                        "draw": draws,
                    }
                )
            )["copies"]
            for draws in rng.random((3_000, len(sizes)))
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(expected_copies, sizes))
    assert (np.count_nonzero(outcomes % 1, axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(expected_copies, abs=0.03)


def test_edge_case_rows_are_replicated_as_planned_in_one_shuffle(spark, capsys):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(docs, named_weights({"a": 1, "b": 1, None: 1}))
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    mixed.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key") == 1
    assert Counter(row.doc_id for row in mixed.select("doc_id").collect()) == {
        9004: 9,
        None: 3,
        9006: 1,
    }
    assert sort_rows(
        plan.filter("doc_id = 9004").select("n_rows", "copies").collect()
    ) == [(1, 3), (2, 6)]


def test_apply_mix_shuffles_small_fraction_of_text(spark):
    rows = [(n, generate_text(n, 400), "en", "aaab"[n % 4]) for n in range(2_000)]
    plan = plan_mix(
        docs := make_documents(spark, rows), named_weights({"a": 1, "b": 2})
    )
    mixed = apply_mix(docs, plan)
    assert sum_shuffle_metric(mixed, "dataSize") < sum(len(row[1]) for row in rows) / 8
    assert Counter(values(mixed, "doc_id")) == Counter(
        collect_by_key(plan, "doc_id", "copies")
    )


def test_report_meets_reference_targets(spark, data_root):
    sizes = Counter()
    sampled_words = Counter()
    actual_targets = {}
    for doc in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        sizes[doc["source"]] += len(tokenize(doc["text"]))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    targets = {}
    while True:
        share = (sizes.total() - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if weight * share > 3 * sizes[source]
            ]
        ):
            break
        targets |= {
            source: 3 * sizes[source] for source in capped if weights.pop(source)
        }
    targets |= {source: weight * share for source, weight in weights.items()}

    for row in source_mix(spark, str(data_root / "sf0.01")).collect():
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source], actual_targets[row.source] = (
            sampled_words[row.source] + row.taken,
            row.target,
        )
    assert actual_targets == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_short_documents_offset_rounding_error_of_long_document(spark):
    docs = make_documents(
        spark, [(n, "w " * (10 if n else 1_000), "en", "a") for n in range(41)]
    )
    plan = plan_mix(docs, named_weights({"a": 1}), budget_share=0.6)
    assert sum(row.copies * row.size for row in plan.collect()) == 840


def test_target_below_half_a_document_rounds_to_zero_copies(spark):
    docs = make_documents(spark, [(n, "w " * 100, "en", "a") for n in range(1_000)])
    plan = plan_mix(docs, named_weights({"a": 1}), budget_share=0.0003)
    assert values(plan, "copies") == [0] * 1_000


def test_empty_input(spark):
    assert (
        apply_mix(
            make_documents(spark),
            plan_mix(make_documents(spark), named_weights({"a": 1})),
        ).collect()
        == []
    )


def test_report_lists_each_duplicate_row_within_its_copy_limit(spark, tmp_path):
    make_documents(spark, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = source_mix(spark, str(tmp_path)).collect()
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert sort_rows((row.doc_id, row.size) for row in report) == sort_rows(sizes)
    assert all(row.taken <= 3 * row.size for row in report)
    assert sorted(row.taken for row in report if row.doc_id == 9004) == [12, 12, 240]


def test_copies_of_skewed_row_span_multiple_partitions(spark):
    docs = spark.range(200_001).selectExpr(
        "bigint(NULL) AS doc_id", "'the same' AS text", "'a' AS source"
    )
    mixed = apply_mix(docs, plan_mix(docs, named_weights({"a": 1}), budget_share=3))
    partition_sizes = values(
        mixed.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 600_003
    assert len(partition_sizes) > 1
