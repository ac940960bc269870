"""Tests for the corpus pipeline. The toxic examples use made-up insults."""

from collections import Counter

import pytest

import corpus_pipeline
from eventlens.llm.corpus import SCHEMAS
from eventlens.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import create_df, values


@pytest.fixture
def folder(spark, tmp_path):
    def write_tables(rows: list[tuple], labels: list[tuple]) -> str:
        make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        create_df(spark, SCHEMAS["labels"], labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, folder, library):
    toxic_ids = set(range(0, 200, 4))
    rows = [
        (
            n,
            generate_text(n) + " You blorty snerk." * (n in toxic_ids),
            "en",
            "bc"[n % 2],
        )
        for n in range(200)
    ]
    rows += [
        (300, generate_text(1) + "\n", "en", "b"),
        (301, generate_text(2).upper(), "en", "c"),
        *EDGE_CASE_ROWS,
    ]
    sf_dir = folder(rows, [(n, 1, int(n in toxic_ids)) for n in range(150)])

    docs, (*filters, (_, mix), (_, encode)) = (
        make_documents(spark, rows),
        corpus_pipeline.STAGES,
    )
    input_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        filters, [toxic_ids, {1, 9001, 9002, 9004}, {301}], strict=True
    ):
        counts_before = Counter(values(docs, "doc_id"))
        docs = materialize(stage(spark, docs, sf_dir))
        assert (counts_before - Counter(values(docs, "doc_id")), docs.dtypes) == (
            Counter(dropped_ids),
            input_dtypes,
        )

    mixed = materialize(mix(spark, docs, sf_dir))
    assert mixed.dtypes == input_dtypes
    assert Counter(values(mixed, "doc_id"))[300] == 3
    expected = [
        (doc_id, library.encode(text))
        for doc_id, text in values(mixed, "doc_id", "text")
    ]
    assert sort_rows(
        values(encode(spark, mixed, sf_dir), "doc_id", "ids")
    ) == sort_rows(expected)


def test_empty_tables_pass_through_every_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder([], []))
    assert (result.columns, result.collect()) == (["doc_id", "ids", "n_tokens"], [])
