import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from eventlens.llm.bloom import find_colliding_cells, split_by_uniqueness
from eventlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from eventlens.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    sum_shuffle_metric,
    tokenize,
)
from tests.support import assert_rows_equal, collect_records, values

ROWS = [
    (5, "a b"),
    (3, "ab"),
    (4, "a\tb"),
    (None, "a\nb"),
    (6, "A b"),
    (7, "a b"),
    *EDGE_CASE_ROWS,
]


def test_duplicate_groups_match_brute_force(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[hashlib.sha256("".join(tokenize(text)).encode()).hexdigest()].append(
            (doc_id, text or "")
        )
    expected = []
    for digest, members in groups.items():
        canonical = min(
            members, key=lambda member: (-len(member[1]), member[0] is None, member[0])
        )
        expected += [
            (member[0], canonical[0], len(members), member == canonical, digest)
            for member in members
        ]
    assert sort_rows(
        find_exact_duplicates(make_documents(spark, ROWS)).drop("identity").collect()
    ) == sort_rows(expected)


def test_keeps_one_complete_row_per_group(spark):
    docs = make_documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "identity") == [
        (n, "mine") for n in (None, 4, 6, 7, 9003, 9004, 9004, 9006)
    ]


@pytest.mark.parametrize("max_bytes", [1 << 20, 1], ids=["one shard", "ten shards"])
def test_candidates_include_all_duplicates_and_few_false_positives(spark, max_bytes):
    df = spark.range(100_000).selectExpr("if(id < 40000, id div 2, id) AS key")
    unique, candidates = split_by_uniqueness(df, col("key"), max_bytes)
    n_unique, min_key = unique.selectExpr("count(*)", "min(key)").first()
    assert min_key >= 40_000
    assert candidates.count() == 100_000 - n_unique <= 40_500


@pytest.mark.parametrize(
    ("key", "repeated"),
    [("id", []), ("if(id % 3 = 0 OR id = 199999, id % 3, id)", [0, 1])],
)
def test_first_pass_shuffles_filters_instead_of_rows(spark, key, repeated):
    collisions = find_colliding_cells(
        spark.range(0, 200_000, 1, 8), expr(f"{key} * 1000")
    )
    assert sum_shuffle_metric(collisions, "shuffleRecordsWritten") <= 2 * 8 * 3
    assert values(collisions, "cell") == [1_000 * key for key in repeated]


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "same", lang, source) for lang in ("en", "de", None) for source in "ab"]
    first, second = (
        drop_exact_duplicates(make_documents(spark, order).coalesce(1)).collect()
        for order in (rows, rows[::-1])
    )
    assert first == second
    assert len(first) == 1


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark)).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_root / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(EXACT_COPIES_SQL).to_arrow_table().to_pylist()
    assert_rows_equal(
        collect_records(exact_copies(spark, str(data_root / "sf0.01"))), expected
    )
