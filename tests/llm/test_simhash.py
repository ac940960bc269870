import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import explode, expr

from eventlens.llm.components import connected_components
from eventlens.llm.queries import near_copies
from eventlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
    build_lsh_masks,
    assign_lsh_buckets,
    find_candidate_tile_pairs,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_by_key, create_df, create_session, values

ROWS = [
    (1, "One TWO"),
    (2, "one\ntwo"),
    (3, "É b c"),
    (4, "é b c"),
    (5, generate_text(5, 3000)),
    *EDGE_CASE_ROWS,
]
ROWS += [
    (6, generate_text(5, 3000) + " end"),
    (None, generate_text(5, 3000)),
    (9007, "start " + LONG_TEXT),
]


def compute_reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in tokenize(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_close_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    fingerprints = [compute_reference_simhash(row[1]) for row in ROWS]
    roots = find_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(ROWS, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        return min(filter(None, ids), default=None)

    component_rows = find_near_duplicates(make_documents(spark, ROWS)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in component_rows
    ]
    expected = [
        (row[0], fingerprint, get_min_doc_id(fingerprint))
        for row, fingerprint in zip(ROWS, fingerprints)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_near_copies_query_matches_all_pairs_comparison(spark, data_root):
    docs = pq.read_table(data_root / "sf0.1/documents.parquet").to_pylist()
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"]) for doc in docs
    }
    ids = np.array(list(fingerprints))
    fingerprint_array = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (a, b)
        for a, fingerprint in zip(ids, fingerprint_array)
        for b in ids[np.bitwise_count(fingerprint_array ^ fingerprint) <= 3]
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(list(fingerprints), edges).items()
    }
    assert (
        collect_by_key(
            near_copies(spark, str(data_root / "sf0.1")),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = make_documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [
        None,
        1,
        3,
        4,
        5,
        9001,
        9004,
        9004,
        9006,
    ]


@pytest.mark.parametrize(
    ("radius", "tile_size", "shelf_size"),
    [(3, 16, 10_000), (3, 4, 50), (3, 4096, 1), (5, 8, 20)],
)
def test_components_are_independent_of_tile_and_bucket_size(
    spark, radius, tile_size, shelf_size
):
    rng = random.Random(radius)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, radius, radius + 1]))
        )
        unsigned.append(rng.choice(unsigned) ^ flip_mask)
    fingerprints = np.array(sorted(set(unsigned)), np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        radius,
        tile_size,
        shelf_size,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, radius)
    )


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_fingerprints_within_radius_match_under_at_least_one_lsh_mask(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(build_lsh_masks(radius), np.uint64)
    assert (differences[:, None] & masks == 0).any(axis=1).all()


def test_lsh_bucket_count_scales_to_hundreds_of_billions_of_fingerprints(spark):
    flipped_expr = "xxhash64(id) ^ shiftleft(1L, id % 64) ^ shiftleft(1L, id % 61) ^ shiftleft(1L, id % 59)"
    original_buckets, flipped_buckets = (
        assign_lsh_buckets(expr(fingerprint), 3, 10**7)
        for fingerprint in ("xxhash64(id)", flipped_expr)
    )
    bucketed_df = spark.range(50_000).select(
        original_buckets.alias("own"), flipped_buckets.alias("close")
    )
    assert bucketed_df.filter("NOT arrays_overlap(own, close)").isEmpty()
    assert bucketed_df.select(explode("own")).distinct().count() > 490_000


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    fingerprints = create_df(
        spark, "fingerprint bigint", [[0b1], [0b1111], [0b11111111]]
    )
    pairs = find_candidate_tile_pairs(
        fingerprints, radius=3, tile_size=10, shelf_size=10
    )
    assert values(pairs.distinct(), "left", "right") == [
        ([1], [1]),
        ([1], [15]),
        ([15], [15]),
        ([255], [255]),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark)).collect() == []


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 3_000)),
        (7_000, 7_000),
    ]
    roots = dict(
        connected_components(create_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1_001, 3_000), 5_000], 1_000
    )


def test_connected_components_handles_edges_split_across_arrow_batches(spark):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    rng = random.Random(3)
    edges = [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(500)]
    edges += [(2**63 - 1, leaf) for leaf in range(1_000, 1_100)]
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    actual = connected_components(
        create_df(session, "a bigint, b bigint", [*edges, *edges[:50], (None, 1)])
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )
