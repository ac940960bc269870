import hashlib
import random

import pyarrow.parquet as pq
import pytest

from eventlens.llm import queries
from eventlens.llm.piece_codec import decode_ids, encode_texts
from eventlens.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows
from tests.support import (
    collect_by_key,
    create_df,
    collect_records,
    create_session,
    values,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r",
    "\t",
    "\0",
    "▁",
    "a",
    "aa",
    "-",
    "<s>",
    "<0x41>",
    "😀",
    "𐍈",
    "�",
    "é",
]


@pytest.fixture(scope="module")
def rows(model) -> list[tuple]:
    """Return documents with randomly concatenated pieces, repeated characters, and long texts with no split point."""
    rng = random.Random(1)
    pieces = [piece.strip() for piece in model.scores]
    texts = [
        "".join(rng.choice(rng.choice([pieces, EDGE_CASE_FRAGMENTS])) for _ in range(8))
        for _ in range(3_000)
    ]
    texts += [character * length for character in " a-=" for length in range(1, 140)]
    texts += ["".join(rng.choices("acgt", k=20_000)), "a" * 50_001]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_encode_decode_round_trip_matches_sentencepiece(spark, model, library, rows):
    actual = collect_records(
        encode_texts(make_documents(spark, rows), model, round_trip=True)
    )
    encodings = [(doc_id, library.encode(text or "")) for doc_id, text, *_ in rows]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encodings]
    assert sort_rows(row.values() for row in actual) == sort_rows(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    id_groups = [
        [0, 1, 2],
        range(3, 259),
        range(131, 259),
        [library.piece_to_id("▁")],
        range(259, 32_000),
    ]
    id_sequences = [
        [rng.choice(rng.choice(id_groups)) for _ in range(rng.randrange(7))]
        for _ in range(5_000)
    ]
    encoded_df = create_df(
        spark,
        "doc_id int, ids array<bigint>",
        enumerate([*id_sequences, None, [None, -1, 32_000]]),
    )
    expected = [library.decode(ids) for ids in [*id_sequences, [], [0, 0, 0]]]
    assert (
        values(decode_ids(encoded_df, model), "decoded", order=["doc_id"]) == expected
    )


@pytest.mark.parametrize("max_common", [0, 50])
def test_token_counts_match_sentencepiece_for_any_broadcast_size(
    spark, model, library, rows, max_common
):
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    actual = count_tokens(
        make_documents(spark, rows), model, max_common=max_common
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_separator_line_in_every_document_triggers_skew_join(spark, model, library):
    size_options = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    session = create_session(
        spark, {f"spark.sql.adaptive.{option}": "8k" for option in size_options}
    )
    text = "Contents " + "=" * 72
    counts = count_tokens(
        session.range(0, 20_000, 1, 4).selectExpr("id AS doc_id", f"'{text}' AS text"),
        model,
    )
    assert [row.n_tokens for row in counts.collect()] == [
        len(library.encode(text))
    ] * 20_000
    assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark, model):
    assert count_tokens(make_documents(spark), model).collect() == []
    assert decode_ids(encode_texts(make_documents(spark), model), model).collect() == []


def test_token_queries_match_sentencepiece(spark, data_root, library):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: library.encode(row["text"]) for row in docs}
    counts = collect_by_key(
        queries.token_counts(spark, str(data_dir)), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == {
        doc_id: (len(ids), len(ids) > 4096) for doc_id, ids in ids_by_doc.items()
    }
    digests = collect_by_key(
        queries.token_digests(spark, str(data_dir)),
        "doc_id",
        "ids_sha256",
        "decoded_sha256",
    )
    assert digests == {
        doc_id: (
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(library.decode(ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    }
