import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm.collocations import (
    count_batch,
    count_ngrams,
    mine_collocations,
    score_phrases,
)
from eventlens.llm.fm_index import BREAK, BidirectionalIndex, PhraseIntervals
from eventlens.llm.packed_counts import sum_across_shards
from eventlens.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_df,
    collect_records,
    run_sql,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(13)
    parts = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "x\xa0y",
        "new york",
        "new york city",
        "la la la la",
        ".",
        ",",
        "\t",
        "\r",
        "c!d",
    ]
    langs = ["en", "en", None, "und", "", "two words\n"]
    rows = [
        (n, " ".join(rng.choices(parts, k=n % 60)), rng.choice(langs))
        for n in range(300)
    ]
    return [*rows, *rows[:20], *EDGE_CASE_ROWS]


def count_all_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(max_words + 1):
                starts = range(len(words) - max(1, length) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start : start + length])
                    for start in starts
                )
    return counts


def expected_top_phrases(counts: Counter, min_count: int, top: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), count in candidates.items()
        for subphrase in (
            (lang, *words[start:end])
            for start in range(len(words))
            for end in range(len(words) + 1)
        )
        if len(subphrase) <= len(words) and 2 * count >= counts[subphrase]
    }
    scored = []
    for (lang, *words), count in candidates.items():
        split_counts = [
            (counts[lang, *words[:split]], counts[lang, *words[split:]])
            for split in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * count**2 // (pair[0] * pair[1])
        )
        if (lang, *words) not in subsumed:
            scored.append(
                (
                    lang,
                    -(10**6 * count**2 // (left * right)),
                    -count,
                    " ".join(words).encode(),
                    left,
                    right,
                )
            )
    ranks, ranked = Counter(), []
    for lang, score, count, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left,
                right,
                counts[lang,],
                -score,
            )
        )
    return [row for row in ranked if row[1] <= top]


def collect_phrases(phrases: PhraseIntervals) -> dict[tuple, tuple]:
    intervals = dict(
        zip(
            zip(*(column.tolist() for column in phrases.words)),
            zip(*(row.tolist() for row in phrases[1:])),
        )
    )
    assert len(intervals) == len(phrases.counts)
    return intervals


@pytest.mark.parametrize(
    "spread", [1, 400_000_000], ids=["small ids", "ids that overflow a sort key"]
)
def test_left_and_right_extensions_match_suffix_array_intervals(spread):
    ids = [*(np.random.default_rng(0).integers(0, 5, 400) * spread).tolist(), BREAK]
    forward, backward = (
        sorted(tuple(text[n:] + text[:n]) for n in range(len(ids)))
        for text in (ids, ids[::-1])
    )
    index = BidirectionalIndex(np.array(ids, np.int32), 5)
    levels = list(index.ngrams())
    for length, (shorter, phrases) in enumerate(zip(levels, levels[1:]), 2):
        prefixes, suffixes = [row[:length] for row in forward], [
            row[:length][::-1] for row in backward
        ]
        expected = {
            key: (prefixes.count(key), prefixes.index(key), suffixes.index(key))
            for key in prefixes
            if BREAK not in key
        }
        assert (
            collect_phrases(phrases)
            == collect_phrases(index.extend_left(shorter))
            == collect_phrases(index.extend_right(shorter))
            == expected
        )


@pytest.mark.parametrize(
    "size", [2 << 20, 10_000], ids=["whole texts", "a long text in stretches"]
)
def test_ngram_counts_are_independent_of_sharding(spark, size):
    ngrams = count_ngrams(
        make_documents(spark, make_corpus()).repartition(11),
        max_words=4,
        min_count=3,
        shard_bytes=size,
    )
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, *words), n in count_all_ngrams(make_corpus(), 4).items()
        if n >= 3
    ]
    assert sort_rows(ngrams.collect()) == sort_rows(expected)


@pytest.mark.parametrize("max_words", [1, 3, 4])
@pytest.mark.parametrize("size", [1, 7, 50])
def test_long_text_is_chunked_without_losing_ngrams(max_words, size):
    texts = [row[1] for row in make_corpus()[50:55]]
    texts += ["la " * 60, "a" + " " * 120 + "b\t\tc", "x" * 120 + " y", "." * 60, ""]
    batch = pa.record_batch(
        {"lang": [b"en"] * len(texts), "text": [text.encode() for text in texts]}
    )
    actual = Counter()
    for shard in count_batch(batch, max_words, size):
        counts = {
            tuple(row["key"].decode().split(" ")): row["count"]
            for row in shard.to_pylist()
        }
        assert counts["en",] <= size // 2 + max_words
        actual.update(counts)
    assert actual == count_all_ngrams([(0, text, "en") for text in texts], max_words)


def test_multi_stage_shuffle_matches_single_stage_sums(spark):
    shards = (
        make_documents(spark, make_corpus()[:300])
        .selectExpr("binary('en') AS lang", "binary(text) AS text")
        .repartition(7)
    )
    count_fn = partial(count_batch, max_words=3, shard_bytes=200)
    single_stage, multi_stage = (
        sum_across_shards(shards, count_fn, 20, 2, fan_out) for fan_out in (20, 3)
    )
    assert (
        collect_by_key(multi_stage, "key", "count")
        == collect_by_key(single_stage, "key", "count")
        != {}
    )


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 10, 2000), (4, 4, 25)])
def test_collocations_match_brute_force(spark, max_words, min_count, top):
    collocations = mine_collocations(
        make_documents(spark, make_corpus()),
        max_words=max_words,
        min_count=min_count,
        top=top,
    )
    expected = expected_top_phrases(
        count_all_ngrams(make_corpus(), max_words), min_count, top
    )
    assert sort_rows(
        collocations.drop("left_extension", "right_extension").collect()
    ) == sort_rows(expected)


def test_drops_subphrase_when_an_extension_reaches_half_its_count(spark):
    texts = ["new york city"] * 10 + ["new york"] * 11 + ["york city"] * 10
    collocations = mine_collocations(make_documents(spark, enumerate(texts)))
    assert collect_by_key(
        collocations, "phrase", "count", "left_extension", "right_extension"
    ) == {
        "new york": (21, 0, 10),
        "new york city": (10, 0, 0),
    }


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    large_count = 3 * 10**15
    counts = [
        ("en", "a", 1, large_count),
        ("en", "b", 1, large_count + 1),
        ("en", "a b", 2, large_count),
    ]
    ngrams = create_df(
        spark, "lang string, phrase string, length int, count bigint", counts
    )
    assert collect_by_key(score_phrases(ngrams), "phrase", "score") == {"a b": 999_999}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    assert mine_collocations(make_documents(spark, rows)).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    assert_rows_equal(
        collect_records(phrase_collocations(spark, str(sf_dir))),
        run_sql(PHRASE_COLLOCATIONS_SQL, sf_dir),
    )
