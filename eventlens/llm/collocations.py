"""Collocation mining: find word sequences that occur far more often than the frequencies of their parts predict.

Each shard of a few megabytes of text gets an `fm_index` over its word ids, which enumerates its n-grams and their
counts. Counts are summed across shards before the minimum count filter is applied, so they are exact for the corpus.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, length, lit

from eventlens.llm.batches import unflatten_bytes, flatten_bytes
from eventlens.llm.corpus import text_or_empty
from eventlens.llm.fm_index import BREAK, BidirectionalIndex
from eventlens.llm.packed_counts import sum_across_shards
from eventlens.llm.terms import mix64
from eventlens.operators.running import with_row_number
from eventlens.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Spaces delimit words. Punctuation and line breaks also delimit segments, and no phrase crosses a segment boundary.
_SPACES, _STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LETTER, _SPACE, _STOP = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(_SPACES)] = _SPACE
_BYTE_CLASSES[list(_STOPS)] = _STOP

# Sized so that one task can comfortably aggregate a bucket's n-grams.
_TEXT_BYTES_PER_BUCKET = 3 << 20


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    subsumption_pct: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return each language's `top` phrases of 2 to `max_words` words that occur at least `min_count` times.

    Returns `lang`, `rank`, `phrase`, its `count`, the `left_count` and `right_count` of its lowest-scoring split, the
    language's `n_words`, the `score`, and the counts of its most frequent one-word extensions, `left_extension` and
    `right_extension`, which are 0 if none reaches `min_count`. A phrase is dropped as a fragment if an extension
    accounts for at least `subsumption_pct` percent of its count. Ties are broken by count, then by the phrase's bytes.

    See `count_ngrams` for the handling of null, empty, very long and duplicate texts. Empty input returns no rows.
    """
    ngrams = materialize(count_ngrams(docs, text_col, lang_col, max_words, min_count))
    phrases = (
        score_phrases(ngrams)
        .join(max_extension_counts(ngrams), ["lang", "phrase"], "left")
        .fillna(0)
    )
    filtered = phrases.filter(
        f"100BD * greatest(left_extension, right_extension) < greatest(1, {subsumption_pct}BD * count)"
    )
    ranked = with_row_number(
        materialize(filtered),
        "rank",
        [desc("score"), desc("count"), "phrase"],
        ["lang"],
    )
    word_totals = ngrams.filter("length = 0").selectExpr("lang", "count AS n_words")
    metric_cols = [
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
        "left_extension",
        "right_extension",
    ]
    return (
        ranked.filter(col("rank") <= top)
        .join(word_totals, "lang")
        .select("lang", "rank", "phrase", *metric_cols)
    )


def count_ngrams(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 1,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the `count` per `lang` of each `phrase` with `length` up to `max_words` and count at least `min_count`.

    ASCII letters are lowercased, and occurrences may overlap. The empty phrase holds the total word count. Null and
    empty texts have no words, a null language becomes 'und', and duplicate rows are each counted. An index needs many
    times the memory of its text, so texts over `shard_bytes` are indexed in chunks of about that size. Chunking does
    not affect the counts.
    """
    if max_words < 1 or shard_bytes < 1:
        raise ValueError("max_words and shard_bytes must be positive")
    # Hex-encode the language so it is a safe key prefix whatever characters it contains.
    lang = F.hex(coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        lang.cast("binary").alias("lang"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _TEXT_BYTES_PER_BUCKET,
    )
    count_fn = partial(count_batch, max_words=max_words, shard_bytes=shard_bytes)
    totals = sum_across_shards(texts, count_fn, n_buckets, min_count)
    return totals.selectExpr(
        "position(' ', string(key) || ' ') AS gap", "*"
    ).selectExpr(
        "string(unhex(string(substr(key, 1, gap - 1)))) AS lang",
        "string(substr(key, gap + 1)) AS phrase",
        "length(key) - octet_length(replace(string(key), ' ')) AS length",
        "count",
    )


def score_phrases(ngrams: DataFrame) -> DataFrame:
    """Score each phrase as the minimum of `1,000,000 * count^2 / (left_count * right_count)` over its splits.

    Ties go to the first split. Words that only occur together score 1,000,000. The arithmetic is exact for counts of
    up to 16 digits.
    """
    splits = ngrams.filter("length > 1").selectExpr(
        "*", "explode(sequence(1, length - 1)) AS cut"
    )
    for side, index_expr in (("left", "cut"), ("right", "cut - length")):
        # Joining against a plain scan lets Spark split the skewed partitions caused by common words.
        parts = ngrams.selectExpr("lang", "phrase AS part", f"count AS {side}_count")
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_expr})")
        ).join(parts, ["lang", "part"])
    score = "(1000000BD * count * count) div (1BD * left_count * right_count)"
    weakest_split = expr(
        f"min(struct({score} AS score, cut, left_count, right_count)) AS weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("lang", "phrase", "count", "weakest.*")
    )


def max_extension_counts(ngrams: DataFrame) -> DataFrame:
    """Return the maximum count of a one-word extension on each side, for phrases of two or more words.

    A longer extension cannot be more frequent than the one-word extension it contains, so only these are checked.
    """
    stack_args = "substring_index(phrase, ' ', 1 - length), count, 0L, substring_index(phrase, ' ', length - 1), 0L, count"
    extensions = ngrams.filter("length > 2").selectExpr(
        "lang", f"stack(2, {stack_args}) AS (phrase, left, right)"
    )
    max_counts = (F.max(side).alias(f"{side}_extension") for side in ("left", "right"))
    return extensions.groupBy("lang", "phrase").agg(*max_counts)


def count_batch(
    batch: pa.RecordBatch, max_words: int, shard_bytes: int
) -> Iterator[pa.Table]:
    """Run `count_shard_ngrams` on all texts of up to `shard_bytes` together, then on each chunk of the longer ones."""
    is_long = pc.binary_length(batch["text"]).to_numpy() > shard_bytes
    if not is_long.all():
        yield count_shard_ngrams(batch.filter(~is_long), max_words)
    for row in batch.filter(is_long).to_pylist():
        for chunk, sign in _iter_signed_chunks(row["text"], shard_bytes, max_words - 1):
            yield _apply_count_sign(
                count_shard_ngrams(
                    pa.record_batch({"lang": [row["lang"]], "text": [chunk]}), max_words
                ),
                sign,
            )


def count_shard_ngrams(shard: pa.RecordBatch, max_words: int) -> pa.Table:
    """Return the `count` of every n-gram in a shard. Each `key` is the language and the words, joined by spaces."""
    langs = shard["lang"].dictionary_encode()
    ids, lang_by_id, vocab = _encode_word_ids(shard["text"], langs.indices.to_numpy())
    lang_hashes = _hashes(langs.dictionary)
    word_hashes = _hashes(vocab)
    n_words = np.bincount(
        lang_by_id[ids[ids != BREAK]], minlength=len(langs.dictionary)
    )
    count_tables = [
        pa.table({"key": langs.dictionary, "count": n_words, "hash": lang_hashes})
    ]
    for phrases in BidirectionalIndex(ids, max_words).ngrams():
        lang_ids = lang_by_id[phrases.words[0]]
        keys = pc.binary_join_element_wise(
            langs.dictionary.take(lang_ids), *map(vocab.take, phrases.words), b" "
        )
        hashes = lang_hashes[lang_ids]
        for word_ids in phrases.words:
            hashes = mix64(hashes + word_hashes[word_ids])
        count_tables.append(
            pa.table(
                {"key": keys, "count": phrases.counts.astype(np.int64), "hash": hashes}
            )
        )
    return pa.concat_tables(count_tables)


def _iter_signed_chunks(
    text: bytes, chunk_bytes: int, overlap_words: int
) -> Iterator[tuple[bytes, int]]:
    """Yield chunks that overlap enough to cover every phrase (+1), and the overlaps (-1) to cancel double counting."""
    letter = b"[^%s]" % (_SPACES + _STOPS)
    overlap_pattern = re.compile(
        b"%s*((?:[%s]++%s+){,%d})" % (letter, _SPACES, letter, overlap_words)
    )
    start = 0
    while start < len(text):
        overlap_start, end = overlap_pattern.match(text, start + chunk_bytes).span(1)
        yield text[start:end], 1
        if overlap_start < end:
            yield text[overlap_start:end], -1
        start = overlap_start


def _apply_count_sign(counts: pa.Table, sign: int) -> pa.Table:
    return counts.drop_columns("count").append_column(
        "count", pc.multiply(counts["count"], sign)
    )


def _encode_word_ids(
    texts: pa.Array, lang_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the texts as one id sequence with a `BREAK` after each segment, plus the language and word of each id."""
    lowered = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(lowered, "\n", ""))
    byte_classes = _BYTE_CLASSES[data]
    boundaries = np.flatnonzero(np.diff(byte_classes == _LETTER, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    words = unflatten_bytes(
        data[byte_classes == _LETTER], np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()

    # Assign ids per (language, word) pair so that all languages can share one index.
    word_langs = np.repeat(
        lang_ids.astype(np.int64), np.diff(np.searchsorted(starts, offsets))
    )
    pairs = pa.array(word_langs << 32 | words.indices.to_numpy()).dictionary_encode()
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))] = (
        True
    )
    ids = np.insert(
        pairs.indices.to_numpy() + 1, np.flatnonzero(is_segment_start), BREAK
    )
    unique_pairs = pairs.dictionary.to_numpy()
    vocab = pa.concat_arrays(
        [pa.array([b""]), words.dictionary.take(unique_pairs & 0xFFFFFFFF)]
    )
    return ids, np.append(0, unique_pairs >> 32), vocab


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )
