import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventlens.llm import swar
from eventlens.llm.fill_in_middle import UNITS, Sentinels, fill_in_middle, restore_text
from eventlens.llm.queries import INFILLING_EXAMPLES_SQL, infilling_examples
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows
from tests.support import assert_rows_equal, collect_records, run_sql

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"\S*\s+|\S+", "character": "."}


def make_varied_rows() -> list[tuple]:
    """Build random and edge-case rows. Ċ and vertical tab have a byte one bit off a line feed, to catch inexact zero-byte checks."""
    rng = random.Random(12)
    alphabet = [
        "\n",
        "\n",
        "\x0b",
        "Ċ",
        "a",
        " ",
        "é",
        "€",
        "𝒜",
        "\x00",
        "<",
        "P>",
        "\r",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(600)]
    return [
        *enumerate([*texts, "\n", "\n" * 17, "a <M> b", "<S", ""], -3),
        *EDGE_CASE_ROWS,
    ]


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, unit: str, rate_pct: int
) -> tuple:
    text = text or ""
    digest = hashlib.sha256(
        f"5:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = re.findall(PATTERNS[unit], text, re.ASCII | re.DOTALL)
    first_draw, second_draw, rate_draw, order_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or rate_draw % 100 >= rate_pct:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if order_draw % 100 < 50:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize(
    ("unit", "rate_pct"), [("line", 100), ("word", 90), ("character", 50)]
)
def test_examples_match_reference_implementation(spark, unit, rate_pct):
    rows = make_varied_rows()
    examples = fill_in_middle(
        make_documents(spark, rows), unit=unit, rate_pct=rate_pct, seed=5
    )
    assert sort_rows(examples.collect()) == sort_rows(
        reference_fill_in_middle(*row[:2], unit, rate_pct) for row in rows
    )


@pytest.mark.parametrize(
    "sentinels", [Sentinels(), Sentinels("⟦pre⟧", "⟦suf⟧", "⟦mid⟧")]
)
def test_examples_round_trip_to_original_text(spark, sentinels):
    rows = make_varied_rows()
    examples = fill_in_middle(
        make_documents(spark, rows), unit="character", sentinels=sentinels
    )
    restored = examples.select(
        "doc_id", restore_text(col("output"), col("form"), sentinels)
    )
    assert sort_rows(restored.collect()) == sort_rows(
        (row[0], row[1] or "") for row in rows
    )


def test_boundary_masks_are_exact_for_all_byte_pairs():
    data = (
        np.stack(np.divmod(np.arange(1 << 16), 256), axis=1)
        .astype(np.uint8)
        .ravel()[1:]
    )
    next_bytes = np.append(data[1:], 0)
    is_space, next_is_space = (
        np.isin(values, list(b" \t\n\x0b\x0c\r")) for values in (data, next_bytes)
    )
    expected = {
        "line": data == 10,
        "word": is_space & ~next_is_space,
        "character": next_bytes >> 6 != 0b10,
    }
    for unit, mask in expected.items():
        index = swar.RankSelectIndex(UNITS[unit](swar.as_words(data)), np.zeros(0, int))
        assert (
            index.select(np.arange(mask.sum())).tolist()
            == np.flatnonzero(mask).tolist()
        )
        assert (
            index.rank(np.arange(1, len(data) + 1)).tolist() == np.cumsum(mask).tolist()
        )


@pytest.mark.parametrize(
    "sentinels",
    [("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("##", "s", "m")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*sentinels)


def test_empty_input(spark):
    assert fill_in_middle(make_documents(spark)).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    assert_rows_equal(
        collect_records(infilling_examples(spark, str(sf_dir))),
        run_sql(INFILLING_EXAMPLES_SQL, sf_dir),
    )
