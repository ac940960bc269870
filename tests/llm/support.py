"""Test helpers and small corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.llm.corpus import SCHEMAS, WORD_PATTERN
from tests.support import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity document key row size kept score copies count text_hash digest fingerprint ids spans stratum words "
    "toxic quality votes draw _page _bitmap _hash _cell _tags a.b"
).split()

_SYLLABLES = "ba ce di fo gu han jer kil mon nut pa re si to vu wen".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


LONG_TEXT = generate_text(0, 150_000)

# Nulls in every column, blank texts, unusual whitespace, a duplicate row, a duplicate ID and a very long text.
EDGE_CASE_ROWS = [
    (9001, None, "en", "a"),
    (9002, "", None, "a"),
    (9003, " \t\r\n", "en", None),
    (9004, "Twice over 𝒜 É\x0bx", "en", "b"),
    (9004, "Twice over 𝒜 É\x0bx", "en", "b"),
    (9004, generate_text(9004), "en", "b"),
    (None, generate_text(9005), None, None),
    (9006, LONG_TEXT, "en", "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a documents DataFrame from (ID, text, language, source) rows, and add all `CONFLICTING_COLUMNS`."""
    return create_df(spark, SCHEMAS["documents"], rows).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute `df` and sum a Spark metric over all shuffles in its physical plan."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
