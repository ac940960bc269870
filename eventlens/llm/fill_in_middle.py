"""The fill-in-the-middle transformation (Bavarian et al., 2022), used to train models for infilling.

Each text is split at two random unit boundaries, and the middle part is moved to the end. `swar` finds the boundaries
in the UTF-8 bytes of a whole Arrow batch at once, so texts are never decoded or tokenized.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from eventlens.llm import swar
from eventlens.llm.batches import Batches, unflatten_bytes, flatten_bytes, map_batches
from eventlens.llm.corpus import valid_utf8_or_empty

UNITS = {
    "line": swar.line_ends,
    "word": swar.word_ends,
    "character": swar.character_ends,
}
PLAIN, PSM, SPM = "plain", "psm", "spm"

_RESULT_SCHEMA = (
    "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
)


@dataclass(frozen=True)
class Sentinels:
    """Start markers for the three parts. They must not overlap, so concatenation cannot create a spurious marker."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        nested = any(left in right for left, right in permutations(astuple(self), 2))
        pairs = product(astuple(self), repeat=2)
        if nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError("sentinels must not be empty, hold one another or overlap")


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    rate_pct: int = 100,
    spm_pct: int = 50,
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Transform each row, returning `doc_id`, the unit count `n`, `form`, `prefix_chars`, `middle_chars` and `output`.

    About `rate_pct` percent of the texts are rearranged, `spm_pct` percent of them as suffix, prefix, middle ('spm')
    instead of prefix, suffix, middle ('psm'). All randomness derives from the SHA-256 of `seed:id`, so reruns and
    retries are deterministic. There is no shuffle, and memory grows only with the longest text, which is split like
    any other.

    Null and empty texts, and texts containing a sentinel, stay 'plain' with null lengths. Equal split points give an
    empty middle. A null id is hashed as an empty string, and invalid UTF-8 is replaced by U+FFFD. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
    seeded_hash = sha2(concat_ws("", lit(f"{seed}:"), col(id_col).cast("string")), 256)
    texts = docs.select(
        col(id_col).alias("doc_id"),
        valid_utf8_or_empty(text_col).alias("text"),
        seeded_hash.alias("draws"),
    )
    first_draw, second_draw, rate_draw, order_draw = (
        conv(substring("draws", 1 + 8 * n, 8), 16, 10).cast("bigint") for n in range(4)
    )
    is_ineligible = reduce(
        or_, map(col("text").contains, astuple(sentinels)), col("text") == ""
    )
    form = (
        when(is_ineligible | (rate_draw % 100 >= rate_pct), PLAIN)
        .when(order_draw % 100 < spm_pct, SPM)
        .otherwise(PSM)
    )
    prepared = texts.select(
        "doc_id",
        "text",
        form.alias("form"),
        first_draw.alias("first"),
        second_draw.alias("second"),
    )
    schema = StructType(
        [prepared.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return map_batches(
        prepared,
        partial(_rearrange_batches, unit=unit, sentinels=astuple(sentinels)),
        schema,
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert `fill_in_middle`, reconstructing the original text from its `output` and `form`."""

    def split_on_sentinel(text: Column, sentinel: str) -> tuple[Column, Column]:
        return substring_index(text, sentinel, 1), substring_index(text, sentinel, -1)

    def split_context(leading_sentinel: str, separator: str) -> tuple[Column, Column]:
        return split_on_sentinel(
            substr(context, lit(len(leading_sentinel) + 1)), separator
        )

    context, middle = split_on_sentinel(output, sentinels.middle)
    psm_prefix, psm_suffix = split_context(sentinels.prefix, sentinels.suffix)
    spm_suffix, spm_prefix = split_context(sentinels.suffix, sentinels.prefix)
    return (
        when(form == PSM, concat(psm_prefix, middle, psm_suffix))
        .when(form == SPM, concat(spm_prefix, middle, spm_suffix))
        .otherwise(output)
    )


def _rearrange_batches(
    batches: Batches, unit: str, sentinels: tuple[str, str, str]
) -> Batches:
    prefix_marker, suffix_marker, middle_marker = sentinels
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        words = swar.as_words(data)
        last_bytes = offsets[offsets > 0] - 1
        draws = np.column_stack([batch["first"], batch["second"]])
        n_units, part_offsets = _find_split_offsets(
            swar.RankSelectIndex(UNITS[unit](words), last_bytes), offsets, draws
        )
        prefix_chars, middle_chars = np.diff(
            swar.RankSelectIndex(swar.character_ends(words), last_bytes).rank(
                part_offsets
            )
        ).T

        parts = unflatten_bytes(data, np.append(part_offsets, len(data))).view(
            pa.string()
        )
        prefix, middle, suffix = (
            parts.take(np.arange(start, len(parts), 3)) for start in range(3)
        )
        psm = pc.binary_join_element_wise(
            prefix_marker, prefix, suffix_marker, suffix, middle_marker, middle, ""
        )
        spm = pc.binary_join_element_wise(
            suffix_marker, suffix, prefix_marker, prefix, middle_marker, middle, ""
        )
        is_plain = pc.equal(batch["form"], PLAIN)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n": n_units,
                "form": batch["form"],
                "prefix_chars": pc.if_else(is_plain, None, prefix_chars),
                "middle_chars": pc.if_else(is_plain, None, middle_chars),
                "output": pc.if_else(
                    is_plain,
                    batch["text"],
                    pc.if_else(pc.equal(batch["form"], PSM), psm, spm),
                ),
            }
        )


def _find_split_offsets(
    unit_index: swar.RankSelectIndex, offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and the starting byte offsets of its prefix, middle and suffix."""
    units_before = unit_index.rank(offsets)
    starts = offsets[:-1, None]
    n_units = np.diff(units_before)
    split_units = np.sort(draws % (n_units[:, None] + 1), axis=1)
    split_offsets = np.repeat(starts, 2, axis=1)
    split_offsets[split_units > 0] = (
        unit_index.select((units_before[:-1, None] + split_units - 1)[split_units > 0])
        + 1
    )
    return n_units, np.hstack([starts, split_offsets])
