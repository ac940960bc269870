"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

A source's target implies a fractional copy count for each of its documents. Rounding each independently would miss
the target by a random error that grows with the source. Instead, pairs of documents randomly exchange fractional
mass until one has an integer count. Each step preserves both documents' expected copies and their total word count.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.bloom import with_candidate_tags
from eventlens.llm.corpus import WORD_PATTERN, identity, text_or_empty, uniform
from eventlens.llm.survivors import collapse_and_attach_verdict
from eventlens.operators.running import with_row_number
from eventlens.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Maximum number of copies of a row generated in a single chunk.
_REPEAT_CHUNK_SIZE = 1 << 16
# Copy counts that `apply_mix` can resolve without a shuffle. The first is a sentinel for all other cases.
_TAGS = range(-1, 4)
# Bound the retries: no amount of re-rounding can meet a target that is smaller than its source's documents.
_MAX_REPAIR_PASSES = 4


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in `weights`, defaulting to 0."""
    cases = (
        when(col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((col("place") - 1) % len(weights)).cast("int")
        numbered = with_row_number(sources, "place", [col("source").asc_nulls_last()])
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the `copies` of each document for a mix of `budget_share` times the corpus word count.

    Returns `doc_id`, `source`, `size` in words, `n_rows`, `source_size`, the source's `target`, `copies` and
    `identity`. The result depends on `seed` and `fan_in`, but not on row order or partitioning.

    Each source ends with one fractional count, which is rounded. If that document is so long that the source's
    relative error would exceed `tolerance`, the source's other documents are re-rounded to compensate, for up to
    `_MAX_REPAIR_PASSES` passes. If no documents are short enough, the error is at most half a document.

    Null is treated as a regular source. Null texts and texts with no words get zero copies. Rows with the same id,
    text and source are deduplicated into one document, counted in `n_rows`, and allowed `max_copies` per input row.
    Ids may be null. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        identity(id_col, text_col),
        col(source_col).alias("source"),
        word_count.alias("size"),
    )
    unique_docs = materialize(
        doc_sizes.groupBy("identity", "source", "size").agg(
            F.count("*").alias("n_rows")
        )
    )
    source_stats = unique_docs.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        ceil(F.count("*") / fan_in).alias("n_leaves"),
    )
    targets = with_source_targets(
        materialize(weighting(materialize(source_stats))), budget_share, max_copies
    )

    leaves = unique_docs.join(
        targets, unique_docs.source.eqNullSafe(targets.source)
    ).select(
        unique_docs["*"],
        "source_size",
        "target",
        pmod(xxhash64("identity"), "n_leaves").alias("leaf"),
    )
    n_leaves = targets.agg(F.max("n_leaves")).first()[0] or 1
    round_fn = partial(_tree_pivotal_round, n_nodes=n_leaves, fan_in=fan_in, seed=seed)
    rounded = _round_to_targets(leaves, round_fn, max_copies, tolerance)
    return rounded.selectExpr(
        "identity.doc_id",
        "source",
        "size",
        "n_rows",
        "source_size",
        "target",
        "bigint(copies) AS copies",
        "identity",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document, with all its columns, according to the `plan_mix` result for the same `docs`.

    A Bloom filter built from the plan resolves the copy count of nearly every row without a shuffle. Only ambiguous
    matches and duplicate rows are shuffled to join with the plan.
    """
    join_key = struct(identity(id_col, text_col), col(source_col).alias("source"))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    tag_expr = (
        f"int(if(n_rows = 1 AND copies <= {_TAGS[-1]}, copies, {_TAGS[0]})) AS tag"
    )
    keyed_plan = plan.selectExpr("struct(identity, source) AS key", "copies", tag_expr)
    probed = with_candidate_tags(keyed_docs, col("key"), keyed_plan, _TAGS)
    is_resolved = "size(_tags) = 1 AND get(_tags, 0) >= 0"
    local_copies = probed.filter(is_resolved).selectExpr(
        "document", "explode(array_repeat(0, _tags[0]))"
    )
    unresolved = probed.filter(f"NOT ({is_resolved})").drop("_tags")
    selected = collapse_and_attach_verdict(
        unresolved, keyed_plan.drop("tag"), "key", "copies"
    ).filter("copies > 0")
    return local_copies.select("document.*").union(
        _replicate_rows(selected, "copies", plan).select("document.*")
    )


def allocate_copies_per_row(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result to one row per input row, splitting `copies` evenly to respect the per-row cap."""
    copies_per_row = expr("(copies + repetition) div n_rows")
    return (
        _replicate_rows(plan, "n_rows", plan)
        .withColumn("copies", copies_per_row)
        .drop("n_rows", "repetition")
    )


def with_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`: its share of the budget by `weight`, capped at `max_copies` times `source_size`.

    Excess budget from capped sources is redistributed to the others by weight until none exceeds its cap.
    """
    cap = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)")))
            .cast("double")
            .alias("weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        n_capped = stats.n_full


def _replicate_rows(df: DataFrame, count_col: str, plan: DataFrame) -> DataFrame:
    """Repeat each row `count_col` times (a column from `plan`), adding a zero-based `repetition` index.

    To mitigate skew, large counts are split into chunks, and all but the first are repartitioned across the cluster.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {_REPEAT_CHUNK_SIZE})) AS start"
    )
    if not plan.filter(col(count_col) > _REPEAT_CHUNK_SIZE).isEmpty():
        repartitioned = chunks.filter("start > 0").repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        chunks = chunks.filter("start = 0").unionByName(repartitioned)
    repetition_expr = f"explode(sequence(start, least(start + {_REPEAT_CHUNK_SIZE}, {count_col}) - 1)) AS repetition"
    return chunks.selectExpr("*", repetition_expr).drop("start")


def _round_to_targets(
    docs: DataFrame,
    round_fn: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    max_copies: int,
    tolerance: float,
) -> DataFrame:
    """Add integer-valued `copies`, re-rounding sources whose relative error exceeds `tolerance`.

    `open_size` is the word count of a source's pending documents, and `open_target` is their remaining target.
    """

    def build_cost_expr(copies: str) -> str:
        """Build a SQL sort key: the word error the other documents cannot offset, then the rounding distance."""
        remaining = f"open_target - {copies} * size"
        residual_error = f"greatest(0, -({remaining}), {remaining} - {max_copies} * (open_size - size * n_rows))"
        return f"struct({residual_error} AS words, abs({copies} - copies) AS step)"

    best = f"double(if({build_cost_expr('floor(copies)')} <= {build_cost_expr('ceil(copies)')}, floor(copies), ceil(copies)))"
    expected_copies = f"if(size > 0, least(greatest(0, open_target) / open_size, {max_copies}) * n_rows, 0)"
    pending = docs.selectExpr("*", "target AS open_target", "source_size AS open_size")
    finalized = []
    for repairs_left in reversed(range(_MAX_REPAIR_PASSES + 1)):
        decided, undecided = round_fn(
            pending.withColumns({"copies": expr(expected_copies), "node": col("leaf")})
        )
        off_target = undecided.filter(
            f"abs({best} - copies) * size > {tolerance} * target"
        ).selectExpr(
            "source AS missed",
            f"open_target - {best} * size AS open_target",
            "open_size - size * n_rows AS open_size",
        )
        if not repairs_left or off_target.isEmpty():
            break
        off_target = materialize(off_target)
        join_cond = expr("source <=> missed")
        finalized += [
            undecided.withColumn("copies", expr(best)),
            decided.join(off_target, join_cond, "left_anti"),
        ]
        pending = (
            decided.drop("open_target", "open_size")
            .join(off_target, join_cond)
            .drop("missed")
        )
    return reduce(
        DataFrame.unionByName,
        [*finalized, decided, undecided.withColumn("copies", F.round("copies"))],
    )


def _tree_pivotal_round(
    undecided: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents rounded to integer `copies` and those still fractional (at most one per source).

    Each tree node processes about `fan_in` documents from one source and passes at most one to its parent.
    """
    decided = []
    while n_nodes:
        draws = {
            name: uniform(lit(f"{seed} {len(decided)} {name}"), col("identity"))
            for name in ("turn", "draw")
        }
        docs = undecided.withColumns(draws)
        rounded = materialize(
            docs.groupBy("source", "node")
            .applyInArrow(trade_fractions, docs.schema)
            .drop(*draws)
        )
        decided.append(rounded.filter("copies = floor(copies)"))
        undecided = rounded.filter("copies != floor(copies)").withColumn(
            "node", expr(f"node div {fan_in}")
        )
        n_nodes = 0 if n_nodes == 1 else -(-n_nodes // fan_in)
    return reduce(DataFrame.unionByName, decided), undecided


def trade_fractions(node: pa.Table) -> pa.Table:
    """Apply pivotal rounding to one node's documents, leaving at most one with fractional `copies`.

    Documents are processed longest first, so the one left fractional tends to be short.
    """
    node = node.sort_by([("size", "descending"), ("turn", "ascending")])
    sizes, draws, copies = (
        node[name].to_pylist() for name in ("size", "draw", "copies")
    )
    # Fractional part of each copy count, expressed in words (between 0 and the document's size).
    masses = [size * (count % 1) for size, count in zip(sizes, copies, strict=True)]
    pivot = None
    for i in range(len(node)):
        if not 0 < masses[i] < sizes[i]:
            continue
        if pivot is not None:
            masses[pivot], masses[i] = _pivotal_step(
                masses[pivot], sizes[pivot], masses[i], sizes[i], draws[i]
            )
        pivot = next(
            (j for j in (pivot, i) if j is not None and 0 < masses[j] < sizes[j]), None
        )
    rounded = [
        count // 1 + mass / (size or 1)
        for count, mass, size in zip(copies, masses, sizes, strict=True)
    ]
    return node.set_column(
        node.schema.get_field_index("copies"),
        node.field("copies"),
        pa.array(rounded, pa.float64()),
    )


def _pivotal_step(
    mass_a: float, size_a: int, mass_b: float, size_b: int, draw: float
) -> tuple[float, float]:
    """Transfer mass to one document until it reaches its size or the other reaches 0, preserving expected values."""
    total = mass_a + mass_b
    max_a = min(size_a, total)
    max_b = min(size_b, total)
    gain, loss = max_a - mass_a, max_b - mass_b
    if draw * (gain + loss) < loss:
        return max_a, total - max_a
    return total - max_b, max_b
