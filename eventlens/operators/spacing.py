"""Distributed throttling for ticks and alert cooldowns, without processing all of a key's rows in one task.

For each key, in arrival order, keep the first row and then every row whose timestamp is at least `gap` after
that of the last kept row. With a gap of 5, seconds 3, 6, 8, 12, 13 yield 3, 8, 13. Each decision depends on
the previous one, so neither `lag` nor a time window can express this. The work is parallelized as follows:

1. A row can be kept only if it arrived before every other row with the same or a later timestamp. For these
   *candidates*, event-time order matches arrival order, so a key can be partitioned into time blocks.
2. The chain of kept rows enters a block at one of its first few candidates, and that entry determines the exit.
   Each block precomputes its entry-to-exit *transitions* for all possible entries.
3. Transitions serve as the candidates of a wider parent block, so step 2 repeats until each key has one block.
4. From the top down, each block resolves its part of the chain, which gives the entry points of its child blocks.

Blocks are stored as arrays, so timestamps are first counted per gap-sized bucket, and denser data gets narrower
blocks. Only hot keys, where a single bucket is too large for an array, fall back to pointer doubling, which needs
several joins but no in-memory arrays. Both strategies are exact.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from eventlens.functions.sql import Sql, columns, let
from eventlens.operators.running import with_running_max
from eventlens.sources.scratch import materialize

# Target block size as a fraction of the maximum array size, so that a burst is spread across many tasks.
_TYPICAL_FILL_RATIO = 1 / 8


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *,
    gaps_per_block: int | None = None,
    max_array: int = 1_000_000,
) -> DataFrame:
    """Keep rows at least `gap` apart per key, in arrival order (`seq`), and return their `keys`, `seq` and `time_col`.

    These columns must not be null, and rows are deduplicated on them. `gaps_per_block` and `max_array` only affect
    how the work is partitioned, never the result.
    """
    if gap <= timedelta(0):
        raise ValueError("gap must be positive")
    keys, gap_micros = list(keys), gap // timedelta(microseconds=1)
    events = materialize(
        df.groupBy(*keys, *columns(f"unix_micros({time_col}) AS at")).agg(
            *columns("min(seq) AS seq")
        )
    )
    bucket_counts = events.groupBy(
        *keys, *columns(f"at - pmod(at, {gap_micros}) AS start")
    ).count()
    is_hot_key = f"density > {max_array // 2}"
    key_stats = bucket_counts.groupBy(keys).agg(
        *columns(
            "max(count) AS density",
            "sum(count) AS size",
            "min(start) AS first",
            "max(start) AS last",
        )
    )
    stats = key_stats.selectExpr(
        f"any({is_hot_key}) AS overflows",
        *(
            f"coalesce(max({name}) FILTER (WHERE NOT {is_hot_key}), 0) AS {name}"
            for name in ("density", "size")
        ),
        "coalesce(min(first), 0) AS origin",
        f"coalesce((max(last) - min(first)) div {gap_micros}, 0) AS last_gap",
    ).first()

    def throttle_by_blocks(regular_events: DataFrame) -> DataFrame:
        # A block has at most one more transition than a bucket has candidates, so one fan-in bounds arrays at all levels.
        target_size = int(max_array * _TYPICAL_FILL_RATIO)
        fan_in = max(2, target_size // (stats.density + 1))
        n_gaps = gaps_per_block or (
            fan_in if stats.size > target_size else stats.last_gap + 1
        )
        blocks = _build_candidate_blocks(
            regular_events.withColumn("at", col("at") - stats.origin),
            keys,
            n_gaps * gap_micros,
        )
        if stats.last_gap >= n_gaps:
            blocks = _drop_late_candidates(materialize(blocks), keys)
        chain = _resolve_chain(blocks, keys, gap_micros, n_gaps, stats.last_gap, fan_in)
        return chain.selectExpr(*keys, "id AS seq", f"entry + {stats.origin} AS at")

    if stats.overflows:
        hot_keys = materialize(key_stats.filter(is_hot_key).select(keys))
        hot_key_result = _throttle_by_pointer_doubling(
            events.join(hot_keys, keys, "left_semi"), keys, gap_micros
        )
        throttled = throttle_by_blocks(
            events.join(hot_keys, keys, "left_anti")
        ).unionByName(hot_key_result)
    else:
        throttled = throttle_by_blocks(events)
    return throttled.selectExpr(*keys, "seq", f"timestamp_micros(at) AS {time_col}")


def _build_candidate_blocks(
    events: DataFrame, keys: list[str], block_width: int
) -> DataFrame:
    """Return one row per key and `block`, with the sorted block-local candidates as `items` and their `seq` as `id`."""
    suffix_window = f"PARTITION BY {', '.join(keys)}, block ORDER BY at DESC ROWS UNBOUNDED PRECEDING"
    candidates = (
        events.selectExpr("*", f"at div {block_width} AS block")
        .selectExpr("*", f"min(seq) OVER ({suffix_window}) AS first_from_here")
        .filter("seq = first_from_here")
    )
    return _collect_block_items(
        candidates.selectExpr(*keys, "block", "at AS entry", "at AS exit", "seq AS id"),
        keys,
    )


def _collect_block_items(items: DataFrame, keys: list[str]) -> DataFrame:
    return items.groupBy(*keys, "block").agg(
        *columns("sort_array(collect_list(struct(entry, exit, id))) AS items")
    )


def _drop_late_candidates(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Drop candidates that arrived after the first row of any later block."""
    later_blocks_window = f"PARTITION BY {', '.join(keys)} ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cutoffs = blocks.selectExpr(
        *keys, "block", f"min(items.id[0]) OVER ({later_blocks_window}) AS overtaken_at"
    )
    return (
        blocks.join(cutoffs, [*keys, "block"])
        .filter("overtaken_at IS NULL OR items[0].id <= overtaken_at")
        .selectExpr(
            *keys,
            "block",
            "filter(items, item -> overtaken_at IS NULL OR item.id <= overtaken_at) AS items",
        )
    )


def _resolve_chain(
    blocks: DataFrame,
    keys: list[str],
    gap: int,
    n_gaps: int,
    last_gap: int,
    fan_in: int,
) -> DataFrame:
    """Return the `id`, `entry` and `ready` time of each item on the chain. Each block spans `n_gaps` gaps.

    `ready` is the end of the previous cooldown. The chain selects the first item whose entry is at or after that
    time, and the next cooldown ends one gap after the item's exit.
    """
    blocks = blocks.selectExpr("*", f"{_next_index_expr(gap)} AS hops")
    if last_gap < n_gaps:
        visited_blocks = blocks.selectExpr("*", "0L AS ready")
    else:
        blocks = materialize(blocks)
        transitions = _block_transitions_expr(f"block * {n_gaps * gap} + {gap}")
        parent_blocks = _collect_block_items(
            blocks.selectExpr(
                *keys, f"block div {fan_in} AS block", f"inline({transitions})"
            ),
            keys,
        )
        parent_chain = _resolve_chain(
            parent_blocks, keys, gap, n_gaps * fan_in, last_gap, fan_in
        )
        visited_blocks = blocks.join(
            parent_chain.selectExpr(*keys, "id AS block", "ready"), [*keys, "block"]
        )
    cooldown_end = f"if(step = 0, ready, items[path[step - 1]].exit + {gap})"
    steps = f"transform(path, (i, step) -> struct(items[i].id AS id, items[i].entry AS entry, {cooldown_end} AS ready))"
    start_index = "size(filter(items.entry, entry -> entry < ready))"
    return visited_blocks.selectExpr(
        *keys, f"inline({let('path', _path(start_index), steps)})"
    )


def _next_index_expr(gap: int) -> Sql:
    """Build an expression for each item's successor index, or the item count if it has no successor in the block.

    Cooldown ends and entry times are sorted together. The n-th cooldown end (0-based) is preceded by n others, so
    its position minus n is the number of earlier entries, which is the successor index. Cooldown ends are tagged
    with their item's negative index so that they sort before equal entry times.
    """
    cooldown_ends = f"transform(items, (item, i) -> struct(item.exit + {gap} AS at, i - size(items) AS owner))"
    sorted_times = f"sort_array(concat({cooldown_ends}, transform(items, item -> struct(item.entry AS at, 0 AS owner))))"
    positions = f"filter(transform({sorted_times}, (t, place) -> struct(t.owner AS owner, place AS place)), t -> t.owner < 0)"
    return f"sort_array(transform({positions}, (t, n) -> struct(t.owner AS owner, t.place - n AS hop))).hop"


def _path(start_index: Sql) -> Sql:
    """Build an expression for the indices visited by following `hops` from `start_index`, using pointer doubling."""
    in_bounds = "i -> i < size(hops)"
    return f"""aggregate(
        sequence(0, int(log2(size(hops)))),
        named_struct('path', filter(array({start_index}), {in_bounds}), 'jumps', hops),
        (known, turn) -> if(size(known.path) < shiftleft(1, turn), known, named_struct(
            'path', concat(known.path, filter(transform(known.path, i -> known.jumps[i]), {in_bounds})),
            'jumps', transform(known.jumps, i -> coalesce(get(known.jumps, i), i))))).path"""


def _block_transitions_expr(end_of_first_gap: Sql) -> Sql:
    """Build an expression for a block's transitions, as items of its parent block.

    A chain whose cooldown ends by `entry` leaves the block at `exit`.
    """
    exit_indices = """aggregate(
        sequence(0, int(log2(size(hops)))),
        transform(hops, (hop, i) -> if(hop < size(hops), hop, i)),
        (jumps, turn) -> if(forall(jumps, i -> hops[i] = size(hops)), jumps, transform(jumps, i -> jumps[i])))"""
    # A carried-over cooldown ends within the block's first gap, so the entry is in that gap or is the first item after it.
    n_entries = f"size(filter(items.entry, entry -> entry < {end_of_first_gap})) + 1"
    # Deduplicate consecutive entries with the same exit, keeping the last.
    transitions = """array_compact(transform(ends, (final, i) -> CASE WHEN final IS DISTINCT FROM get(ends, i + 1)
        THEN struct(items[i].entry AS entry, items[final].exit AS exit, block AS id) END))"""
    return let("ends", f"slice({exit_indices}, 1, {n_entries})", transitions)


def _throttle_by_pointer_doubling(
    events: DataFrame, keys: list[str], gap: int
) -> DataFrame:
    """Return the `seq` and `at` of the kept events. Each iteration doubles the resolved prefix and the jump distance."""
    event_keys = [*keys, "at"]
    events = materialize(events)
    jumps = materialize(_find_successors(events, keys, gap))
    visited = events.groupBy(keys).agg(*columns("min(struct(seq, at)).at AS at"))
    while not jumps.isEmpty():
        visited = materialize(
            visited.union(jumps.join(visited, event_keys, "left_semi").drop("at"))
        )
        # Prune unreachable events. Chains merge, so fewer remain after each iteration.
        candidate_jumps = jumps.join(
            visited.union(jumps.drop("at")).distinct(), event_keys, "left_semi"
        )
        next_jumps = jumps.selectExpr(*keys, "at AS target", "target AS further")
        jumps = materialize(
            candidate_jumps.join(next_jumps, [*keys, "target"]).selectExpr(
                *event_keys, "further AS target"
            )
        )
    return events.join(visited, event_keys, "left_semi")


def _find_successors(events: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Map each timestamp `at` to its successor `target`: the earliest arrival among events at least `gap` later."""
    # Bitwise NOT reverses the sort order, so the running maximum finds the earliest arrival.
    candidates = events.selectExpr(
        *keys, "at", "struct(~seq AS seq, ~at AS at) AS offer", "NULL AS asked_by"
    )
    probes = events.selectExpr(*keys, f"at + {gap}", "NULL", "at")
    matches = with_running_max(
        candidates.union(probes), "best", "offer", [desc("at"), "asked_by"], keys
    )
    return matches.selectExpr(*keys, "asked_by AS at", "~best.at AS target").dropna()
