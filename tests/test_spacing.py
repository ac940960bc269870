import random
from datetime import timedelta

import pytest

from eventlens.operators.spacing import throttle
from tests.support import create_df, create_session, parse_utc, values

SCHEMA = "key string, seq bigint, ts timestamp"
START = parse_utc("2026-04-15 13:30:00")
GAP = timedelta(seconds=5)


def throttle_sequentially(rows: list[tuple], gap: timedelta) -> list[tuple]:
    emitted, last_emitted_at = [], {}
    for key, seq, ts in sorted(rows):
        if key not in last_emitted_at or ts - last_emitted_at[key] >= gap:
            last_emitted_at[key] = ts
            emitted.append((key, seq, ts))
    return emitted


def generate_events() -> list[tuple]:
    """Generate keys with varied event rates and lateness, plus evenly spaced keys whose throttle chains never converge."""
    rng = random.Random(7)
    offsets_by_key = {
        f"every {step} s, late up to {lateness} s, {digits} digits": [
            round(
                index * step + rng.uniform(0, step) - lateness * rng.random() ** 8,
                digits,
            )
            for index in range(400)
        ]
        for step in (0.05, 1, 4, 6, 300)
        for lateness in (0, 3, 40, 5_000, -400)
        for digits in (0, 6)
    }
    offsets_by_key["each second"] = list(range(2_000))
    offsets_by_key["just short of the gap"] = [
        index * 4.999999 for index in range(1_000)
    ]
    offsets_by_key["backwards"] = list(range(2_000, 0, -7))
    offsets_by_key["around 1970"] = [
        index * 1.5 - START.timestamp() - 700 for index in range(1_000)
    ]
    offsets_by_key["hot"] = sorted(rng.uniform(0, 1_500) for _ in range(12_000))
    offsets_by_key["alone"] = [0]
    rows = [
        (key, index * 3 - 100, START + timedelta(seconds=offset))
        for key, offsets in offsets_by_key.items()
        for index, offset in enumerate(offsets)
    ]
    rows.append(("hot", -(2**63), START + timedelta(seconds=2)))
    rows += rng.sample(rows, 2_000)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("gap", "seconds", "passing"),
    [
        (5, [3, 6, 8, 12, 13], [3, 8, 13]),
        (300, [0, 299, 300, 599, 600], [0, 300, 600]),
        (5, [100, 0, 50, 105], [100, 105]),
    ],
)
def test_gap_is_measured_from_last_emitted_row(spark, gap, seconds, passing):
    df = create_df(
        spark,
        SCHEMA,
        [
            ("A", seq, START + timedelta(seconds=offset))
            for seq, offset in enumerate(seconds)
        ],
    )
    emitted_timestamps = values(
        throttle(df, ["key"], "ts", timedelta(seconds=gap)), "ts"
    )
    assert [(ts - START).total_seconds() for ts in emitted_timestamps] == passing


@pytest.mark.parametrize("gaps_per_block", [1, 2, 5, None])
def test_throttle_matches_sequential_result_for_any_block_size(spark, gaps_per_block):
    rows = generate_events()
    throttled_df = throttle(
        create_df(spark, SCHEMA, rows),
        ["key"],
        "ts",
        GAP,
        gaps_per_block=gaps_per_block,
    )
    assert values(throttled_df, "key", "seq", "ts") == throttle_sequentially(rows, GAP)


@pytest.mark.parametrize("max_array", [0, 100, 4_000])
def test_throttle_matches_sequential_result_for_hot_keys(spark, max_array):
    uncoalesced_spark = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = generate_events()
    throttled_df = throttle(
        create_df(uncoalesced_spark, SCHEMA, rows),
        ["key"],
        "ts",
        GAP,
        max_array=max_array,
    )
    assert values(throttled_df, "key", "seq", "ts") == throttle_sequentially(rows, GAP)


@pytest.mark.parametrize(
    ("count", "step_micros"),
    [(600_000, 100), (400_000, 4_000_000)],
    ids=["burst", "no pause"],
)
def test_hot_key_is_distributed_across_partitions(spark, count, step_micros):
    uncoalesced_spark = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    uncoalesced_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = uncoalesced_spark.range(count).selectExpr(
        "'A' AS key", "id AS seq", f"timestamp_micros(id * {step_micros}) AS ts"
    )
    throttled_df = throttle(df, ["key"], "ts", GAP).selectExpr(
        "seq", "spark_partition_id() AS task"
    )
    emitted_seqs, partition_ids = zip(*values(throttled_df, "seq", "task"), strict=True)
    assert list(emitted_seqs) == list(range(0, count, -(-5_000_000 // step_micros)))
    assert len(set(partition_ids)) > 2


def test_throttle_handles_empty_input(spark):
    assert throttle(create_df(spark, SCHEMA), ["key"], "ts", GAP).isEmpty()


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        throttle(create_df(spark, SCHEMA), ["key"], "ts", timedelta(0))
