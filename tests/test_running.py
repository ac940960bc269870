import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc_nulls_last

from eventlens.operators.running import with_row_number, with_running_max
from tests.support import collect_by_key, create_df, create_session

SCHEMA = "team string, id int, score int"


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session with AQE partition coalescing disabled, so even small test data spans many partitions."""
    return create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed data: most rows belong to one team, and most of that team's rows share one score."""
    rng = random.Random(3)
    teams = rng.choices("abcde", [1, 2, 30, 1, 6], k=3_000)
    scores = [rng.choice([None, 0, 0, 0, rng.randrange(999)]) for _ in teams]
    return list(zip(teams, range(len(teams)), scores))


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_are_consecutive_in_sort_order(sliced, rows, within):
    numbered_df = with_row_number(
        create_df(sliced, SCHEMA, rows), "n", [desc_nulls_last("score"), "id"], within
    )
    sort_keys = sorted(
        (team if within else "", score is None, -(score or 0), row_id)
        for team, row_id, score in rows
    )
    expected = {
        row[-1]: n
        for _, group in groupby(sort_keys, lambda row: row[0])
        for n, row in enumerate(group, 1)
    }
    assert collect_by_key(numbered_df, "id", "n") == expected
    assert numbered_df.columns == ["n", "team", "id", "score"]


def test_running_max_carries_across_partitions(sliced, rows):
    expected = {}
    for _, group in groupby(sorted(rows), lambda row: row[0]):
        _, ids, scores = zip(*group)
        expected |= zip(
            ids,
            accumulate(scores, lambda acc, x: x if acc is None else max(acc, x or 0)),
        )
    assert (
        collect_by_key(
            with_running_max(
                create_df(sliced, SCHEMA, rows), "best", "score", ["id"], ["team"]
            ),
            "id",
            "best",
        )
        == expected
    )


def test_row_number_handles_empty_input(spark):
    assert with_row_number(create_df(spark, SCHEMA), "n", ["id"]).isEmpty()
