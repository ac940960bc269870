"""Convert operational records, such as audit entries and run logs, to DataFrames."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small single-partition DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    parsed = from_json(
        lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
