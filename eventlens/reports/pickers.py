"""Options for the dashboard's filters and pickers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from eventlens.sources.scratch import materialize


def get_distinct_values(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct non-null values of each named single-column source as strings, with a count per `kind`."""
    values_per_source = (
        df.toDF("value")
        .distinct()
        .select(lit(kind).alias("kind"), col("value").cast("string"))
        for kind, df in sources.items()
    )
    distinct_values = materialize(reduce(DataFrame.union, values_per_source).dropna())
    # Safe to broadcast: one row per source. A window would shuffle all live symbols into a single partition.
    kind_counts = distinct_values.groupBy("kind").agg(count("*").alias("kind_count"))
    return distinct_values.join(broadcast(kind_counts), "kind")
