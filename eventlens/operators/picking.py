"""Deduplication and top-N selection per key. Rows are reduced map-side, so a hot key cannot overload one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from eventlens.functions.sql import Sql, columns

Order = Sequence[Column | str]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sql = "seq") -> DataFrame:
    """Deduplicate by key, keeping the entire row with the lowest `order_by`, nulls included. Null keys compare equal."""
    return _keep_one_per_key("min_by", df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sql = "seq") -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest `order_by`, nulls included. Null keys compare equal."""
    return _keep_one_per_key("max_by", df, keys, order_by)


def _keep_one_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sql
) -> DataFrame:
    # Aggregating each column separately lets Spark hash-aggregate numeric rows; a struct would force a sort.
    aggs = (
        f"{agg_func}({name}, {order_by}) AS {name}"
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*columns(*aggs)).selectExpr(*df.columns)


def top_n(
    df: DataFrame, n: int, order_by: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows by `order_by`, overall or per `partition_by` group, with a 1-based `position`.

    In both cases each task emits only its local top rows, because Spark pushes down the row number filter.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.select(position.alias("position"), "*").filter(f"position <= {n}")


def filter_by_symbols(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the rows whose symbol is in `allowlist`, or all rows if it is empty."""
    return df if allowlist.isEmpty() else df.join(allowlist, "symbol", "left_semi")
