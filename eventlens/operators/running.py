"""Skew-tolerant row numbers and running aggregates.

A regular window processes each group, or the whole table, in a single task. These operators instead range-partition
the sorted rows into evenly sized partitions. Each partition is processed independently, and values carried over from
preceding partitions come from a summary with one row per group and partition. Grouping columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from eventlens.functions.sql import Sql, columns
from eventlens.operators.picking import Order
from eventlens.sources.scratch import materialize


def with_row_number(
    df: DataFrame, output_col: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a consecutive, 1-based bigint row number, ordered by `order_by` within each group."""
    partitioned = _range_partition_and_sort(df, group_by, order_by)
    partition_keys = [*group_by, "_slice"]
    partition_stats = partitioned.groupBy(partition_keys).agg(
        *columns("count(*) AS _size", "min(_id) AS _first_id")
    )
    offsets = partition_stats.selectExpr(
        *partition_keys,
        f"coalesce(sum(_size) {_preceding_partitions_window(group_by)}, 0) + 1 - _first_id AS _offset",
    )
    if not group_by:
        # Safe to broadcast: there is at most one row per shuffle partition.
        offsets = broadcast(offsets)
    return partitioned.join(offsets, partition_keys).selectExpr(
        f"_id + _offset AS {output_col}", *df.columns
    )


def with_running_max(
    df: DataFrame,
    output_col: str,
    value: Sql,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running maximum of `value` through the current row, by `order_by` within each group, ignoring nulls."""
    partitioned = _range_partition_and_sort(df, group_by, order_by)
    partition_keys = [*group_by, "_slice"]
    partition_stats = partitioned.groupBy(partition_keys).agg(
        *columns(f"max({value}) AS _max")
    )
    preceding_max = partition_stats.selectExpr(
        *partition_keys,
        f"max(_max) {_preceding_partitions_window(group_by)} AS _inherited",
    )
    local_max_expr = f"max({value}) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY _id ROWS UNBOUNDED PRECEDING)"
    return partitioned.join(preceding_max, partition_keys).selectExpr(
        *df.columns, f"greatest(_inherited, {local_max_expr}) AS {output_col}"
    )


def _range_partition_and_sort(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID `_slice` and an `_id` that is consecutive within it.

    Partition boundaries are sampled, so the result is materialized to keep it consistent across reads and retries.
    """
    ordered = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    numbered = ordered.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _id"
    )
    return materialize(numbered)


def _preceding_partitions_window(group_by: Sequence[str]) -> Sql:
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    return f"OVER ({partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
