"""Upsert helpers. Stored rows and updates must have the same columns and unique, non-null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.functions.sql import columns


def overwrite(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert entire rows, so nulls in `updates` overwrite stored values."""
    return stored.join(updates, list(keys), "left_anti").unionByName(updates)


def patch(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert column by column, keeping the stored value wherever the update is null."""
    merged_columns = (
        f"coalesce(updates.{name}, stored.{name}) AS {name}"
        for name in stored.columns
        if name not in keys
    )
    return (
        stored.alias("stored")
        .join(updates.alias("updates"), list(keys), "full")
        .selectExpr(*keys, *merged_columns)
    )


def get_update_ranges(
    updates: DataFrame, series_keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the minimum and maximum `time_column` in `updates` for each series, such as a symbol."""
    group_keys = columns(*(f"{name} AS span_{name}" for name in series_keys))
    return updates.groupBy(group_keys).agg(
        *columns(f"min({time_column}) AS span_start", f"max({time_column}) AS span_end")
    )


def split_by_update_ranges(
    stored: DataFrame, ranges: DataFrame, series_keys: Sequence[str], time_column: str
) -> list[DataFrame]:
    """Split stored rows into those within the ranges from `get_update_ranges` and the rest, which a merge cannot affect."""
    join_conditions = [
        *(f"{name} = span_{name}" for name in series_keys),
        f"{time_column} >= span_start",
        f"{time_column} <= span_end",
    ]
    return [
        stored.join(ranges, columns(*join_conditions), how)
        for how in ("left_semi", "left_anti")
    ]


def classify_changes(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `stored` values and a `change` type to each update: 'insert', 'update', or null if unchanged."""
    # Compare as structs for null-safe equality.
    value_struct = (
        f"struct({', '.join(name for name in updates.columns if name not in keys)})"
    )
    joined = updates.join(
        stored.selectExpr(*keys, f"{value_struct} AS stored"), list(keys), "left"
    )
    change_type = f"CASE WHEN stored IS NULL THEN 'insert' WHEN stored != {value_struct} THEN 'update' END"
    return joined.selectExpr(*updates.columns, "stored", f"{change_type} AS change")
