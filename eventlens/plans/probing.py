"""Look up a batch's timestamps in a large table using data skipping.

A batch is mostly recent, but individual rows may arrive days late. Its timestamps are therefore grouped into a few
narrow spans, so Parquet can skip the rest using page min/max statistics and, for point lookups, per-file Bloom filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from eventlens.functions.sql import Sql, columns
from eventlens.functions.times import to_utc_date
from eventlens.sources.warehouse import TableFiles

MAX_SPANS = 256


def filter_by_time_spans(
    stored: TableFiles, rows: DataFrame, max_spans: int = MAX_SPANS
) -> DataFrame:
    """Return all rows of a day-partitioned table that match a timestamp in `rows`, and possibly some nearby rows.

    The span count is capped at `max_spans` plus one per day by merging the closest spans. Merging scans more data
    but never misses a row.
    """
    time_col = stored.table.partitioning.column
    spans = compute_time_spans(rows, time_col, max_spans) if stored.folders else []

    def scan_spans(target_spans: Sequence[Row], template: str) -> DataFrame:
        days = {span.day for span in target_spans}
        predicates = [
            template.format(
                f"timestamp_micros({span.first})", f"timestamp_micros({span.last})"
            )
            for span in target_spans
        ]
        return stored.only(lambda day: day in days).rows.filter(
            _balanced_or_expr(predicates)
        )

    # Any range predicate in the OR would disable Parquet's Bloom filters, so point lookups use a separate scan.
    points, ranges = (
        [span for span in spans if (span.first == span.last) == is_point]
        for is_point in (True, False)
    )
    return scan_spans(points, f"{time_col} = {{}}").union(
        scan_spans(ranges, f"{time_col} BETWEEN {{}} AND {{}}")
    )


def compute_time_spans(rows: DataFrame, time_col: str, max_spans: int) -> list[Row]:
    """Split the timestamps in `rows` into spans at day boundaries and at the largest gaps.

    Each span has a `day` and inclusive `first` and `last` bounds in epoch microseconds.
    """
    micros_expr = f"unix_micros({time_col})"
    by_second = rows.groupBy(
        columns(
            f"{to_utc_date(time_col)} AS day", f"floor({micros_expr} / 1e6) AS second"
        )
    )
    bounds_per_second = by_second.agg(
        *columns(f"min({micros_expr}) AS first", f"max({micros_expr}) AS last")
    )
    # Window partitions are bounded: one row per second means at most 86,400 rows per day.
    day_window = "OVER (PARTITION BY day ORDER BY second)"
    candidates = bounds_per_second.selectExpr(
        "day",
        "first",
        f"lag(last) {day_window} AS last_before",
        "max(last) OVER (PARTITION BY day) AS last_of_day",
        f"second - lag(second) {day_window} AS pause",
    )
    starts_after_gaps = (
        candidates.filter("pause > 1")
        .orderBy(candidates.pause.desc(), "first")
        .limit(max_spans)
    )
    span_starts = sorted(
        candidates.filter("pause IS NULL").union(starts_after_gaps).collect()
    )
    span_ends = [*(next_start.last_before for next_start in span_starts[1:]), None]
    return [
        Row(
            day=start.day,
            first=start.first,
            last=start.last_of_day if end is None else end,
        )
        for start, end in zip(span_starts, span_ends, strict=False)
    ]


def _balanced_or_expr(predicates: Sequence[Sql]) -> Sql:
    """Combine predicates into a balanced OR tree, since a long chain would overflow the planner's stack."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else "false"
    return f"({_balanced_or_expr(predicates[: len(predicates) // 2])} OR {_balanced_or_expr(predicates[len(predicates) // 2 :])})"
