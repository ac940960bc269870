"""Collect row counts and metrics during a write with Spark's Observation API, avoiding an extra scan."""

import json
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, struct, to_json

from eventlens.functions.sql import Sql
from eventlens.sources.records import from_records


class RowCounter:
    """Count rows matching `condition`. Run an action on a query built from `self.rows`, then call `value()`."""

    def __init__(self, rows: DataFrame, condition: Sql = "true") -> None:
        self._counted = rows.filter(condition)
        self._observation = Observation()
        self.rows = rows.observe(self._observation, expr(f"count_if({condition}) AS n"))

    def value(self) -> int:
        try:
            return self._observation.get["n"]
        except (KeyError, Py4JJavaError):
            # Spark reports no metrics for a pruned plan branch, such as one joined to an empty table.
            return self._counted.count()


class WriteMetrics:
    """Collect aggregate metrics during a write. `build_metrics` returns named aggregate columns for a DataFrame.

    Metrics are exact if no shuffle follows `watch`: Spark counts each task in a job's final stage once, even if retried.
    """

    def __init__(self, build_metrics: Callable[[DataFrame], Sequence[Column]]) -> None:
        self._measures = build_metrics
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(
            self._observation, to_json(struct(*self._measures(rows))).alias("totals")
        )

    def of(self, written_rows: DataFrame) -> DataFrame:
        """Return the metrics as one row, scanning `written_rows` only if observed metrics are unavailable."""
        fallback_metrics = written_rows.agg(*self._measures(written_rows))
        try:
            observed_metrics = json.loads(self._observation.get["totals"])
        except (KeyError, Py4JJavaError):
            return fallback_metrics
        return from_records(
            written_rows.sparkSession,
            [observed_metrics],
            ", ".join(field.simpleString() for field in fallback_metrics.schema),
        )
