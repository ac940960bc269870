"""Data-quality rules.

All rules for a table are evaluated in one query. Row-level rules are aggregates over a shared scan, and rules
that need their own shuffle run as scalar subqueries. The shared scan can be avoided by collecting `row_measures`
while the table is written.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.types import ArrayType, StringType, TimestampType

from eventlens.functions.sql import Sql, columns, literal
from eventlens.functions.times import age_in_days, parse_date_or_timestamp

INFO = "INFO"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timeZone', 'UTC')"


class Rule(ABC):
    """A data-quality check on the column or key named by `field`."""

    name: ClassVar[str]
    # Severity reported for an empty table; None omits the result.
    when_empty: ClassVar[str | None] = None
    # Whether `measure` is a grouping subquery rather than a row-level aggregate.
    needs_shuffle: ClassVar[bool] = False
    field: str

    @abstractmethod
    def measure(self, rows: DataFrame) -> Column:
        """Return an aggregate over `rows` that produces a struct of the rule's metrics."""

    @abstractmethod
    def grade(self, metrics: Sql) -> Sql:
        """Return SQL for the severity given `metrics` and the `total` row count; null if the rule does not apply."""

    @abstractmethod
    def describe(self, metrics: Sql) -> Sql:
        """Return SQL for a human-readable result message."""


@dataclass(frozen=True)
class CompletenessRule(Rule):
    """Check for nulls, empty strings and empty arrays: a warning up to `tolerated_pct`, and critical above it."""

    name = "completeness"
    when_empty = CRITICAL
    field: str
    tolerated_pct: float = 5

    def measure(self, rows: DataFrame) -> Column:
        empty_value = {StringType: "''", ArrayType: "array()"}.get(
            type(rows.schema[self.field].dataType), "NULL"
        )
        return expr(
            f"struct(count_if({self.field} IS NULL OR {self.field} = {empty_value}) AS missing)"
        )

    def grade(self, metrics: Sql) -> Sql:
        exceeds_tolerance = (
            f"{metrics}.missing * 100 > total * {literal(self.tolerated_pct)}"
        )
        return f"CASE WHEN {metrics}.missing = 0 THEN '{INFO}' WHEN {exceeds_tolerance} THEN '{CRITICAL}' ELSE '{WARNING}' END"

    def describe(self, metrics: Sql) -> Sql:
        return f"format_string('missing in %d of %d rows', {metrics}.missing, total)"


@dataclass(frozen=True)
class UniquenessRule(Rule):
    """Report duplicate keys as critical. Specify a composite key as 'a+b'. Nulls compare equal."""

    name = "uniqueness"
    needs_shuffle = True
    field: str

    def measure(self, rows: DataFrame) -> Column:
        keys = self.field.split("+")
        duplicates = (
            rows.groupBy(keys).agg(*columns("count(*) AS _rows")).filter("_rows > 1")
        )
        example = f"to_json(struct({', '.join(keys)}, _rows AS rows), {_JSON_OPTIONS})"
        counts = (
            "count(*) AS duplicate_groups, coalesce(sum(_rows - 1), 0) AS surplus_rows"
        )
        return _build_summary_subquery(duplicates, counts, example, examples=3)

    def grade(self, metrics: Sql) -> Sql:
        return f"if({metrics}.duplicate_groups = 0, '{INFO}', '{CRITICAL}')"

    def describe(self, metrics: Sql) -> Sql:
        return f"format_string('%d keys repeat, in %d surplus rows', {metrics}.duplicate_groups, {metrics}.surplus_rows)"


@dataclass(frozen=True)
class RangeRule(Rule):
    """Warn about values outside the inclusive bounds. Nulls are skipped, and NaN is never a violation."""

    name = "validity"
    field: str
    minimum: float | None = None
    maximum: float | None = None

    def measure(self, rows: DataFrame) -> Column:
        value = self.field
        # Comparing with an unset bound yields null, which does not count as a violation.
        out_of_range = f"({value} < {literal(self.minimum)} OR {value} > {literal(self.maximum)}) AND NOT isnan({value})"
        # The minimum, maximum and approximate median give examples from three different rows without a second scan.
        percentiles = f"approx_percentile(if({out_of_range}, double({value}), NULL), array(0D, 1D, 0.5D), 100)"
        examples = f"coalesce(slice({percentiles}, 1, int(least(count_if({out_of_range}), 3))), array())"
        return expr(
            f"struct(count({value}) AS checked, count_if({out_of_range}) AS invalid, {examples} AS examples)"
        )

    def grade(self, metrics: Sql) -> Sql:
        return f"if({metrics}.invalid = 0, '{INFO}', '{WARNING}')"

    def describe(self, metrics: Sql) -> Sql:
        return f"format_string('%d of %d values are out of range', {metrics}.invalid, {metrics}.checked)"


@dataclass(frozen=True)
class FreshnessRule(Rule):
    """Warn if the latest time in a timestamp, date or string column is stale, or if no value can be parsed."""

    name = "freshness"
    field: str
    as_of: datetime
    max_age_days: int = 7

    def measure(self, rows: DataFrame) -> Column:
        is_timestamp = isinstance(rows.schema[self.field].dataType, TimestampType)
        latest = f"max({self.field if is_timestamp else parse_date_or_timestamp(f'string({self.field})')})"
        return expr(
            f"struct({latest} AS latest, {age_in_days(latest, self.as_of)} AS age_days)"
        )

    def grade(self, metrics: Sql) -> Sql:
        return f"if({metrics}.age_days <= {self.max_age_days}, '{INFO}', '{WARNING}')"

    def describe(self, metrics: Sql) -> Sql:
        return f"coalesce('the newest is ' || {metrics}.age_days || ' days old', 'no time is readable')"


@dataclass(frozen=True)
class ReferentialIntegrityRule(Rule):
    """Warn about non-null values missing from the same column of `among`. Skipped if that reference is empty."""

    name = "referential_integrity"
    needs_shuffle = True
    field: str
    among: DataFrame

    def measure(self, rows: DataFrame) -> Column:
        # Grouping the union aggregates a hot key map-side; an anti join would shuffle all its rows.
        combined = rows.selectExpr(self.field, "false AS _known").union(
            self.among.selectExpr(self.field, "true")
        )
        distinct_values = (
            combined.dropna()
            .groupBy(self.field)
            .agg(*columns("bool_or(_known) AS _known"))
        )
        counts = (
            "count_if(NOT _known) AS orphan_count, count_if(_known) AS reference_count"
        )
        return _build_summary_subquery(
            distinct_values, counts, f"if(_known, NULL, {self.field})", examples=5
        )

    def grade(self, metrics: Sql) -> Sql:
        return f"if({metrics}.reference_count = 0, NULL, if({metrics}.orphan_count = 0, '{INFO}', '{WARNING}'))"

    def describe(self, metrics: Sql) -> Sql:
        return f"format_string('%d values are not among the %d known', {metrics}.orphan_count, {metrics}.reference_count)"


def evaluate_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate rules of the same type, returning one row per rule with `field`, `total`, its metrics and `severity`."""
    result_structs = [
        f"struct({literal(rule.field)} AS field, total, {alias} AS found, "
        f"if(total = 0, {literal(rule.when_empty)}, {rule.grade(alias)}) AS severity)"
        for alias, rule in _alias_rules(rules)
    ]
    return _evaluate(rows, rules, result_structs).selectExpr(
        "field", "total", "found.*", "severity"
    )


def row_measures(rows: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    """Return aggregate expressions for the `total` row count and each row-level rule."""
    measures = (
        rule.measure(rows).alias(alias)
        for alias, rule in _alias_rules(rules)
        if not rule.needs_shuffle
    )
    return [*columns("count(*) AS total"), *measures]


def results(
    rows: DataFrame, rules: Sequence[Rule], totals: DataFrame | None = None
) -> DataFrame:
    """Evaluate rules of any type, returning one row per rule with `rule`, `severity`, `message` and JSON `details`.

    An empty table yields a single critical result. Pass `totals` to reuse precomputed `row_measures`.
    """

    def build_result_struct(
        rule_name: str, severity: Sql, message: Sql, details: Sql
    ) -> Sql:
        details_json = f"to_json({details}, {_JSON_OPTIONS})"
        return f"struct('{rule_name}' AS rule, {severity} AS severity, {message} AS message, {details_json} AS details)"

    empty_table_result = build_result_struct(
        CompletenessRule.name,
        f"if(total = 0, '{CRITICAL}', NULL)",
        "'the table has no rows'",
        "struct(total)",
    )
    result_structs = (
        build_result_struct(
            rule.name,
            f"if(total = 0, NULL, {rule.grade(alias)})",
            f"{literal(rule.field)} || ': ' || {rule.describe(alias)}",
            alias,
        )
        for alias, rule in _alias_rules(rules)
    )
    return _evaluate(rows, rules, [empty_table_result, *result_structs], totals)


def _alias_rules(rules: Sequence[Rule]) -> list[tuple[str, Rule]]:
    return [(f"found_{index}", rule) for index, rule in enumerate(rules)]


def _evaluate(
    rows: DataFrame,
    rules: Sequence[Rule],
    result_structs: Sequence[Sql],
    totals: DataFrame | None = None,
) -> DataFrame:
    subqueries = [
        rule.measure(rows).alias(alias)
        for alias, rule in _alias_rules(rules)
        if rule.needs_shuffle
    ]
    metrics = (
        rows.agg(*row_measures(rows, rules), *subqueries)
        if totals is None
        else totals.select("*", *subqueries)
    )
    return metrics.selectExpr(f"inline(array({', '.join(result_structs)}))").filter(
        "severity IS NOT NULL"
    )


def _build_summary_subquery(
    groups: DataFrame, counts: Sql, example: Sql, examples: int
) -> Column:
    """Build a scalar subquery for a struct of `counts` and the lowest non-null examples, limited per partition first."""
    ordered = groups.selectExpr("*", f"{example} AS _example").sortWithinPartitions(
        asc_nulls_last("_example")
    )
    # The low 33 bits of the ID hold the row index within the partition.
    numbered = ordered.selectExpr(
        "*", f"monotonically_increasing_id() & {2**33 - 1} AS _in_task"
    )
    lowest_examples = f"slice(sort_array(collect_list(if(_in_task < {examples}, _example, NULL))), 1, {examples})"
    return numbered.selectExpr(
        f"struct({counts}, {lowest_examples} AS examples)"
    ).scalar()
