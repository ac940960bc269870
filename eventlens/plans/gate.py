"""Data quality gate that validates staged tables before they are published."""

import logging
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from eventlens.operators.quality import (
    CRITICAL,
    INFO,
    WARNING,
    Rule,
    results,
    row_measures,
)
from eventlens.plans.checks import RULES
from eventlens.sources.counting import WriteMetrics
from eventlens.sources.tables import AUDIT_LOG, Table
from eventlens.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)

_LOG_LEVELS = {INFO: logging.DEBUG, WARNING: logging.WARNING, CRITICAL: logging.ERROR}


class QualityError(RuntimeError):
    """Raised when critical findings prevent a table from being published."""

    def __init__(self, stage: str, findings: Sequence[str]) -> None:
        super().__init__(f"{stage} was not published: {'; '.join(findings)}")
        self.stage = stage


@dataclass(frozen=True)
class ValidationResult:
    """Quality check results for one staged table. Critical results block publishing; warnings do not."""

    staged: TableFiles
    results: Sequence[Row]
    checked_at: datetime

    @property
    def rows(self) -> DataFrame:
        """The rows that were checked. They remain readable for debugging even if validation failed."""
        return self.staged.rows

    @property
    def summary(self) -> dict[str, int]:
        by_severity = Counter(result.severity for result in self.results)
        counts = {
            "passed": by_severity[INFO],
            "warnings": by_severity[WARNING],
            "critical": by_severity[CRITICAL],
        }
        return counts | {"total_checks": by_severity.total()}

    @property
    def critical_findings(self) -> list[str]:
        return [
            result.message for result in self.results if result.severity == CRITICAL
        ]

    @property
    def passed(self) -> bool:
        return not self.critical_findings

    def require(self) -> None:
        """Raise `QualityError` if the table failed validation."""
        if not self.passed:
            raise QualityError(self.staged.table.name, self.critical_findings)


class QualityGate:
    """Validates the tables of one run and records each result in the warehouse audit log under the run ID."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._checked: dict[TableFiles, ValidationResult] = {}

    def stage(
        self,
        table: Table,
        df: DataFrame,
        rules: Sequence[Rule] | None = None,
        *,
        rearrange: bool = True,
    ) -> TableFiles:
        """Stage `df` and validate it against `rules` (default: the table's rules), caching the result for `check`.

        Row-level metrics are collected during the write, so only key-based rules need to re-read the files.
        """
        rules = RULES.get(table) if rules is None else rules
        if rules is None:
            return self.warehouse.stage(table, df, rearrange=rearrange)
        metrics = WriteMetrics(partial(row_measures, rules=rules))
        staged = self.warehouse.stage(table, df, rearrange=rearrange, totals=metrics)
        self._checked[staged] = self.check(staged, rules, metrics.of(staged.rows))
        return staged

    def publish(
        self, table: Table, df: DataFrame, rules: Sequence[Rule] | None = None
    ) -> ValidationResult:
        """Stage and validate `df`, record the result, and replace the table only if validation passes."""
        validation = self.check(self.warehouse.stage(table, df), rules)
        self.record(validation)
        if validation.passed:
            self.warehouse.replace(validation.staged)
        return validation

    def check(
        self,
        staged: TableFiles,
        rules: Sequence[Rule] | None = None,
        metrics: DataFrame | None = None,
    ) -> ValidationResult:
        """Validate the exact files that would be published against `rules` (default: the table's rules)."""
        if rules is None and staged in self._checked:
            return self._checked[staged]
        rule_results = results(
            staged.rows, RULES[staged.table] if rules is None else rules, metrics
        ).collect()
        for result in rule_results:
            log.log(
                _LOG_LEVELS[result.severity],
                "%s: %s",
                staged.table.name,
                result.message,
            )
        return ValidationResult(staged, rule_results, datetime.now(UTC))

    def record(self, *validations: ValidationResult) -> None:
        """Append one audit record per validation result. Write failures are logged and do not block publishing."""
        try:
            self.warehouse.append(
                self.warehouse.stage_records(
                    AUDIT_LOG, *map(self._audit_record, validations)
                )
            )
        except Exception:
            log.exception("could not append to the audit log")

    def _audit_record(self, validation: ValidationResult) -> dict[str, object]:
        return {
            "run_id": self.run_id,
            "stage": validation.staged.table.name,
            "checked_at": validation.checked_at,
            "summary": validation.summary,
            "results": [
                result.asDict() | {"checked_at": validation.checked_at}
                for result in validation.results
            ],
        }
