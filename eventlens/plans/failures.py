"""Record job failures and queue their notifications."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from eventlens.operators.messages import (
    find_exhausted_tasks,
    with_failure_content,
    with_webhook_payload,
)
from eventlens.plans.gate import QualityError
from eventlens.plans.upserts import insert_new
from eventlens.sources.records import from_records
from eventlens.sources.tables import JOB_FAILURES, TASK_OUTBOX
from eventlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@contextmanager
def recording_failure(warehouse: Warehouse, job: str, task: str) -> Iterator[None]:
    """If the block raises, append the task, its error and a chat message to the failure table, then re-raise.

    A `QualityError` is recorded with the rejected table's name as the task.
    """
    try:
        yield
    except Exception as error:
        failure = {
            "job": job,
            "task": error.stage if isinstance(error, QualityError) else task,
            "failed_at": datetime.now(UTC),
            "error": f"{type(error).__name__}: {error}",
        }
        try:
            failure_df = with_failure_content(
                from_records(warehouse.spark, [failure], JOB_FAILURES.schema)
            )
            warehouse.append(
                warehouse.stage(
                    JOB_FAILURES, with_webhook_payload(failure_df, "failed_at")
                )
            )
        except Exception:
            log.exception("could not record the failure of %s", task)
        raise


def report_exhausted_tasks(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Add a chat message to the task outbox for each unreported task that exhausted its retries in the scheduler log."""
    insert_new(
        warehouse.stage(
            TASK_OUTBOX,
            with_webhook_payload(find_exhausted_tasks(attempts), "ended_at"),
        )
    )
