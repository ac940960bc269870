"""Shared helpers to start streaming queries, restart them with new parameters, and chain them into pipelines."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.plans.housekeeping import compact
from eventlens.sources.scratch import short_lived_scratch
from eventlens.sources.tables import Table
from eventlens.sources.warehouse import MicroBatch, Warehouse
from eventlens.streaming.checkpoints import Checkpoint


@dataclass(frozen=True)
class StreamRunner:
    """Runs a query that passes each micro-batch to `process` and resumes from its checkpoint in the warehouse.

    As the sole writer of the tables in `owns`, it also compacts them between batches. If the source is stateful,
    `process` must consume the whole batch exactly once.
    """

    name: str
    warehouse: Warehouse
    process: Callable[[DataFrame, MicroBatch], None]
    owns: Sequence[Table] = ()
    output_mode: str = "append"

    def start(self, source: DataFrame, every: timedelta | None) -> StreamingQuery:
        """Start the query with trigger interval `every`. If it is None, process the available data and terminate."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        return self._writer(source).trigger(**trigger).start()

    def start_with_terms(
        self,
        build_source: Callable[..., DataFrame],
        params: Mapping[str, object],
        every: timedelta | None,
    ) -> StreamingQuery:
        """Like `start`, but build the source from JSON-serializable `params`, which may change between restarts.

        An interrupted batch may already have published its rows, yet Spark recomputes its state on restart. It is
        therefore first replayed with its original parameters, to keep the state consistent with the published output.
        """
        checkpoint = Checkpoint(self.warehouse, self.name)
        previous_json = checkpoint.terms()
        current_json = json.dumps(params, sort_keys=True)
        if previous_json != current_json:
            if previous_json and checkpoint.last_begun() > checkpoint.last_finished():
                self._writer(build_source(**json.loads(previous_json))).trigger(
                    once=True
                ).start().awaitTermination()
            checkpoint.record_terms(current_json)
        return self.start(build_source(**params), every)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a replayed batch has the same identity as its first attempt.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with short_lived_scratch(spark):
                self.process(batch_df, MicroBatch(query_id, batch_id))
            for table in self.owns:
                compact(self.warehouse, table)

        writer = source.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return writer.option(
            "checkpointLocation", Checkpoint(self.warehouse, self.name).folder
        )


class Stages(tuple[StreamingQuery, ...]):
    """Running queries, ordered upstream first, that are awaited and stopped like a single `StreamingQuery`."""

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self]):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        for query in self:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self:
            query.stop()


def chain_stages(
    upstream: StreamingQuery,
    start_downstream: Callable[[], Stages],
    every: timedelta | None,
) -> Stages:
    """Chain `upstream` with the stages that read its output. If `every` is None, they start after it terminates."""
    try:
        if every is None:
            upstream.awaitTermination()
        return Stages((upstream, *start_downstream()))
    except BaseException:
        upstream.stop()
        raise
