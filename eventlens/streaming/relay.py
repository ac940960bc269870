"""An intermediate topic between two streaming queries, as Spark allows only one custom stateful operator per query."""

from collections import deque

from pyspark.sql import DataFrame

from eventlens.sources.storage import Storage
from eventlens.sources.topics import FolderTopic
from eventlens.sources.warehouse import MicroBatch, Warehouse

# When a folder is published, the consumer's next batch may already be planned. The second batch reads the folder, and
# is known to be committed once a third has started.
_BATCHES_UNTIL_READ = 3


class Relay:
    """A single-producer, single-consumer `FolderTopic` that cleans up consumed data to limit storage use.

    It deletes the folders that it published once they are consumed. Folders from previous runs are not deleted.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        self._topic = FolderTopic(
            warehouse.spark, f"{warehouse.root}/_relays/{name}", schema=schema
        )
        self._storage = Storage(warehouse.spark, warehouse.root)
        self._made: deque[tuple[int, str]] = deque()
        self._n_batches_read = 0

    def send(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Publish one of the producer's micro-batches. This is idempotent on replay."""
        if folder := self._topic.publish(batch_df, batch):
            self._made.append((self._n_batches_read + _BATCHES_UNTIL_READ, folder))

    def stream(self) -> DataFrame:
        return self._topic.stream()

    def note_batch_read(self) -> None:
        """Delete the folders known to be consumed. The consumer calls this at the end of each micro-batch."""
        self._n_batches_read += 1
        while self._made and self._made[0][0] <= self._n_batches_read:
            self._storage.remove(self._made.popleft()[1])

    def note_all_read(self) -> None:
        """Delete this run's remaining folders. Call once the producer has terminated and the consumer has caught up."""
        while self._made:
            self._storage.remove(self._made.popleft()[1])
