"""Checkpoint location and batch progress of a streaming query."""

from eventlens.sources.storage import Storage
from eventlens.sources.warehouse import Warehouse


class Checkpoint:
    """The checkpoint of a named stream. Batch IDs start at 0, and -1 means that there is no batch yet."""

    def __init__(self, warehouse: Warehouse, stream_name: str) -> None:
        self.folder = f"{warehouse.root}/_checkpoints/{stream_name}"
        self._storage = Storage(warehouse.spark, self.folder)

    def last_begun(self) -> int:
        return self._newest("offsets")

    def last_finished(self) -> int:
        return self._newest("commits")

    def terms(self) -> str | None:
        """Return the source parameters last saved by `record_terms`, or None if there are none."""
        version = self._newest("terms")
        return (
            self._storage.read_text(f"{self.folder}/terms/{version}")
            if version >= 0
            else None
        )

    def record_terms(self, params_json: str) -> None:
        self._storage.publish_text(
            f"{self.folder}/terms/{self._newest('terms') + 1}", params_json
        )

    def _newest(self, log_name: str) -> int:
        return max(
            map(
                int,
                filter(str.isdigit, self._storage.names(f"{self.folder}/{log_name}")),
            ),
            default=-1,
        )
