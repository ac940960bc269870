"""Aggregate exact counts of short, high-cardinality keys across shards using compressed blocks.

Most n-grams in a shard are distinct, so one row per key would shuffle many times the corpus size. Instead, keys are
hash-partitioned into buckets, and all keys with the same destination are packed into one compressed row (a block).

Packing is only efficient with many keys per block, so each sender has at most `max_fan_out` receivers. Larger bucket
counts take multiple hops, each of which resolves one digit of the bucket id and partially aggregates the counts.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from eventlens.llm.batches import Batches, map_batches

_PACKED_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "n_keys": pa.int64(),
        "n_bytes": pa.int64(),
        "content": pa.binary(),
    }
)
_PACKED_DDL = "node bigint, n_keys bigint, n_bytes bigint, content binary"
_CODEC = "zstd"
_NODES_PER_TASK = 4


def sum_across_shards(
    shards: DataFrame,
    count_batch: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    n_buckets: int,
    min_count: int = 1,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Sum `count` by `key` over all Arrow batches of `shards`, keeping totals of at least `min_count`.

    `count_batch` returns one table per shard in a batch, with columns `key` (bytes without a line feed), `count` (may
    be negative) and `hash` (unsigned, derived only from the key). A task holds one bucket at a time, and even a hot
    key adds only one entry per shard to its bucket. `n_buckets` and `max_fan_out` affect performance but never the
    result.
    """
    network = _Network.reaching(n_buckets, max_fan_out)

    def count_and_pack(batches: Batches) -> Batches:
        # The partition id is stable across task retries, so every attempt sends to the same receivers.
        sender = TaskContext.get().partitionId()
        for counts in chain.from_iterable(map(count_batch, batches)):
            routes = pa.array(
                (counts["hash"].to_numpy() % network.n_nodes).astype(np.int64)
            )
            yield from network.deal(
                counts.append_column("route", routes), sender
            ).to_batches()
            # Arrow's pool would otherwise retain this memory while NumPy allocates as much again for the next shard.
            del counts, routes
            pa.default_memory_pool().release_unused()

    def merge_and_repack(blocks: pa.Table) -> pa.Table:
        return network.deal(_sum_packed_counts(blocks), blocks["node"][0].as_py())

    def merge_and_filter(blocks: pa.Table) -> pa.Table:
        return (
            _sum_packed_counts(blocks)
            .filter(pc.field("count") >= min_count)
            .select(["key", "count"])
        )

    def group_by_node(blocks: DataFrame) -> GroupedData:
        """Group by node, scaling partitions with the bucket count to bound task memory regardless of session config."""
        n_tasks = max(
            shards.sparkSession.sparkContext.defaultParallelism,
            network.n_nodes // _NODES_PER_TASK,
        )
        return blocks.repartition(n_tasks, "node").groupBy("node")

    blocks = map_batches(shards, count_and_pack, _PACKED_DDL)
    for _ in range(network.n_hops - 1):
        blocks = group_by_node(blocks).applyInArrow(merge_and_repack, _PACKED_DDL)
    return group_by_node(blocks).applyInArrow(
        merge_and_filter, "key binary, count bigint"
    )


@dataclass(frozen=True)
class _Network:
    """Routing network with `n_hops`-digit node ids. Each hop shifts one digit of a key's `route` into the node id."""

    fan_out: int
    n_hops: int

    @staticmethod
    def reaching(n_buckets: int, max_fan_out: int) -> "_Network":
        if not 2 <= max_fan_out <= 1 << 16:
            raise ValueError("max_fan_out must be from 2 to 65,536")
        n_hops = math.ceil(math.log(max(2, n_buckets), max_fan_out))
        return _Network(min(max_fan_out, math.ceil(n_buckets ** (1 / n_hops))), n_hops)

    @property
    def n_nodes(self) -> int:
        return self.fan_out**self.n_hops

    def deal(self, counts: pa.Table, sender: int) -> pa.Table:
        """Pack one compressed block per receiver, holding the counts, remaining routes and newline-delimited keys."""
        routes, digits = np.divmod(counts["route"].to_numpy(), self.fan_out)
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        offsets = np.searchsorted(digits[order], np.arange(self.fan_out + 1))
        values = np.stack([counts["count"].to_numpy()[order], routes[order]]).astype(
            "<i8"
        )
        keys = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), counts["key"].combine_chunks().take(order)
        )
        joined_keys = pc.binary_join(keys, b"\n")
        blocks = []
        for digit in np.flatnonzero(np.diff(offsets)).tolist():
            start, end = offsets[digit : digit + 2]
            # Group bytes by significance (byte shuffle) so that the mostly zero high bytes compress well.
            content = (
                values[:, start:end].copy().view(np.uint8).reshape(-1, 8).T.tobytes()
                + joined_keys[digit].as_py()
            )
            node = (sender * self.fan_out + digit) % self.n_nodes
            block = (
                node,
                end - start,
                len(content),
                pa.compress(content, _CODEC, asbytes=True),
            )
            blocks.append(dict(zip(_PACKED_SCHEMA.names, block, strict=True)))
        return pa.Table.from_pylist(blocks, _PACKED_SCHEMA)


def _sum_packed_counts(blocks: pa.Table) -> pa.Table:
    unpacked = pa.concat_tables(
        _unpack_counts(**block) for block in blocks.drop_columns("node").to_pylist()
    )
    totals = unpacked.group_by("key", use_threads=False).aggregate(
        [("count", "sum"), ("route", "max")]
    )
    return totals.rename_columns({"count_sum": "count", "route_max": "route"})


def _unpack_counts(n_keys: int, n_bytes: int, content: bytes) -> pa.Table:
    content = pa.decompress(content, n_bytes, _CODEC, asbytes=True)
    counts, routes = (
        np.frombuffer(content, np.uint8, 16 * n_keys)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .reshape(2, -1)
    )
    keys = pc.split_pattern(pa.array([content[16 * n_keys :]]), b"\n").flatten()
    return pa.table({"key": keys, "count": counts, "route": routes})
