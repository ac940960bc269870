"""Per-key rate limiting for streaming throttles and cooldowns, with each key's last emit time in Spark's state store.

A row can be emitted only if its timestamp is later than that of every previous row with the same key. Each task
pre-filters its rows to these *candidates* and packs them by key into *runs*. The task that holds a hot key's state
therefore receives a few runs with one entry per distinct timestamp, and binary-searches them for the next row to emit,
using only 20 bytes per entry. The full rows stay compressed, and only runs that contain an emitted row are
decompressed, one at a time.
"""

import struct
import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module's functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A run stores its candidates twice: as fixed-width `_ARRIVAL_DTYPE` records for throttling, and in full as JSON lines.
_RUN_SCHEMA = "key string, arrivals binary, rows binary, n_bytes int"
_CODEC = "zstd"
# Spark converts each column separately for every key, so a run reaches the stateful function as one binary value: a
# header with the byte lengths of the arrivals and the uncompressed rows, then the arrivals, then the compressed rows.
_HEADER_FORMAT = ">II"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_PACKED_RUN_EXPR = "concat(unhex(lpad(hex(shiftleft(bigint(length(arrivals)), 32) + n_bytes), 16, '0')), arrivals, rows)"
_OUTPUT_COLUMNS = pd.Index(["row"])
_ARRIVAL_DTYPE = np.dtype([("seq", "<i8"), ("pos", "<i4"), ("at", "<i8")])
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timeZone": "UTC",
}
_BLOCK_BYTES = 32 << 20


def throttle_stream(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Throttle a stream like `operators.spacing.throttle`, preserving all columns. Use append mode.

    Arrival order is defined by `seq`, then by `pos` if present. A redelivered row is not emitted again.
    There is no watermark and state never expires: it holds one timestamp per key.
    """
    if gap <= timedelta(0):
        raise ValueError("gap must be positive")
    throttle_fn = partial(_throttle_group, gap=gap // timedelta(microseconds=1))
    runs_by_key = (
        build_candidate_runs(df, keys, time_col)
        .selectExpr("key", f"{_PACKED_RUN_EXPR} AS run")
        .groupBy("key")
    )
    emitted = runs_by_key.applyInPandasWithState(
        throttle_fn, "row string", "at bigint", "append", GroupStateTimeout.NoTimeout
    )
    parsed_row = from_json(
        "row", df.select(_row_to_struct(df)).schema[0].dataType, _TIMESTAMP_OPTIONS
    )
    return emitted.select(inline(array(parsed_row))).toDF(*df.columns)


def build_candidate_runs(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Build the shuffle input: one run of candidates per key for each block of rows in a partition."""
    arrivals = df.select(
        to_json(F.struct(*keys)).alias("key"),
        "seq",
        (col("pos") if "pos" in df.columns else lit(0)).alias("pos"),
        unix_micros(time_col).alias("at"),
        to_json(_row_to_struct(df), _TIMESTAMP_OPTIONS).alias("row"),
    )
    return arrivals.mapInArrow(
        lambda batches: map(_pack_runs, _coalesce_batches(batches)), _RUN_SCHEMA
    )


def read_last_emit_times(
    spark: SparkSession, checkpoint_path: str, key_schema: str
) -> DataFrame:
    """Return each key's last emit time as of the checkpoint's last committed batch. `key_schema` is a DDL string."""
    state = spark.read.format("statestore").load(checkpoint_path)
    last_emit_time = timestamp_micros("value.groupState.at").alias("passed_at")
    return state.select(inline(array(from_json("key.key", key_schema))), last_emit_time)


def _row_to_struct(df: DataFrame) -> Column:
    return F.struct(
        *(df[name].alias(str(index)) for index, name in enumerate(df.columns))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, n_bytes = [], 0
    for batch in batches:
        block.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BLOCK_BYTES:
            yield pa.concat_batches(block)
            block, n_bytes = [], 0
    if block:
        yield pa.concat_batches(block)


def _pack_runs(block: pa.RecordBatch) -> pa.RecordBatch:
    keys = block["key"].dictionary_encode()
    key_ids = keys.indices.to_numpy().astype(np.int64)
    arrivals = np.rec.fromarrays(
        [block[name].to_numpy() for name in _ARRIVAL_DTYPE.names], _ARRIVAL_DTYPE
    )
    order = np.lexsort((arrivals["pos"], arrivals["seq"], key_ids))
    # Offset each key's timestamp ranks above those of the preceding keys, so one running maximum works for all keys.
    offset_ranks = (
        key_ids * len(block) + np.unique(arrivals["at"], return_inverse=True)[1]
    )
    candidates = order[_is_new_max(offset_ranks[order])]
    run_offsets = np.searchsorted(
        key_ids[candidates], np.arange(len(keys.dictionary) + 1)
    )
    rows_by_key = pa.ListArray.from_arrays(
        pa.array(run_offsets, pa.int32()), block["row"].take(candidates)
    )
    buffers = [
        None,
        pa.py_buffer((run_offsets * _ARRIVAL_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(arrivals[candidates]),
    ]
    packed_arrivals = pa.Array.from_buffers(pa.binary(), len(rows_by_key), buffers)
    json_lines = pc.binary_join(rows_by_key, "\n")
    codec = pa.Codec(_CODEC)
    compressed = pa.array(
        [codec.compress(text.as_buffer(), asbytes=True) for text in json_lines],
        pa.binary(),
    )
    run_columns = {
        "key": keys.dictionary,
        "arrivals": packed_arrivals,
        "rows": compressed,
        "n_bytes": pc.binary_length(json_lines),
    }
    return pa.record_batch(run_columns)


def _throttle_group(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    runs = [run for chunk in chunks for run in chunk.to_numpy()[:, 1]]
    packed_arrivals = [
        memoryview(run)[_HEADER_BYTES:][: struct.unpack_from(_HEADER_FORMAT, run)[0]]
        for run in runs
    ]
    arrivals = np.frombuffer(b"".join(packed_arrivals), _ARRIVAL_DTYPE)
    # A single run is already sorted and contains only candidates.
    candidates = np.arange(len(arrivals))
    if len(runs) > 1:
        order = np.lexsort((arrivals["pos"], arrivals["seq"]))
        candidates = order[_is_new_max(arrivals["at"][order])]
    timestamps = arrivals["at"][candidates]
    emit_indices = []
    index = timestamps.searchsorted(state.get[0] + gap) if state.exists else 0
    while index < len(timestamps):
        emit_indices.append(index)
        index = timestamps.searchsorted(timestamps[index] + gap)
    if emit_indices:
        state.update((int(timestamps[emit_indices[-1]]),))
        run_offsets = [
            0,
            *accumulate(
                len(buffer) // _ARRIVAL_DTYPE.itemsize for buffer in packed_arrivals
            ),
        ]
        emitted_rows = np.fromiter(
            _iter_rows_at(sorted(candidates[emit_indices].tolist()), runs, run_offsets),
            object,
        )
        yield pd.DataFrame(
            emitted_rows, columns=_OUTPUT_COLUMNS, dtype=object, copy=False
        )


def _iter_rows_at(
    indices: list[int], runs: list[bytes], run_offsets: list[int]
) -> Iterator[str]:
    """Yield the rows at ascending `indices` into the concatenated runs, decompressing only the runs that hold them."""
    for run_index, row_indices in groupby(
        indices, lambda index: bisect_right(run_offsets, index) - 1
    ):
        arrivals_size, uncompressed_size = struct.unpack_from(
            _HEADER_FORMAT, runs[run_index]
        )
        compressed = memoryview(runs[run_index])[_HEADER_BYTES + arrivals_size :]
        json_lines = pa.decompress(
            compressed, uncompressed_size, _CODEC, asbytes=True
        ).split(b"\n")
        yield from (
            json_lines[index - run_offsets[run_index]].decode() for index in row_indices
        )


def _is_new_max(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] > np.maximum.accumulate(values)[:-1])
