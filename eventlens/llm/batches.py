"""Helpers for running Python UDFs over Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def apply_scalar_udf(
    column: Column, func: Callable, return_type: pa.DataType
) -> Column:
    """Apply `func` to each value in an Arrow UDF, converting only one value at a time to a Python object."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], return_type)

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` to whole Arrow batches of bounded size, passing one array per input column."""
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their zero-based offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing `data` between consecutive `offsets`. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Each batch has several off-heap copies, so Spark's 64 MB default uses too much memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
