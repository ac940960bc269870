"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.storage import Storage, new_folder_writer

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_application_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in a scratch folder that this application owns and cleans up."""
    return (
        f"{_scoped_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame,
    *,
    reader: SparkSession | None = None,
    rows_per_file: int = 0,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate `rows` once by writing them to scratch space, then read them back.

    This truncates lineage and gives Spark accurate size statistics. A later join broadcasts the result only if it
    is actually small, and otherwise sees a plain scan, which lets it split skewed keys on the other side.
    Stateful streaming sessions lack adaptive query execution, so their batches pass another session as `reader`.
    Filters on the `partition_by` columns benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession)
    new_folder_writer(rows).option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy=partition_by or None
    )
    materialized_df = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    )
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Storage(df.sparkSession, path).remove(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written within the block on exit. Streams need this cleanup after each micro-batch."""
    parent = _get_application_folder(spark)
    with Storage(spark, parent).temporary_folder(parent) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = Storage(
            spark, shared_folder
        ).folder_until_exit(shared_folder)
    return _application_folders[shared_folder]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
