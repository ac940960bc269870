"""SparkSession setup for the CLI. The library itself works with any session, in any time zone."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark renders every query plan, and again after each stage. Simple mode is cheapest.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, is slower to write and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default state store keeps all state on the heap and copies it for every batch. RocksDB uses point lookups.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Skip empty micro-batches, since none of the streaming queries emit output without new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` are left to `spark-submit`."""
    return (
        SparkSession.builder.appName("eventlens")
        .config(map={**SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )
