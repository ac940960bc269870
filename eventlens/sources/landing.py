"""Landing zone for raw inputs. Each input is stored as `<name>.parquet`, either a single file or a folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.storage import Storage

_OHLCV_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"

# `seq` is a per-source sequence number: higher values arrived later. Undeclared columns are never read.
SCHEMAS = {
    "member_listing": (
        "seq bigint, symbol string, security_name string, gics_sector string, gics_sub_industry string, "
        "headquarters_location string"
    ),
    "index_members": (
        "symbol string, company_name string, gics_sector string, gics_sub_industry string, headquarters string"
    ),
    "company_profiles": (
        "symbol string, full_name string, sector string, industry string, market_cap bigint, "
        "business_summary string, updated_at string"
    ),
    "profile_responses": "seq bigint, symbol string, fetched_at timestamp, body string",
    "price_history": f"seq bigint, symbol string, bar_date string, {_OHLCV_SCHEMA}",
    "recent_bars": f"seq bigint, symbol string, bar_time timestamp, {_OHLCV_SCHEMA}",
    "backfill_panels": f"seq bigint, panel_date date, bars array<struct<symbol string, {_OHLCV_SCHEMA}>>",
    "minute_bars": "seq bigint, symbol string, bar_time timestamp, close_price double",
    "trade_frames": "seq bigint, received_at timestamp, payload string",
    "trade_ticks": "seq bigint, symbol string, price double, volume double, tick_time string",
    "alert_requests": (
        "seq bigint, raised_at timestamp, symbol string, alert_type string, price double, impact_pct double, "
        "sector string, volume double, baseline_volume double, impact_label string"
    ),
    "watch_presets": "seq bigint, kind string, symbol string",
    "task_attempts": (
        "seq bigint, ended_at timestamp, run_id bigint, job string, task string, attempt int, retries int, "
        "outcome string, error_text string, log_link string"
    ),
}


class MissingColumns(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Landing:
    """Reads the inputs in `folder` using their declared schemas."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        return Storage(self.spark, self.folder).exists(self._path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_strictly(self, name: str) -> DataFrame:
        """Like `read`, but raise if a declared column is missing instead of filling it with nulls."""
        df = self.read(name)
        source_columns = {
            column.lower()
            for column in self.spark.read.parquet(self._path(name)).columns
        }
        if missing := [column for column in df.columns if column not in source_columns]:
            raise MissingColumns(f"{name} lacks the columns {', '.join(missing)}")
        return df

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the input as a stream, starting from its earliest file.

        Row order within a micro-batch is not guaranteed. Set `files_per_batch` or `bytes_per_batch` only if files
        arrive in `seq` order, since Spark reads them by modification time. Each batch contains at least one file.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
