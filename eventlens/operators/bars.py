"""Convert the three raw formats to typed daily bars, deduplicated by symbol and date."""

from pyspark.sql import DataFrame

from eventlens.functions.numbers import finite_or_null
from eventlens.functions.sql import Sql, columns, pushdown_barrier
from eventlens.functions.times import parse_date, to_utc_date
from eventlens.operators.picking import keep_last

KEYS = ("symbol", "date")
PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")


def clean_bars(history: DataFrame) -> DataFrame:
    """Parse mixed-format dates, drop rows with invalid dates, and keep the latest record per symbol and date."""
    return deduplicate_history(cast_history(history))


def cast_history(history: DataFrame) -> DataFrame:
    """Parse `date` and set invalid dates and non-finite prices to null, keeping every raw row."""
    return _cast_bar_columns(history, pushdown_barrier(parse_date("bar_date")))


def deduplicate_history(typed_bars: DataFrame) -> DataFrame:
    """Keep the latest record per symbol and date from the output of `cast_history`, dropping null dates."""
    return keep_last(typed_bars.filter("date IS NOT NULL"), KEYS).drop("seq")


def build_session_bars(recent: DataFrame, members: DataFrame) -> DataFrame:
    """Build bars for `members` from nightly pulls of recent sessions, keeping the latest record per symbol and date."""
    latest_bars = keep_last(
        _cast_bar_columns(recent, to_utc_date("bar_time")), KEYS
    ).drop("seq")
    return latest_bars.join(members, "symbol", "left_semi")


def build_panel_bars(panels: DataFrame, members: DataFrame) -> DataFrame:
    """Build bars for `members` from wide-format downloads, which have one row per date with an array of bars.

    Downloads overlap and have missing values, so each measure independently takes its latest non-null value. Bars
    whose measures are all null are dropped, because the symbol did not trade that day.
    """
    exploded = panels.selectExpr("seq", "panel_date", "posexplode(bars) AS (pos, bar)")
    flattened = exploded.selectExpr("struct(seq, pos) AS seq", "panel_date", "bar.*")
    traded_bars = _cast_bar_columns(flattened, "panel_date").dropna(
        "all", subset=MEASURES
    )
    latest_non_null = (
        f"max_by({name}, if({name} IS NULL, NULL, seq)) AS {name}" for name in MEASURES
    )
    return (
        traded_bars.groupBy(*KEYS)
        .agg(*columns(*latest_non_null))
        .join(members, "symbol", "left_semi")
    )


def with_date_strings(bars: DataFrame) -> DataFrame:
    """Add ISO date and midnight UTC timestamp strings for consumers without a date type."""
    return bars.selectExpr(
        "*", "string(date) AS date_string", "string(date) || 'T00:00:00Z' AS date_time"
    )


def _cast_bar_columns(raw: DataFrame, date_expr: Sql) -> DataFrame:
    prices = (f"{finite_or_null(name + '_price')} AS {name}" for name in PRICES)
    return raw.selectExpr("seq", "symbol", f"{date_expr} AS date", *prices, "volume")
