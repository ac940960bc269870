"""The cleaned daily table: returns, moving averages, sector and period on top of the bars.

The windows run per symbol over bars that already have one row per day, so the calendar bounds each of them
however often a symbol was delivered.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from eventlens.functions.labels import event_period
from eventlens.functions.numbers import percent_change, round_half_even
from eventlens.functions.sql import columns, literal, with_columns
from eventlens.operators.bars import PRICES
from eventlens.operators.picking import filter_by_symbols, top_n
from eventlens.operators.sectors import with_sector
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.scratch import materialize

MOVING_AVERAGES = {"moving_avg_7d": 7, "moving_avg_30d": 30}
_LOOKBACK_ROWS = max(MOVING_AVERAGES.values()) - 1
# Long enough to hold the context of every symbol that traded without a halt.
_DEFAULT_LOOKBACK = timedelta(days=2 * _LOOKBACK_ROWS)
_DATE_WINDOW = "PARTITION BY symbol ORDER BY date"


def silver_daily(
    bars: DataFrame,
    members: DataFrame,
    sectors: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One row per member and day. Returns and averages count rows, not days, and use the unrounded closes."""
    averages = (
        f"if(row_number() OVER ({_DATE_WINDOW}) < {rows}, NULL, avg(close) OVER ({_DATE_WINDOW} ROWS {rows - 1} PRECEDING))"
        f" AS {name}"
        for name, rows in MOVING_AVERAGES.items()
    )
    # Only the close is needed unrounded, and rounded prices compress far better on their way to the windows.
    rounded = {name: round_half_even(name, 2) for name in PRICES if name != "close"}
    wanted = with_columns(filter_by_symbols(bars, members), rounded)
    windowed = wanted.selectExpr(
        "*", f"lag(close) OVER ({_DATE_WINDOW}) AS previous", *averages
    )
    return with_sector(windowed, sectors).selectExpr(
        "symbol",
        "date",
        *rounded,
        f"{round_half_even('close', 2)} AS close",
        "volume",
        f"{round_half_even(percent_change('close', 'previous'), 4)} AS daily_return_pct",
        *(f"{round_half_even(name, 2)} AS {name}" for name in MOVING_AVERAGES),
        "sector",
        "industry",
        f"{event_period('date', literal(settings.event_date))} AS period",
    )


def build_silver_daily_since(
    first_day: date,
    bars: DataFrame,
    members: DataFrame,
    sectors: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Exactly the rows of `silver_daily` from `first_day` on, without running the windows over all history.

    Those rows look back 29 bars. The weeks before `first_day` hold them for nearly every symbol; only the
    symbols that fall short there, after a halt for instance, take bars from further back.
    """
    wanted = f"date >= {literal(first_day)}"
    near = f"date >= {literal(first_day - _DEFAULT_LOOKBACK)}"
    coverage = (
        bars.filter(near)
        .groupBy("symbol")
        .agg(*columns(f"count_if(NOT {wanted}) AS context"))
    )
    # With the short list's size known, old closes are filtered as they are scanned instead of being shuffled.
    short = materialize(coverage.filter(f"context < {_LOOKBACK_ROWS}"))
    old_closes = (
        bars.filter(f"NOT {near}")
        .select("symbol", "date", "close")
        .join(short, "symbol", "left_semi")
    )
    far = top_n(old_closes, _LOOKBACK_ROWS, [desc("date")], ["symbol"]).drop("position")
    needed = bars.filter(near).unionByName(far, allowMissingColumns=True)
    return silver_daily(needed, members, sectors, settings).filter(wanted)
