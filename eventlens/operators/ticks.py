"""Decode, validate and deduplicate live trades and ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from eventlens.functions.json_values import (
    json_number,
    parse_nested_object,
    json_string,
    parse_json_object,
)
from eventlens.functions.numbers import finite_or_null
from eventlens.functions.sql import Sql, pushdown_barrier, let, with_columns
from eventlens.functions.times import parse_timestamp
from eventlens.operators.picking import Order, keep_first, top_n
from eventlens.operators.sectors import with_sector, with_sector_label

ACCEPTED = "accepted"

# A feed frame lists its trades under `data`, each with the keys s (symbol), p (price) and v (size).
_TRADE_SCHEMA = "s: string, p: string, v: string"
_MESSAGE_SCHEMA = "symbol string, price double, volume double, timestamp string"


def flatten_frames(frames: DataFrame) -> DataFrame:
    """Explode feed frames into one row per trade, with its `pos` in the frame. Supports batch and streaming input.

    Pings, errors, malformed frames and trades without a symbol are dropped. An invalid price or size becomes null.
    """
    symbol = json_string("trade.s")
    price = json_number("trade.p")
    volume = json_number("trade.v")
    fields = pushdown_barrier(
        f"struct({symbol} AS symbol, {price} AS price, {volume} AS volume)"
    )
    trades = (
        frames.selectExpr(
            "seq", "received_at", f"posexplode({_trades_array_expr()}) AS (pos, trade)"
        )
        .selectExpr("seq", "pos", "received_at", f"{fields} AS fields")
        .selectExpr("seq", "pos", "received_at", "fields.*")
    )
    return _with_finite_numbers(trades.filter("symbol != ''"))


def _trades_array_expr() -> Sql:
    """Build an expression that parses the array in a trade frame's `payload`. Non-object elements become null."""

    def parse_array_of(element_type: str) -> Sql:
        frame = parse_json_object(
            "payload", f"type: string, data: array<{element_type}>"
        )
        return let(
            "frame",
            frame,
            f"if({json_string('frame.type')} = 'trade', frame.data, NULL)",
        )

    # A single non-object element makes the struct array parse as null, so fall back to parsing each element separately.
    fallback_expr = f"transform({parse_array_of('string')}, element -> {parse_nested_object('element', _TRADE_SCHEMA)})"
    return f"coalesce({parse_array_of(f'struct<{_TRADE_SCHEMA}>')}, {fallback_expr})"


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add each tick's JSON `message` for the tick topic. JSON has no NaN or infinity, so those become null."""
    message_expr = "to_json(struct(symbol, price, volume, tick_time AS timestamp), map('ignoreNullFields', 'false'))"
    return _with_finite_numbers(ticks).selectExpr("*", f"{message_expr} AS message")


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Parse topic messages into ticks. A malformed message yields null tick fields and is rejected by validation."""
    tick_expr = pushdown_barrier(f"from_json(message, '{_MESSAGE_SCHEMA}')")
    return messages.selectExpr("*", f"{tick_expr} AS tick").selectExpr(
        "seq",
        "pos",
        "tick.symbol",
        "tick.price",
        "tick.volume",
        "tick.timestamp AS tick_time",
        "message",
    )


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """Add each tick's parsed timestamp `ts` and its `outcome`: 'accepted' or the first rejection reason."""
    outcome_expr = f"""
        CASE WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
             WHEN price IS NULL THEN 'no_price'
             WHEN ts IS NULL THEN 'bad_time'
             ELSE '{ACCEPTED}' END"""
    parsed = _with_finite_numbers(ticks).selectExpr(
        "*", f"{pushdown_barrier(parse_timestamp('tick_time'))} AS ts"
    )
    return parsed.selectExpr("*", f"{outcome_expr} AS outcome")


def accepted_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that have a valid symbol, price and timestamp."""
    return (
        validate_ticks(ticks)
        .filter(f"outcome = '{ACCEPTED}'")
        .drop("tick_time", "outcome")
    )


def filter_rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that fail validation, with the rejection reason and the raw timestamp."""
    return validate_ticks(ticks).filter(f"outcome != '{ACCEPTED}'")


def newest_first() -> Order:
    """Return the sort order for descending event time, with ties broken by latest arrival."""
    return [desc("ts"), desc("seq")]


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by event time, so a late-arriving tick never replaces a newer one."""
    return top_n(ticks, 1, newest_first(), ["symbol"]).drop("position")


def silver_ticks(
    ticks: DataFrame, sectors: DataFrame, sector_impact: DataFrame
) -> DataFrame:
    """Deduplicate ticks by symbol and raw timestamp, keeping the first, and add the current sector and impact label.

    Invalid rows are retained for the data quality checks.
    """
    raw_ticks = _with_finite_numbers(ticks).selectExpr(
        "seq", "symbol", "tick_time", "price", "volume"
    )
    return with_sector_label(
        with_sector(keep_first(raw_ticks, ["symbol", "tick_time"]), sectors),
        sector_impact,
    )


def _with_finite_numbers(ticks: DataFrame) -> DataFrame:
    return with_columns(
        ticks, {name: finite_or_null(name) for name in ("price", "volume")}
    )
