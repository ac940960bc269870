"""Strict date and timestamp parsing and calendar keys. All use UTC, regardless of the session time zone."""

from datetime import datetime

from eventlens.functions.sql import Sql, literal

# Spark casts also accept '2026', padding and offsets, so a regex enforces the format and the cast validates the date.
_YEAR_PATTERN = r"^(?!0000)\d\d\d\d"
_DATE_PATTERN = literal(_YEAR_PATTERN + r"-\d\d?-\d\d?\z")
_TIMESTAMP_PATTERN = literal(_YEAR_PATTERN + r"-\d\d-\d\d \d\d:\d\d:\d\d\z")
_DATE_OR_TIMESTAMP_PATTERN = literal(
    _YEAR_PATTERN + r"-\d\d-\d\d([ T]\d\d:\d\d:\d\dZ?)?\z"
)

_SECONDS_PER_DAY = 86_400


def parse_date(text: Sql) -> Sql:
    """The date in the first ten characters, as in '2026-1-5' or '2026-01-05 04:00:00'; else null."""
    date_text = f"substring({text}, 1, 10)"
    return f"if({date_text} RLIKE {_DATE_PATTERN}, try_cast({date_text} AS date), NULL)"


def parse_timestamp(text: Sql) -> Sql:
    """Parse a UTC timestamp in the exact format yyyy-MM-dd HH:mm:ss, or null if invalid."""
    return f"if({text} RLIKE {_TIMESTAMP_PATTERN}, {_cast_utc_timestamp(text)}, NULL)"


def parse_date_or_timestamp(text: Sql) -> Sql:
    """Parse an ISO date (as midnight) or second-precision timestamp ('T' and 'Z' optional), or null if invalid."""
    timestamp_text = f"substring({text} || ' 00:00:00', 1, 19)"
    return f"if({text} RLIKE {_DATE_OR_TIMESTAMP_PATTERN}, {_cast_utc_timestamp(timestamp_text)}, NULL)"


def _cast_utc_timestamp(text: Sql) -> Sql:
    # A zone suffix triples the cost of the cast, so omit it in UTC sessions. Spark constant-folds the condition.
    return f"try_cast(if(current_timezone() IN ('UTC', 'Etc/UTC'), {text}, {text} || 'Z') AS timestamp)"


def format_timestamp(timestamp: Sql) -> Sql:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, truncating fractional seconds."""
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01'))"


def to_utc_date(timestamp: Sql) -> Sql:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def age_in_days(timestamp: Sql, as_of: datetime) -> Sql:
    """Count the 24-hour periods from `timestamp` to `as_of`, rounded down. Negative for future timestamps."""
    return f"floor((unix_micros({literal(as_of)}) - unix_micros({timestamp})) / {_SECONDS_PER_DAY}e6)"


def date_key(day: Sql) -> Sql:
    """Convert a date to an integer yyyymmdd key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def week_key(day: Sql) -> Sql:
    """Return a non-ISO week key like '2026-W01'. Week 01 starts on the year's first Monday; earlier days are W00."""
    week = f"(dayofyear({day}) + 6 - weekday({day})) div 7"
    return (
        f"concat(lpad(string(year({day})), 4, '0'), '-W', lpad(string({week}), 2, '0'))"
    )


def week_start(key: Sql) -> Sql:
    """Return the Monday that starts the week of a `week_key`. For week 00 it falls in the previous year."""
    first_monday = f"next_day(make_date(int(left({key}, 4)), 1, 1) - 1, 'Mon')"
    return f"date_add({first_monday}, (int(right({key}, 2)) - 1) * 7)"
