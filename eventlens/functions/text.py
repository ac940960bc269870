"""String cleaning and formatting expressions."""

from eventlens.functions.numbers import is_far_from_tie
from eventlens.functions.sql import Sql, literal

# `trim` and `\s` miss non-breaking spaces, which are common in scraped pages.
_SPACES = r"\p{IsWhite_Space}+"
_TRAILING_SPACES = literal(rf"{_SPACES}\z")
_OUTER_SPACES = literal(rf"^{_SPACES}|{_SPACES}\z")


def strip(text: Sql) -> Sql:
    """Remove leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {_OUTER_SPACES}, '')"


def normalize_symbol(symbol: Sql) -> Sql:
    """Normalize a ticker symbol to the price feed format, preserving case: ' AB.C ' becomes 'AB-C'."""
    return strip(f"replace({symbol}, '.', '-')")


def truncate_text(text: Sql, max_length: int) -> Sql:
    """Truncate text longer than `max_length` code points and append an ellipsis."""
    truncated = f"regexp_replace(left({text}, {max_length}), {_TRAILING_SPACES}, '')"
    return f"if(length({text}) > {max_length}, {truncated} || '…', {text})"


def format_signed(value: Sql, scale: int, plus: str = "") -> Sql:
    """Format a number to `scale` decimal places, rounding half to even and keeping the unrounded value's sign."""
    sign = f"if({value} < 0, '-', {literal(plus)})"
    scaled = f"(abs({value}) * 1e{scale})"
    rounded = f"bigint(rint({scaled}))"
    fraction = (
        f"'.' || lpad(string({rounded} % {10**scale}), {scale}, '0')" if scale else "''"
    )
    # `format_string` parses its pattern for every value, so use it only where integer formatting is unreliable.
    fallback = f"format_string('%s%.{scale}f', {sign}, bround(abs({value}), {scale}))"
    return f"if({is_far_from_tie(scaled)}, {sign} || string({rounded} div {10**scale}) || {fraction}, {fallback})"


def format_whole(value: Sql) -> Sql:
    """Format the integer part of a number with thousands separators, even outside the bigint range."""
    fallback = f"format_string('%,.0f', {value} - mod({value}, 1))"
    return f"if(abs(double({value})) < 1e15, format_number(bigint({value}), 0), {fallback})"
