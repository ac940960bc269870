"""Deterministic rounding and averaging, independent of row order and partitioning."""

from eventlens.functions.sql import Sql, literal

# Floating-point tolerances. The relative term covers about thirty rounding errors, as in a moving average. The
# absolute term covers the error that a small percent change inherits from its two input prices.
_RELATIVE_NOISE = 2.0**-48
_NOISE_FLOOR = 2.0**-44
# Scaled units are split at this factor into high and low parts, summed separately to stay exact with outliers.
_UNIT_SPLIT_FACTOR = 2.0**26


def finite_or_null(value: Sql) -> Sql:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def round_half_even(value: Sql, scale: int) -> Sql:
    """Round half to even to `scale` decimal places, allowing for floating-point error.

    At any magnitude, a value within tolerance of a midpoint is treated as a tie and rounds to the even digit.
    For example, 10.004999999999999 is treated as 10.005.
    """
    scaled = f"(({value}) * 1e{scale})"
    nearest_even = f"2 * rint({scaled} / 2)"
    max_distance = f"abs({scaled}) * {literal(_RELATIVE_NOISE)} + {literal(0.5 + _NOISE_FLOOR * 10**scale)}"
    rounded = from_scaled_units(
        f"if(abs({scaled} - {nearest_even}) <= {max_distance}, {nearest_even}, {scaled})",
        scale,
    )
    # Doubles of magnitude 2**52 or more have no fractional part, and scaling them could overflow.
    return f"if(abs({value}) < {literal(2.0**52)}, {rounded}, {value})"


def fast_bround(value: Sql, scale: int) -> Sql:
    """Round exactly like `bround`, with a fast path that skips decimal conversion for most values.

    As with `bround`, a double is a tie only if its decimal string representation is one.
    """
    scaled = f"(({value}) * 1e{scale})"
    return f"if({is_far_from_tie(scaled)}, {from_scaled_units(scaled, scale)}, bround({value}, {scale}))"


def is_far_from_tie(scaled: Sql) -> Sql:
    """Check whether a scaled value rounds to the same integer regardless of floating-point error."""
    return f"abs({scaled} - rint({scaled})) < 0.49 AND abs({scaled}) < 1e12"


def to_scaled_units(value: Sql, scale: int) -> Sql:
    """Convert a value with `scale` decimal places to fixed-point units, e.g. 1.25 to 125 at scale 2.

    The result is still a double. Sums of integer-valued doubles are exact up to 2**53 in any order, are much
    cheaper than decimal sums, and lose precision instead of overflowing on outlier prices.
    """
    return f"rint(({value}) * 1e{scale})"


def from_scaled_units(scaled: Sql, scale: int) -> Sql:
    """Round scaled units half to even and convert back to `scale` decimal places, normalizing -0.0 to 0.0."""
    return f"(rint({scaled}) / 1e{scale} + 0D)"


def exact_mean(value: Sql, scale: int, rounded_to: int | None = None) -> Sql:
    """Aggregate values with `scale` decimal places into their exact mean, rounded half to even."""
    rounded_to = scale if rounded_to is None else rounded_to
    scaled = to_scaled_units(value, scale)
    high_part = f"rint({scaled} / {literal(_UNIT_SPLIT_FACTOR)}) * {literal(_UNIT_SPLIT_FACTOR)}"
    mean = f"try_divide(sum({high_part}) + sum({scaled} - {high_part}), count({value}))"
    return from_scaled_units(f"{mean} / 1e{scale - rounded_to}", rounded_to)


def percent_change(new: Sql, old: Sql) -> Sql:
    """Return the percent change from `old` to `new`, or null if `old` is zero."""
    return f"(try_divide({new} - ({old}), {old}) * 100)"
