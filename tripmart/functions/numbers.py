"""Rounding, exact money sums and means."""

MONEY = "decimal(8,2)"
MONEY_SUM = "decimal(38,2)"


def to_money_decimal(value: str) -> str:
    """Convert a double to decimal(8,2) by scaling to cents and rounding half away from zero.

    A plain cast rounds the string representation, so 1.005, whose binary value is just below the
    midpoint, would become 1.01. Multiplying a 100-microsecond interval by the value rounds to whole
    microseconds, which are then rescaled to hundredths of a second. This is several times faster
    than ``round``, and fails on NaN, infinity and overflow even outside ANSI mode.
    """
    return f"cast(({value}) * INTERVAL '0.0001' SECOND * 10000 AS {MONEY})"


def fits_money_decimal(value: str) -> str:
    """Check whether ``to_money_decimal`` can convert the value. True for null, false for NaN."""
    return f"coalesce(abs(({value}) * 100) < 99999999.5D, true)"


def round_half_away(value: str, digits: int) -> str:
    """Round a double half away from zero, scaling first so its binary value decides ties. Never returns -0.0."""
    return f"(round(({value}) * {10**digits}) / {10**digits})"


def money_sum(value: str) -> str:
    """Build an exact decimal sum aggregate that returns null if every value is null."""
    return f"cast(sum({value}) AS {MONEY_SUM})"


def money_sum_or_zero(value: str) -> str:
    """Build an exact decimal sum aggregate that returns 0 if every value is null."""
    return f"cast(coalesce(sum({value}), 0) AS {MONEY_SUM})"


def money_mean(value: str) -> str:
    """Build a mean aggregate. A single division of whole numbers gives the double nearest the exact mean."""
    return f"try_divide(double(sum({value}) * 100), count({value}) * 100)"
