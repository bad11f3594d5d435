"""Numeric expressions that treat NaN and infinity as null and never raise on division."""

from tractwise.functions.sql import literal


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double, returning null if it is NaN or infinite."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two finite numbers, returning null for a zero divisor or a non-finite result."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def safe_ratio(numerator: str, denominator: str) -> str:
    """Like :func:`safe_divide`, but also return null if either operand is null or non-finite."""
    return safe_divide(finite_or_null(numerator), finite_or_null(denominator))


def safe_log(value: str) -> str:
    """Return the natural logarithm of a finite, positive value, or null otherwise."""
    return f"ln({finite_or_null(value)})"


def bucket(value: str, width: float) -> str:
    """Return the index of the fixed-width, right-closed bucket: ``(0, width]`` is bucket 1."""
    return f"ceil({finite_or_null(value)} / {literal(width)})"


def capped_bucket(value: str, width: float, cap: int) -> str:
    """Like :func:`bucket`, but assign higher buckets and missing values to bucket ``cap``."""
    return f"least({bucket(value, width)}, {literal(cap)})"


def equal_width_bin(value: str, low: str, high: str, n_bins: str) -> str:
    """Return the equal-width bin index of a non-null ``value``. The last bin includes ``high``."""
    return f"int(least(floor(try_divide({value} - {low}, {high} - {low}) * {n_bins}), {n_bins} - 1))"
