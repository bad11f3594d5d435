"""Quoting and escaping of Spark SQL identifiers and literals."""

import math
import re
from collections.abc import Iterable
from numbers import Integral, Real

_PLAIN_TEXT = re.compile(r"[\w ,.:/<>=+-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: bool | int | float | str | None) -> str:
    """Format a value as a lossless SQL literal. Integers become bigint and floats become double."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Integral):
        return f"({int(value)}L)"
    if isinstance(value, Real):
        number = float(value)
        return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    # Hex literals are unaffected by the session's escaping and variable substitution settings.
    return f"string(X'{value.encode().hex()}')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"
