"""Seeded pseudo-random values derived deterministically from a row's key."""

from tractwise.functions.sql import literal


def seeded_digest(key: str, seed: int, salt: str) -> str:
    """Return the MD5 hex digest of ``<seed>:<salt>:<key>``, reproducible in any SQL engine."""
    return f"md5(concat({literal(f'{seed}:{salt}:')}, string({key})))"


def seeded_fraction(key: str, seed: int) -> str:
    """Return a uniform value in ``[0, 1)``. Keys hash as strings, so integer width is ignored."""
    return f"shiftrightunsigned(xxhash64({literal(seed)}, string({key})), 11) / {literal(2.0**53)}"
