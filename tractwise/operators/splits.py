"""Deterministic train/test splits and cross-validation folds.

Rows are ordered by a seeded digest of their key, which must be unique and non-null, so the result
is independent of partitioning and task retries. Exact split sizes do not require materialising
that order: once the digest at each split boundary is known, rows are assigned by comparing against
a constant, without a shuffle.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.types import BooleanType, IntegralType, StringType

from tractwise.functions.hashing import seeded_digest, seeded_fraction
from tractwise.functions.sql import array, literal, quote
from tractwise.operators.columns import with_expressions
from tractwise.operators.order_statistics import Span, RankTarget, locate_ranks
from tractwise.operators.ordering import (
    GROUP_SIZE,
    POSITION,
    with_group_position,
    with_position,
)

IS_TEST = "is_test"
SEED = 42
TEST_FRACTION = 0.2

# Up to this many strata, boundaries are inlined as literals; more strata use a distributed sort.
FEW_STRATA = 64

# Number of leading hex digits of a digest that a double can represent exactly.
PREFIX_DIGITS = 13

_DIGEST_UPPER_BOUND = "g"


def split_randomly(
    rows: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``fraction`` of the rows, rounded up."""
    return _split_series(
        _with_digest(rows, key, seed, "split"), key, [rows.count()], fraction
    )


def split_by_strata(
    rows: DataFrame,
    key: str,
    stratum: str,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` for a stratified split with an exact test set size.

    Each stratum gets a proportional quota of test rows, rounded down. Remaining rows are allocated
    by largest remainder, with ties broken by stratum in ascending order, nulls last.
    """
    sizes_df = rows.groupBy(quote(stratum)).agg(expr(f"count(*) AS {GROUP_SIZE}"))
    if isinstance(
        rows.schema[stratum].dataType, IntegralType | StringType | BooleanType
    ):
        strata = (
            sizes_df.orderBy(asc_nulls_last(quote(stratum)))
            .limit(FEW_STRATA + 1)
            .collect()
        )
        if len(strata) <= FEW_STRATA:
            literals = [literal(value) for value, _ in strata if value is not None]
            index_expr = f"array_position({array(literals)}, {quote(stratum)})"
            hashed_df = _with_digest(
                rows, key, seed, "split", f"int(nvl({index_expr} - 1, {len(literals)}))"
            )
            return _split_series(
                hashed_df, key, [size for _, size in strata] or [0], fraction
            )
    return _split_many_strata(rows, key, stratum, sizes_df, fraction, seed)


def split_by_key_hash(
    rows: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for approximately ``fraction`` of the rows.

    A row's assignment depends only on its key, so it stays stable as the table grows.
    """
    is_test = f"{seeded_fraction(quote(key), seed)} < {literal(float(_to_fraction(fraction)))}"
    return with_expressions(rows, {IS_TEST: is_test})


def with_folds(
    rows: DataFrame, key: str, folds: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Add a zero-based fold column for each ``column name: number of folds`` entry.

    Folds are contiguous ranges in digest order. With k folds over n rows, the first ``n mod k``
    folds have one extra row.
    """
    if min(folds.values()) < 2:
        raise ValueError("cross-validation needs at least two folds")
    total = rows.count()
    start_ranks = {
        name: [
            RankTarget(0, fold * (total // k) + min(fold, total % k))
            for fold in range(1, k)
        ]
        for name, k in folds.items()
    }
    hashed_df = _with_digest(rows, key, seed, "fold")
    boundaries = _find_split_boundaries(
        hashed_df, key, [total], set().union(*start_ranks.values())
    )

    def build_fold_expr(targets: Sequence[RankTarget]) -> str:
        branches = (
            f"WHEN {_before([boundaries[t]], key)} THEN {i}"
            for i, t in enumerate(targets)
        )
        return f"CASE {' '.join(branches)} ELSE {len(targets)} END"

    fold_exprs = {
        name: build_fold_expr(targets) for name, targets in start_ranks.items()
    }
    return with_expressions(hashed_df, fold_exprs).drop("_digest", "_series")


class _SplitBoundary(NamedTuple):
    """A split point in digest order.

    A row precedes it if its digest is below ``bound`` or, for rare ties, its key is in ``keys``.
    """

    bound: str
    keys: Sequence[str] = ()


def _split_series(
    hashed_df: DataFrame, key: str, sizes: Sequence[int], fraction: float
) -> DataFrame:
    quotas = _apportion(_test_size(sum(sizes), fraction), sizes)
    targets = [RankTarget(series, quota) for series, quota in enumerate(quotas)]
    boundaries = _find_split_boundaries(hashed_df, key, sizes, targets)
    is_test = _before([boundaries[target] for target in targets], key)
    return with_expressions(hashed_df, {IS_TEST: is_test}).drop("_digest", "_series")


def _split_many_strata(
    rows: DataFrame,
    key: str,
    stratum: str,
    sizes_df: DataFrame,
    fraction: float,
    seed: int,
) -> DataFrame:
    total = rows.count()
    test_size = _test_size(total, fraction)
    quota, remainder = map(expr, _test_quota_sql(GROUP_SIZE, total, fraction))
    stratum_col = col(quote(stratum))

    def build_extra_row_condition() -> Column:
        unallocated = test_size - (sizes_df.agg(F.sum(quota)).first()[0] or 0)
        if not unallocated:
            return lit(False)
        ranked_df = with_position(
            sizes_df, [remainder.desc(), stratum_col.asc_nulls_last()]
        )
        min_remainder, last_stratum = (
            ranked_df.filter(col(POSITION) == unallocated - 1)
            .select(remainder, stratum_col)
            .first()
        )
        wins_tie = (
            lit(True)
            if last_stratum is None
            else stratum_col.isNotNull() & (stratum_col <= lit(last_stratum))
        )
        return (remainder > min_remainder) | ((remainder == min_remainder) & wins_tie)

    hashed_df = _with_digest(rows, key, seed, "split").drop("_series")
    indexed_df = with_group_position(hashed_df, stratum, ["_digest", quote(key)])
    is_test = col(POSITION) < quota + build_extra_row_condition().cast("int")
    return indexed_df.withColumn(IS_TEST, is_test).drop("_digest", POSITION, GROUP_SIZE)


def _to_fraction(fraction: float) -> Fraction:
    """Validate a test fraction and convert it to a simple ratio, e.g. 0.07 to 7/100."""
    if not 0 < fraction < 1:
        raise ValueError(f"the test fraction must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(math.ceil(10_000 / fraction))


def _test_size(total: int, fraction: float) -> int:
    return math.ceil(total * _to_fraction(fraction))


def _test_quota_sql(size: str, total: int, fraction: float) -> tuple[str, str]:
    """Build SQL expressions for the quotient and remainder of ``size * test set size / total``.

    The product overflows 64 bits at a few billion rows, and decimal division is very slow. With
    the fraction written as p/q, extracting ``size * p div q`` first keeps the residual small.
    """
    p, q = _to_fraction(fraction).as_integer_ratio()
    excess = q * _test_size(total, fraction) - p * total
    residual = f"(({size} * {p} % {q} * {total} + {size} * {excess}) div {q})"
    return f"{size} * {p} div {q} + {residual} div {total}", f"{residual} % {total}"


def _apportion(total_quota: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total_quota`` by the largest remainder method, breaking ties by lowest index."""
    shares = [divmod(size * total_quota, sum(sizes) or 1) for size in sizes]
    unallocated = total_quota - sum(quota for quota, _ in shares)
    round_up_indices = sorted(range(len(sizes)), key=lambda index: -shares[index][1])[
        :unallocated
    ]
    return [
        quota + (index in round_up_indices) for index, (quota, _) in enumerate(shares)
    ]


def _with_digest(
    rows: DataFrame, key: str, seed: int, purpose: str, series_expr: str = "0"
) -> DataFrame:
    digest_expr = seeded_digest(quote(key), seed, purpose)
    return with_expressions(rows, {"_digest": digest_expr, "_series": series_expr})


def _find_split_boundaries(
    hashed_df: DataFrame, key: str, sizes: Sequence[int], targets: Iterable[RankTarget]
) -> dict[RankTarget, _SplitBoundary]:
    """For each target, find the boundary preceded by exactly ``rank`` rows of its series."""
    boundaries, estimated_spans = {}, {}
    for target in sorted(targets):
        if 0 < target.rank < sizes[target.series]:
            estimated_spans[target] = _estimate_rank_span(
                target.rank, sizes[target.series]
            )
        else:
            boundaries[target] = _SplitBoundary(
                _DIGEST_UPPER_BOUND if target.rank else ""
            )
    prefixes_df = hashed_df.selectExpr(
        "_series AS series",
        f"double(conv(left(_digest, {PREFIX_DIGITS}), 16, 10)) AS value",
    )
    for target, location in locate_ranks(prefixes_df, estimated_spans).items():
        prefix = f"{int(location.low):0{PREFIX_DIGITS}x}"
        keys = []
        if location.below < target.rank:
            # The boundary falls among rows with the same prefix; break ties by full digest and key.
            tied_df = hashed_df.filter(
                f"_series = {target.series} AND startswith(_digest, '{prefix}')"
            )
            sorted_df = tied_df.orderBy("_digest", quote(key)).selectExpr(
                f"string({quote(key)})"
            )
            keys = [value for (value,) in sorted_df.take(target.rank - location.below)]
        boundaries[target] = _SplitBoundary(prefix, keys)
    return boundaries


def _before(boundaries: Sequence[_SplitBoundary], key: str) -> str:
    """Build a SQL predicate for rows preceding their series' boundary, given one per series."""
    condition = f"_digest < get({array(literal(b.bound) for b in boundaries)}, _series)"
    if keys := [literal(value) for b in boundaries for value in b.keys]:
        condition += f" OR string({quote(key)}) IN ({', '.join(keys)})"
    return condition


def _estimate_rank_span(rank: int, size: int) -> Span:
    """Estimate the range of digest prefixes that contains ``rank``.

    Digests are uniformly distributed, so the range is centred on ``rank / size`` of the prefix
    space, with a margin of at least five standard deviations.
    """
    scale = 16.0**PREFIX_DIGITS
    margin = 2.5 / math.sqrt(size)
    centre = rank / size
    return Span(
        (centre - margin) * scale,
        (centre + margin) * scale,
        math.ceil(2 * margin * size),
    )
