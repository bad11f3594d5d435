"""Single-machine reference implementations for checking Spark logic that SQL cannot express."""

import csv
import gzip
import hashlib
import io
import math
import re
import tarfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tractwise.districts import CATEGORY, INCOME, FEATURE_COLUMNS, RATIO_FEATURES, VALUE

NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")


def parse_line(line: str) -> tuple | None:
    """Parse a CSV line into ten typed fields, or return ``None`` if it is malformed."""
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),){10}', line + ","):
        return None
    fields = [
        text.replace("\0", "\r")
        for text in next(csv.reader([line.replace("\r", "\0")]))
    ]
    *numeric_fields, category = (
        None if text in NULL_TOKENS else text for text in fields
    )
    if any(set(text or "") - set("0123456789+-.eE ") for text in numeric_fields):
        return None
    try:
        values = [None if text is None else float(text) for text in numeric_fields]
    except ValueError:
        return None
    return (
        None if any(math.isinf(value or 0) for value in values) else (*values, category)
    )


def data_lines(text: str) -> list[tuple[int, str]]:
    """Return ``(line_no, line)`` for each non-empty line after the header."""
    lines = enumerate(re.split(r"\r?\n", text.removeprefix("\ufeff")), start=1)
    return [(line_no, line) for line_no, line in lines if line][1:]


def archive_members(
    content: bytes | None,
) -> list[tuple[tarfile.TarInfo, str | None]] | None:
    """Return each member with its text (CSV files only), or ``None`` for an unreadable archive."""
    try:
        tar_bytes = gzip.decompress(content)
        with tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:") as archive:
            members = [
                (
                    (
                        member,
                        archive.extractfile(member).read().decode(errors="replace"),
                    )
                    if member.isfile() and member.name.lower().endswith(".csv")
                    else (member, None)
                )
                for member in archive.getmembers()
            ]
    except (TypeError, OSError, EOFError, tarfile.TarError):
        return None
    return members if tar_bytes.endswith(bytes(1024)) else None


def archive_lines(data_dir: str) -> Iterator[tuple[int, int, int, tuple | None]]:
    """Yield ``(archive_id, member_no, line_no, fields)`` for every data line, in sorted order."""
    table = pd.read_parquet(f"{data_dir}/district_archives.parquet").sort_values(
        "archive_id"
    )
    for archive_id, content in zip(table.archive_id, table.content, strict=True):
        texts = [text for _, text in archive_members(content) or [] if text is not None]
        for member_no, text in enumerate(texts):
            for line_no, line in data_lines(text):
                yield archive_id, member_no, line_no, parse_line(line)


def archive_rows(data_dir: str) -> list[tuple]:
    return [(*origin, *fields) for *origin, fields in archive_lines(data_dir) if fields]


def digest(salt: str, key) -> str:
    return hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()


def choose_test_keys(strata: dict) -> set:
    """Return the keys of a 20% stratified test sample, given a key-to-stratum mapping."""
    groups: dict = {}
    for key in sorted(strata, key=lambda key: digest("split", key)):
        groups.setdefault(strata[key], []).append(key)
    total, n_test = len(strata), -(-len(strata) // 5)
    quotas = {stratum: len(keys) * n_test // total for stratum, keys in groups.items()}
    by_remainder = sorted(
        groups, key=lambda g: (-(len(groups[g]) * n_test % total), g is None, g)
    )
    for stratum in by_remainder[: n_test - sum(quotas.values())]:
        quotas[stratum] += 1
    return {key for stratum, keys in groups.items() for key in keys[: quotas[stratum]]}


def income_band(income: float | None) -> int:
    return (
        min(math.ceil(income / 1.5), 5)
        if income is not None and math.isfinite(income)
        else 5
    )


def fold_numbers(keys, n_folds: int) -> np.ndarray:
    fold_ids = np.empty(len(keys), dtype=int)
    order = np.argsort([digest("fold", key) for key in keys])
    for fold, indices in enumerate(np.array_split(order, n_folds)):
        fold_ids[indices] = fold
    return fold_ids


def read_clean(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def read_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the valid raw district rows as a stratified ``(train, test)`` split."""
    df = read_clean(data_dir, "districts")
    test_keys = choose_test_keys(
        dict(zip(df.row_id, map(income_band, df[INCOME]), strict=True))
    )
    df = df.dropna(subset=[VALUE, CATEGORY])
    train_df = df[~df.row_id.isin(test_keys)]
    test_df = df[df.row_id.isin(test_keys)]
    return train_df, test_df[test_df[CATEGORY].isin(train_df[CATEGORY])]


def fit_preprocessor(
    train_df: pd.DataFrame, strategy: str = "median"
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit on the training data and return a function that maps raw rows to a feature matrix."""
    inputs = train_df[list(FEATURE_COLUMNS)]
    fill_values = (
        inputs.mode().iloc[0] if strategy == "most_frequent" else inputs.agg(strategy)
    )

    def featurize(df: pd.DataFrame) -> pd.DataFrame:
        imputed = df[list(FEATURE_COLUMNS)].fillna(fill_values)
        ratios = {
            name: imputed[numer] / imputed[denom]
            for name, numer, denom in RATIO_FEATURES
        }
        return imputed.assign(**ratios).replace([np.inf, -np.inf], np.nan)

    mean = featurize(train_df).mean()
    scale = featurize(train_df).std(ddof=0).replace(0, 1)
    categories = sorted(set(train_df[CATEGORY]))
    return lambda df: np.column_stack(
        [
            ((featurize(df) - mean) / scale).fillna(0),
            *(df[CATEGORY] == c for c in categories),
        ]
    )


def fit_least_squares(
    x: np.ndarray, y: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)[0]
    return lambda x_new: (x_new - x.mean(axis=0)) @ weights + y.mean()


def rmse(labels, predictions) -> float:
    return float(
        np.sqrt(np.mean(np.square(np.asarray(labels) - np.asarray(predictions))))
    )


def fold_rmses(
    fit: Callable, x: np.ndarray, y: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    holdout_masks = [fold_ids == fold for fold in np.unique(fold_ids)]
    return np.array(
        [rmse(y[mask], fit(x[~mask], y[~mask])(x[mask])) for mask in holdout_masks]
    )


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * np.square(a[:, None, :] - b[None, :, :]).sum(axis=2))


class ExactSvr(NamedTuple):
    """SVR solution with per-row coefficients and the dual objective (a primal lower bound)."""

    coefficients: np.ndarray
    intercept: float
    minimum: float


def solve_svr_dual(
    gram: np.ndarray, y: np.ndarray, cost: float, epsilon: float = 0.1
) -> ExactSvr:
    """Solve the exact SVR dual quadratic programme with a primal-dual interior point method."""
    n = len(y)
    signs = np.array([[1.0], [-1.0]])
    scale = y.std() or 1.0
    alpha = np.full((2, n), cost / 2)
    intercept = float(np.median(y))
    z_lower = np.full((2, n), scale)
    z_upper = np.full((2, n), scale)
    for _ in range(100):
        slack = cost - alpha
        barrier = 0.1 * np.mean(alpha * z_lower + slack * z_upper)
        if barrier < 1e-11 * cost * scale:
            break
        residuals = gram @ (alpha[0] - alpha[1]) + intercept - y
        gradient = signs * residuals + epsilon - barrier / alpha + barrier / slack
        inv_diag = 1 / (z_lower / alpha + z_upper / slack)
        kkt_matrix = np.pad(
            gram + np.diag(1 / inv_diag.sum(axis=0)), (0, 1), constant_values=1.0
        )
        kkt_matrix[-1, -1] = 0
        rhs = -(signs * gradient * inv_diag).sum(axis=0) / inv_diag.sum(axis=0)
        direction = np.linalg.solve(kkt_matrix, np.append(rhs, -(signs * alpha).sum()))
        step = -inv_diag * (gradient + signs * (gram @ direction[:-1] + direction[-1]))
        dz_lower = (barrier - z_lower * step) / alpha - z_lower
        dz_upper = (barrier + z_upper * step) / slack - z_upper
        max_ratio = np.max(
            [-step / alpha, step / slack, -dz_lower / z_lower, -dz_upper / z_upper]
        )
        step_size = 0.99 / max(max_ratio, 0.99)
        alpha = alpha + step_size * step
        intercept = intercept + step_size * direction[-1]
        z_lower = z_lower + step_size * dz_lower
        z_upper = z_upper + step_size * dz_upper
    beta = alpha[0] - alpha[1]
    dual_objective = y @ beta - epsilon * np.abs(beta).sum() - beta @ gram @ beta / 2
    return ExactSvr(beta, intercept, dual_objective)


def fit_linear_svr(
    x: np.ndarray, y: np.ndarray, cost: float
) -> Callable[[np.ndarray], np.ndarray]:
    solution = solve_svr_dual(x @ x.T, y, cost)
    return lambda x_new: x_new @ (x.T @ solution.coefficients) + solution.intercept
