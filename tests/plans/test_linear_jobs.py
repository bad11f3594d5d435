"""Test least-squares jobs against a NumPy reference on the edge-case tables."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    fit_least_squares,
    fit_preprocessor,
    fold_numbers,
    fold_rmses,
    read_clean,
    rmse,
    read_train_test_split,
)
from tests.comparing import assert_same_rows, records
from tractwise.districts import CATEGORY, VALUE
from tractwise.plans import valuation


@pytest.fixture(scope="module")
def sides(odd_dir):
    return read_train_test_split(odd_dir)


@pytest.fixture(scope="module")
def matrix(sides):
    """Return the training feature matrix, labels and 10-fold assignments."""
    training, _ = sides
    x = fit_preprocessor(training)(training)
    return x, training[VALUE].to_numpy(), fold_numbers(training.row_id, 10)


def summarise_cv_errors(
    variants: dict, y: np.ndarray, folds: np.ndarray
) -> list[tuple]:
    errors = {
        name: fold_rmses(fit_least_squares, x, y, folds) for name, x in variants.items()
    }
    return [
        (name, variants[name].shape[1], e.mean(), e.std()) for name, e in errors.items()
    ]


def test_refitting_adds_only_new_districts(spark, odd_dir, sides, folder):
    training, test = sides
    requests = read_clean(odd_dir, "new_districts")
    reports = read_clean(odd_dir, "reported_values")
    valid_requests = requests[requests[CATEGORY].isin(training[CATEGORY])]
    latest_requests = (
        valid_requests.sort_values(["requested_at", "request_id"])
        .groupby("row_id")
        .tail(1)
    )
    latest_reports = (
        reports.dropna()
        .sort_values(["reported_at", "report_id"])
        .groupby("row_id")
        .tail(1)
    )
    new_rows = pd.merge(latest_requests, latest_reports, on="row_id")
    new_rows = new_rows[~new_rows.row_id.isin(read_clean(odd_dir, "districts").row_id)]

    expected = []
    for name, rows in {
        "before": training,
        "after": pd.concat([training, new_rows]),
    }.items():
        preprocess = fit_preprocessor(rows)
        predictions = fit_least_squares(preprocess(rows), rows[VALUE].to_numpy())(
            preprocess(test)
        )
        expected.append((name, len(rows), len(test), rmse(test[VALUE], predictions)))
    result_df = valuation.refit_with_reported_values(spark, odd_dir, folder.root)
    assert_same_rows(records(result_df), expected)
    assert len(folder.find("model_{before,after}")) == 2
