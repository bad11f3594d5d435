import math

import pytest

from tractwise.ml.conformal import error_margin

SCHEMA = "label double, prediction double"


@pytest.mark.parametrize(
    ("rows", "coverage", "margin"),
    [
        (99, 0.07, 7),
        (100, 0.9, 91),
        (9, 0.9, 9),
        (8, 0.9, math.inf),
        (0, 0.5, math.inf),
    ],
)
def test_margin_equals_absolute_error_at_conformal_rank(frame, rows, coverage, margin):
    calibration_df = frame(
        SCHEMA, [(0.0, float(n * (-1) ** n)) for n in range(1, rows + 1)]
    )
    assert error_margin(calibration_df, coverage) == margin


def test_null_and_non_finite_predictions_widen_margin(frame):
    predictions = [1.0, 2.0, 3.0, 4.0, None, math.nan, math.inf]
    assert (
        error_margin(
            frame(SCHEMA, [(0.0, prediction) for prediction in predictions]), 0.5
        )
        == 4
    )


def test_rejects_full_coverage(frame):
    with pytest.raises(ValueError, match="coverage"):
        error_margin(frame(SCHEMA, []), 1.0)
