"""Model-agnostic prediction intervals using split conformal prediction (Lei et al., 2018)."""

import math
import sys
from fractions import Fraction

from pyspark.sql import DataFrame

from tractwise.functions.sql import literal
from tractwise.ml.slots import PREDICTION
from tractwise.operators.columns import LABEL, stack_values
from tractwise.operators.order_statistics import Span, RankTarget, locate_ranks
from tractwise.operators.statistics import column_moments


def error_margin(calibration_df: DataFrame, coverage: float) -> float:
    """Return a bound on a new row's absolute error that holds with probability >= ``coverage``.

    The guarantee applies to rows from the same distribution as ``calibration_df``, whose labels
    must be held out from training. Given its n absolute errors, the margin is the one at rank
    ``ceil((n + 1) * coverage)``, or infinity if there are too few rows. A missing or non-finite
    error is treated as the largest finite float.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, not {coverage}")
    error_sql = f"least(abs({LABEL} - {PREDICTION}), {literal(sys.float_info.max)})"
    errors_df = calibration_df.selectExpr(f"{error_sql} AS error")
    moments = column_moments(errors_df, ["error"])["error"]
    target = RankTarget(0, math.ceil((moments.n + 1) * Fraction(str(coverage))) - 1)
    if target.rank >= moments.n:
        return math.inf
    full_span = Span(moments.low, moments.high, moments.n)
    return locate_ranks(stack_values(errors_df, ["error"]), {target: full_span})[
        target
    ].low
