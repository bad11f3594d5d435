"""DuckDB SQL equivalents of the prediction queries in :mod:`tractwise.plans.valuation`."""

from tractwise.plans.features_sql import REQUEST_STATUS
from tractwise.plans.inputs_sql import REQUESTS, VALID_REPORTS
from tractwise.plans.models_sql import LEAST_SQUARES, LINEAR_REGRESSION

SCORED_REQUESTS = f"""
WITH {LEAST_SQUARES}
SELECT request_id, row_id, requested_at, {REQUEST_STATUS} AS status, prediction
FROM {REQUESTS} LEFT JOIN categories USING (ocean_proximity)
LEFT JOIN scored ON part = 'request' AND id = request_id
"""

SCORE_NEW_DISTRICTS = f"SELECT * EXCLUDE (requested_at) FROM ({SCORED_REQUESTS})"

PREDICTION_INTERVALS = f"""
WITH errors AS (SELECT abs(label - prediction) AS miss FROM ({LINEAR_REGRESSION}) WHERE is_test),
chosen AS (
    SELECT miss FROM errors
    QUALIFY row_number() OVER (ORDER BY miss) = (9 * (count(*) OVER () + 1) + 9) // 10
),
margin AS (SELECT coalesce(min(miss), 'inf'::DOUBLE) FROM chosen)
SELECT *, prediction - (FROM margin) AS low, prediction + (FROM margin) AS high
FROM ({SCORE_NEW_DISTRICTS})
"""

LATEST_VALUATIONS = f"""
SELECT row_id, request_id, requested_at, prediction FROM ({SCORED_REQUESTS}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

PREDICTIONS_WITH_LABELS = f"""
SELECT row_id, request_id, report_id, label, prediction
FROM ({LATEST_VALUATIONS}) JOIN {VALID_REPORTS} USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, report_id DESC) = 1
"""
