"""DuckDB reference queries for the exact results of :mod:`tractwise.plans.diagnostics`."""

from tractwise.districts import FEATURE_COLUMNS
from tractwise.plans.inputs_sql import DISTRICTS, REQUESTS, unpivot_sql
from tractwise.plans.models_sql import LINEAR_REGRESSION
from tractwise.plans.splitting_sql import STRATIFIED_SPLIT

ERROR_BY_TOWN = f"""
SELECT town_id, count(*) AS n, avg(label) AS mean_label, avg(prediction) AS mean_prediction,
       sqrt(avg((label - prediction) ** 2)) AS rmse,
       median(abs(label - prediction)) AS median_abs_error
FROM ({LINEAR_REGRESSION}) JOIN districts USING (row_id) WHERE is_test GROUP BY town_id
"""

INPUT_DRIFT_AUDIT = f"""
WITH split AS (SELECT * FROM {DISTRICTS} JOIN ({STRATIFIED_SPLIT}) USING (row_id)),
training AS (SELECT * FROM split WHERE NOT is_test),
test AS (SELECT * FROM split WHERE is_test),
cells AS (
    SELECT unnest(['test', 'requests']) AS compared_with, column_name, true AS own, x
    FROM {unpivot_sql("training", FEATURE_COLUMNS)}
    UNION ALL SELECT 'test', column_name, false, x FROM {unpivot_sql("test", FEATURE_COLUMNS)}
    UNION ALL SELECT 'requests', column_name, false, x FROM {unpivot_sql(REQUESTS, FEATURE_COLUMNS)}
),
gaps AS (
    SELECT *, count(x) FILTER (own) OVER so_far / nullif(count(x) FILTER (own) OVER whole, 0)
              - count(x) FILTER (NOT own) OVER so_far
                / nullif(count(x) FILTER (NOT own) OVER whole, 0) AS gap,
           x < min(x) FILTER (own) OVER whole OR x > max(x) FILTER (own) OVER whole AS outside
    FROM cells
    WINDOW whole AS (PARTITION BY compared_with, column_name), so_far AS (whole ORDER BY x)
)
SELECT compared_with, column_name, count(x) FILTER (own) AS n_train,
       count(x) FILTER (NOT own) AS n_other, count(*) FILTER (own AND x IS NULL) AS n_missing_train,
       count(*) FILTER (NOT own AND x IS NULL) AS n_missing_other, max(abs(gap)) AS distance,
       if(count(gap) > 0, count(*) FILTER (outside), NULL) AS n_outside
FROM gaps GROUP BY compared_with, column_name
"""
