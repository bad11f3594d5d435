"""DuckDB reference queries for the linear model in :mod:`tractwise.plans.models`."""

from tractwise.plans.features_sql import PREPARATION

# CTEs that solve the normal equations by Gauss-Jordan elimination, with the label as column -1,
# and expose predictions as ``scored``. The one-hot indicators sum to one and so replace the
# intercept; the features must have no other linear dependency.
LEAST_SQUARES = f"""RECURSIVE {PREPARATION},
equations AS (
    SELECT a.slot AS i, b.slot AS j, fsum(a.x * b.x) AS v
    FROM cells a JOIN cells b USING (part, id) WHERE part = 'train' GROUP BY ALL
    UNION ALL
    SELECT slot, -1, fsum(x * label) FROM cells WHERE part = 'train' GROUP BY slot
),
elimination AS (
    SELECT 0 AS step, * FROM equations
    UNION ALL
    SELECT step + 1, i, j, if(i = step, v / corner, v - in_row * in_column / corner)
    FROM (SELECT *, max(v) FILTER (i = step AND j = step) OVER () AS corner,
                 max(v) FILTER (j = step) OVER (PARTITION BY i) AS in_row,
                 max(v) FILTER (i = step) OVER (PARTITION BY j) AS in_column
          FROM elimination)
    WHERE corner IS NOT NULL
),
weights AS (SELECT i AS slot, arg_max(v, step) AS weight FROM elimination WHERE j = -1 GROUP BY i),
scored AS (
    SELECT part, id, label, fsum(x * weight) AS prediction
    FROM cells JOIN weights USING (slot) GROUP BY ALL
)"""

LINEAR_REGRESSION = f"""
WITH {LEAST_SQUARES}
SELECT id AS row_id, part = 'test' AS is_test, label, prediction FROM scored WHERE part <> 'request'
"""

LINEAR_BASELINE = f"""
WITH {LEAST_SQUARES}
SELECT part AS subset, count(id) AS n, avg((label - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM (VALUES ('train'), ('test')) parts(part) LEFT JOIN scored USING (part) GROUP BY part
"""
