"""DuckDB reference queries for :mod:`tractwise.plans.exploration`."""

from tractwise.districts import NUMERIC_COLUMNS, RATIO_FEATURES
from tractwise.plans.exploration import PAIRED
from tractwise.plans.inputs_sql import DISTRICTS, for_each
from tractwise.plans.splitting_sql import STRATIFIED_SPLIT
from tractwise.plans.tables_sql import RATIO_EXPRESSIONS

_FEATURES = (*NUMERIC_COLUMNS, *(name for name, _, _ in RATIO_FEATURES))
_LABEL_CORRELATION = f"""
SELECT '{{0}}' AS feature, {{1}} < {len(NUMERIC_COLUMNS)} AS is_measure,
       count({{0}} * median_house_value) AS n, corr({{0}}, median_house_value) AS raw
FROM training
"""

EXPLORE_TRAINING_SET = f"""
WITH training AS (
    SELECT *, {RATIO_EXPRESSIONS}
    FROM {DISTRICTS} JOIN ({STRATIFIED_SPLIT}) USING (row_id) WHERE NOT is_test
),
correlations AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS r
    FROM ({for_each(_LABEL_CORRELATION, _FEATURES, "UNION ALL")})
)
SELECT feature, n, r,
       if(is_measure, row_number() OVER (PARTITION BY is_measure
                                         ORDER BY r DESC NULLS LAST, feature), NULL)::INT
           AS rank_before,
       (row_number() OVER (ORDER BY r DESC NULLS LAST, feature))::INT AS rank_after
FROM correlations
"""

DENSITY_GRID = f"""
SELECT plot, floor(x)::BIGINT AS x_cell, floor(y)::BIGINT AS y_cell, count(*) AS n
FROM (SELECT 'map' AS plot, longitude * 10 AS x, latitude * 10 AS y FROM {DISTRICTS}
      UNION ALL
      SELECT 'income_value', median_income * 4, median_house_value / 10000 FROM {DISTRICTS})
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""

WEIGHTED_GRID = f"""
SELECT floor(longitude * 10)::BIGINT AS x_cell, floor(latitude * 10)::BIGINT AS y_cell,
       count(*) AS n, sum(population) / 100 AS weight, avg(median_house_value) AS mean_value
FROM {DISTRICTS} WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY x_cell, y_cell
"""

_CELLS = f"SELECT row_id, '{{0}}' AS name, {{1}} AS place, {{0}} AS x FROM {DISTRICTS}"

PAIR_GRIDS = f"""
WITH ranged AS (
    SELECT *, min(x) OVER (PARTITION BY name) AS lo, max(x) OVER (PARTITION BY name) AS hi
    FROM ({for_each(_CELLS, PAIRED, " UNION ALL ")}) WHERE x IS NOT NULL
),
cells AS (SELECT *, if(lo = hi, 0.5, (x - lo) / (hi - lo)) AS along FROM ranged),
points AS (
    SELECT a.name AS x_column, b.name AS y_column, a.along AS x, b.along AS y,
           if(a.place = b.place, 10, 50) AS bins
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place <= b.place
)
SELECT x_column, y_column, least(floor(x * bins), bins - 1)::INT AS x_bin,
       least(floor(y * bins), bins - 1)::INT AS y_bin, count(*) AS n
FROM points GROUP BY ALL
"""
