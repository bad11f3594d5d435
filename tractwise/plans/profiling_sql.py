"""DuckDB reference queries for the exact jobs in :mod:`tractwise.plans.profiling`."""

from tractwise.districts import ATTRIBUTE_COLUMNS, NUMERIC_COLUMNS
from tractwise.plans.inputs_sql import (
    DISTRICTS,
    INCOME_BAND,
    REQUESTS,
    for_each,
    unpivot_sql,
)
from tractwise.plans.profiling import LONG_TAILED

_COLUMN_PROFILE_TEMPLATE = f"""
SELECT '{{0}}' AS column_name, {{1}} AS position,
       replace(lower(typeof(min({{0}}))), 'varchar', 'string') AS data_type,
       count(*) AS n_rows, count({{0}}) AS n_present, count(*) - count({{0}}) AS n_missing
FROM {DISTRICTS}
"""

COLUMN_PROFILE = for_each(
    _COLUMN_PROFILE_TEMPLATE, ["row_id", *ATTRIBUTE_COLUMNS, "town_id"], "UNION ALL"
)

DESCRIBE_COLUMNS = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM {unpivot_sql(DISTRICTS, NUMERIC_COLUMNS)} GROUP BY column_name
"""

VALUE_COUNTS = """
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank
FROM (SELECT 'ocean_proximity' AS column_name, ocean_proximity AS value FROM districts
      UNION ALL SELECT 'town_id', town_id::VARCHAR FROM districts)
WHERE value IS NOT NULL GROUP BY column_name, value
"""

CATEGORY_SHARES = f"""
SELECT ocean_proximity, count(*) AS n, count(*) / (SELECT count(*) FROM {REQUESTS}) AS share
FROM {REQUESTS} WHERE ocean_proximity IS NOT NULL GROUP BY ocean_proximity
"""

INCOME_STRATA = f"""
SELECT {INCOME_BAND} AS income_cat, count(*) AS n,
       count(*) FILTER (coalesce(ceil(median_income / 1.5::DOUBLE) > 5, true)) AS n_replaced,
       min(median_income) AS min_income, max(median_income) AS max_income
FROM {DISTRICTS} GROUP BY income_cat
"""

_UNPIVOT_MEASURES = (
    f"UNPIVOT INCLUDE NULLS (x FOR name IN ({', '.join(NUMERIC_COLUMNS)}))"
)

CORRELATION_MATRIX = f"""
WITH cells AS (SELECT row_id, name, x FROM {DISTRICTS} {_UNPIVOT_MEASURES})
SELECT a.name AS x_column, b.name AS y_column, count(a.x * b.x) AS n,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS r
FROM cells a JOIN cells b USING (row_id) GROUP BY x_column, y_column
"""

VALUE_SPIKES = """
SELECT median_house_value, count(*) AS n, n / sum(count(*)) OVER () AS share,
       median_house_value = max(median_house_value) OVER () AS is_cap
FROM districts WHERE isfinite(median_house_value) GROUP BY median_house_value
QUALIFY is_cap OR n * 500 >= sum(count(*)) OVER ()
"""


def _histogram_sql(unpivoted_sql: str) -> str:
    return f"""
WITH cells AS (SELECT * FROM {unpivoted_sql} WHERE x IS NOT NULL),
axes AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor((x - lo) / (hi - lo) * 50), 49)::INT AS bin, count(*) AS n
    FROM cells JOIN axes USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, lo + (hi - lo) * bin / 50 AS lower_edge,
       lo + (hi - lo) * (bin + 1) / 50 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM axes) LEFT JOIN counts USING (column_name, bin)
"""


HISTOGRAMS = _histogram_sql(unpivot_sql(DISTRICTS, NUMERIC_COLUMNS))
LOG_HISTOGRAM = _histogram_sql(
    f"(SELECT column_name, ln(if(x > 0, x, NULL)) AS x FROM {unpivot_sql(DISTRICTS, LONG_TAILED)})"
)
