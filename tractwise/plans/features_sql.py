"""DuckDB reference queries for the exact jobs in :mod:`tractwise.plans.features`."""

from tractwise.districts import FEATURE_COLUMNS, RATIO_FEATURES
from tractwise.plans.features import DEFAULT_SLOT_SCORES
from tractwise.plans.inputs_sql import DISTRICTS, REQUESTS, for_each
from tractwise.plans.splitting_sql import STRATIFIED_SPLIT
from tractwise.plans.tables_sql import RATIO_EXPRESSIONS

_NUMERIC = (*FEATURE_COLUMNS, *(name for name, _, _ in RATIO_FEATURES))


def _impute_sql(key: str, table: str, fill_query: str) -> str:
    columns = for_each("coalesce({0}, (" + fill_query + "), 0) AS {0}", FEATURE_COLUMNS)
    return f"WITH known AS {DISTRICTS} SELECT {key}, {columns} FROM {table}"


IMPUTE_MEDIAN = _impute_sql("row_id", DISTRICTS, "SELECT median({0}) FROM known")
IMPUTE_MEAN = _impute_sql("request_id", REQUESTS, "SELECT avg({0}) FROM known")
IMPUTE_MODE = _impute_sql(
    "request_id",
    REQUESTS,
    "SELECT {0} FROM known WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1",
)

_SCALE = "if(min({0}) < max({0}), stddev_pop({0}), 1)"
_MOMENTS = "coalesce(avg({0}), 0) AS {0}_mean, " + _SCALE + " AS {0}_scale"
_SCALED = "({0} - (SELECT {0}_mean FROM moments)) / (SELECT {0}_scale FROM moments)"

STANDARDIZE = f"""
WITH moments AS (SELECT {for_each(_MOMENTS, FEATURE_COLUMNS)} FROM {DISTRICTS})
SELECT row_id, {for_each(_SCALED + " AS {0}", FEATURE_COLUMNS)} FROM {DISTRICTS}
"""


def _category_encoding_sql(table: str) -> str:
    return f"""(
    SELECT ocean_proximity, (row_number() OVER (ORDER BY ocean_proximity) - 1)::INT AS code,
           repeat('0', code) || '1' || repeat('0', count(*) OVER () - code - 1) AS indicators
    FROM {table} WHERE ocean_proximity IS NOT NULL GROUP BY ocean_proximity
)"""


REQUEST_STATUS = """CASE WHEN ocean_proximity IS NULL THEN 'no_category'
                         WHEN indicators IS NULL THEN 'unseen_category' ELSE 'ok' END"""

LABEL_ENCODE = f"""
SELECT request_id, ocean_proximity, code
FROM {REQUESTS} LEFT JOIN {_category_encoding_sql("new_districts")} USING (ocean_proximity)
"""

ONE_HOT_ENCODE = f"""
SELECT request_id, {REQUEST_STATUS} AS status, code AS hot_index, indicators
FROM {REQUESTS} LEFT JOIN {_category_encoding_sql("districts")} USING (ocean_proximity)
"""

_NUMERIC_SLOT = """
SELECT {1} AS slot, '{0}' AS feature, {0}_mean AS mean, {0}_scale AS scale FROM moments
"""

# CTEs that apply the same feature preparation to districts and requests. A row's ``part`` is
# train, test or request, and ``cells`` is in long format: one row per prepared row and slot.
PREPARATION = f"""
raw AS MATERIALIZED (
    SELECT if(is_test, 'test', 'train') AS part, row_id AS id, median_house_value AS label,
           {", ".join(FEATURE_COLUMNS)}, ocean_proximity
    FROM {DISTRICTS} JOIN ({STRATIFIED_SPLIT}) USING (row_id)
    WHERE median_house_value IS NOT NULL AND ocean_proximity IS NOT NULL
    UNION ALL
    SELECT 'request', request_id, NULL, {", ".join(FEATURE_COLUMNS)}, ocean_proximity FROM {REQUESTS}
),
training AS (SELECT * FROM raw WHERE part = 'train'),
categories AS {_category_encoding_sql("training")},
fills AS (SELECT {for_each("coalesce(median({0}), 0) AS {0}_fill", FEATURE_COLUMNS)} FROM training),
filled AS (
    SELECT * REPLACE ({for_each("coalesce({0}, (SELECT {0}_fill FROM fills)) AS {0}", FEATURE_COLUMNS)})
    FROM raw
),
derived AS (SELECT *, {RATIO_EXPRESSIONS} FROM filled),
moments AS (SELECT {for_each(_MOMENTS, _NUMERIC)} FROM derived WHERE part = 'train'),
prepared AS MATERIALIZED (
    SELECT part, id, label, {for_each("coalesce(" + _SCALED + ", 0) AS {0}", _NUMERIC)}, indicators
    FROM derived JOIN categories USING (ocean_proximity)
),
slots AS (
    {for_each(_NUMERIC_SLOT, _NUMERIC, "UNION ALL")}
    UNION ALL
    SELECT {len(_NUMERIC)} + code, 'ocean_proximity=' || ocean_proximity, NULL, NULL FROM categories
),
cells AS (
    SELECT part, id, label, unnest(vector) AS x, generate_subscripts(vector, 1) - 1 AS slot
    FROM (SELECT *, [{", ".join(_NUMERIC)}] || string_split(indicators, '')::DOUBLE[] AS vector
          FROM prepared)
)"""

PREPARE_FEATURES = f"""
WITH {PREPARATION}
SELECT id AS row_id, part = 'test' AS is_test, * EXCLUDE (part, id)
FROM prepared WHERE part <> 'request'
"""

PREPARE_NEW_ROWS = f"""
WITH {PREPARATION}
SELECT id AS request_id, * EXCLUDE (part, id, label) FROM prepared WHERE part = 'request'
"""

PREPARATION_STATE = f"""
WITH {PREPARATION}
SELECT slot, feature, (SELECT [{for_each("{0}_fill", FEATURE_COLUMNS)}] FROM fills)[slot + 1] AS fill_value,
       mean, scale
FROM slots
"""

RANK_FEATURES = f"""
WITH {PREPARATION},
scores AS (
    SELECT slot, if(min(x) < max(x) AND min(label) < max(label), abs(corr(x, label)), 0) AS score
    FROM cells WHERE part = 'train' GROUP BY slot
)
SELECT slot, feature, score,
       (row_number() OVER (ORDER BY round(score, 9) DESC, feature DESC))::INT AS rank,
       row_number() OVER (ORDER BY round(score, 9) DESC, slot) <= 5 AS in_top_5
FROM slots JOIN scores USING (slot)
"""

SELECT_TOP_FEATURES = f"""
WITH {PREPARATION},
kept AS (
    SELECT slot FROM slots
    ORDER BY coalesce({list(DEFAULT_SLOT_SCORES)}[slot + 1], 0) DESC, slot LIMIT 5
),
vectors AS (
    SELECT id AS row_id, string_agg(slot, ',' ORDER BY slot) AS positions,
           list(x ORDER BY slot) AS f
    FROM cells JOIN kept USING (slot) WHERE part <> 'request' GROUP BY id
)
SELECT row_id, positions, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4 FROM vectors
"""
