"""DuckDB SQL equivalents of the queries in :mod:`tractwise.plans.tables`."""

from tractwise.districts import ATTRIBUTE_COLUMNS, FEATURE_COLUMNS
from tractwise.plans.inputs_sql import DISTRICTS, RELEASE, REQUESTS, for_each

FEATURES_AND_LABEL = f"""
SELECT row_id, {", ".join(FEATURE_COLUMNS)}, ocean_proximity, median_house_value AS label FROM {DISTRICTS}
"""

RATIO_EXPRESSIONS = """
    if(isfinite(total_rooms / nullif(households, 0)), total_rooms / households, NULL)
        AS rooms_per_household,
    if(isfinite(population / nullif(households, 0)), population / households, NULL)
        AS population_per_household,
    if(isfinite(total_bedrooms / nullif(total_rooms, 0)), total_bedrooms / total_rooms, NULL)
        AS bedrooms_per_room
"""

RATIO_COLUMNS = f"SELECT row_id, {RATIO_EXPRESSIONS} FROM {DISTRICTS}"

_NUMBERED_DISTRICTS = (
    "(SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, * FROM districts)"
)

FIRST_ROWS = f"SELECT * FROM {_NUMBERED_DISTRICTS} WHERE position < 5"
ROW_SLICE = f"SELECT * FROM {_NUMBERED_DISTRICTS} WHERE position >= 1 AND position < 4"
SORT_BY_KEY = f"SELECT row_id, position FROM {_NUMBERED_DISTRICTS}"

ROWS_BY_KEY = "SELECT * FROM districts WHERE row_id IN (SELECT row_id FROM review_keys)"


def _town_shares_sql(table: str, alias: str) -> str:
    return f"""(
    SELECT town_id, count(*) / (SELECT count(*) FROM {table}) AS {alias}
    FROM {table} WHERE town_id IS NOT NULL GROUP BY town_id
)"""


ALIGN_BY_KEY = f"""
SELECT * FROM {_town_shares_sql("districts", "share_districts")}
FULL JOIN {_town_shares_sql("revised_districts", "share_revised")} USING (town_id)
FULL JOIN {_town_shares_sql(REQUESTS, "share_new")} USING (town_id)
"""

_JOINED_RELEASES = f"{DISTRICTS} a FULL JOIN {RELEASE} b ON a.row_id = b.row_id"
_COMPARISON = f"""
SELECT '{{0}}' AS column_name,
       count(*) FILTER (a.row_id = b.row_id) AS n_paired,
       count(*) FILTER (a.row_id = b.row_id AND a.{{0}} IS DISTINCT FROM b.{{0}}) AS n_different,
       count(*) FILTER (b.row_id IS NULL) AS n_only_old,
       count(*) FILTER (a.row_id IS NULL) AS n_only_new
FROM {_JOINED_RELEASES}
"""

FEATURES_MATCH = f"""
SELECT *, n_different + n_only_old + n_only_new = 0 AS all_equal
FROM ({for_each(_COMPARISON, ATTRIBUTE_COLUMNS, "UNION ALL")})
"""

_STORED_COLUMNS = (*ATTRIBUTE_COLUMNS, "town_id")

APPLY_REVISIONS = f"""
SELECT coalesce(a.row_id, b.row_id) AS row_id,
       {for_each("if(b.row_id IS NULL, a.{0}, b.{0}) AS {0}", _STORED_COLUMNS)},
       CASE WHEN a.row_id IS NULL THEN 'inserted'
            WHEN b.row_id IS NULL THEN 'kept'
            WHEN {for_each("a.{0} IS NOT DISTINCT FROM b.{0}", _STORED_COLUMNS, " AND ")} THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM {_JOINED_RELEASES}
"""
