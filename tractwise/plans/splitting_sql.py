"""DuckDB reference queries for the exact jobs in :mod:`tractwise.plans.splitting`."""

from tractwise.districts import ATTRIBUTE_COLUMNS
from tractwise.plans.inputs_sql import DISTRICTS, INCOME_BAND


def _stratified_split_sql(stratum_sql: str, alias: str) -> str:
    return f"""
WITH placed AS (
    SELECT row_id, {stratum_sql} AS {alias}, count(*) OVER () AS total,
           row_number() OVER (PARTITION BY {stratum_sql} ORDER BY md5('42:split:' || row_id), row_id)
               AS place
    FROM {DISTRICTS}
),
shares AS (
    SELECT {alias}, (total + 4) // 5 AS places,
           count(*) * places // total AS quota, count(*) * places % total AS remainder
    FROM placed GROUP BY {alias}, total
),
quotas AS (
    SELECT {alias}, quota + (row_number() OVER (ORDER BY remainder DESC, {alias} NULLS LAST)
                            <= places - sum(quota) OVER ())::INT AS granted
    FROM shares
)
SELECT row_id, placed.{alias}, place <= granted AS is_test
FROM placed JOIN quotas ON placed.{alias} IS NOT DISTINCT FROM quotas.{alias}
"""


STRATIFIED_SPLIT = _stratified_split_sql(INCOME_BAND, "income_cat")
TOWN_STRATIFIED_SPLIT = _stratified_split_sql("town_id", "town_id")

RANDOM_SPLIT = """
SELECT row_id, row_number() OVER (ORDER BY md5('42:split:' || row_id), row_id)
               <= (count(*) OVER () + 4) // 5 AS is_test
FROM districts
"""

SPLIT_AUDIT = f"""
WITH counts AS (
    SELECT income_cat, count(*) AS n_all, count(*) FILTER (s.is_test) AS n_stratified,
           count(*) FILTER (r.is_test) AS n_random
    FROM ({STRATIFIED_SPLIT}) s JOIN ({RANDOM_SPLIT}) r USING (row_id) GROUP BY income_cat
),
shares AS (
    SELECT *, n_all / sum(n_all) OVER () AS share_all,
           nullif(n_stratified, 0) / sum(n_stratified) OVER () AS share_stratified,
           nullif(n_random, 0) / sum(n_random) OVER () AS share_random
    FROM counts
)
SELECT *, 100 * share_stratified / share_all - 100 AS error_stratified_pct,
       100 * share_random / share_all - 100 AS error_random_pct
FROM shares
"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH marked AS (
    SELECT *, bool_or(NOT is_test) OVER (PARTITION BY {", ".join(ATTRIBUTE_COLUMNS)}) AS seen
    FROM {DISTRICTS} JOIN ({STRATIFIED_SPLIT}) USING (row_id)
)
SELECT income_cat, count(*) FILTER (is_test) AS n_test,
       count(*) FILTER (is_test AND seen) AS n_leaked, n_leaked / nullif(n_test, 0) AS share_leaked
FROM marked GROUP BY income_cat
"""

KFOLD_ASSIGN = """
SELECT row_id, (ntile(10) OVER digests - 1)::INT AS fold_10,
       (ntile(5) OVER digests - 1)::INT AS fold_5
FROM districts WINDOW digests AS (ORDER BY md5('42:fold:' || row_id), row_id)
"""
