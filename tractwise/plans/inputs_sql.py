"""DuckDB SQL fragments for the input tables, each registered as a view of the same name."""

from collections.abc import Iterable

from tractwise.districts import FEATURE_COLUMNS, NUMERIC_COLUMNS


def for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and its index as ``{1}``, and join the results."""
    return separator.join(
        template.format(name, index) for index, name in enumerate(names)
    )


def _null_non_finite_sql(table: str, columns: Iterable[str]) -> str:
    replacements = for_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


DISTRICTS = _null_non_finite_sql("districts", NUMERIC_COLUMNS)
RELEASE = _null_non_finite_sql("revised_districts", NUMERIC_COLUMNS)
REQUESTS = _null_non_finite_sql(
    "(SELECT DISTINCT * FROM new_districts)", FEATURE_COLUMNS
)
VALID_REPORTS = """(
    SELECT DISTINCT report_id, row_id, reported_at, median_house_value AS label
    FROM reported_values WHERE row_id IS NOT NULL AND isfinite(median_house_value)
)"""

INCOME_BAND = "least(coalesce(ceil(median_income / 1.5::DOUBLE), 5), 5)::BIGINT"


def unpivot_sql(table: str, columns: Iterable[str]) -> str:
    """Return SQL that unpivots ``columns`` into ``(column_name, x)`` rows, including nulls."""
    select_template = "SELECT '{0}' AS column_name, {0} AS x FROM " + table
    return f"({for_each(select_template, columns, ' UNION ALL ')})"
