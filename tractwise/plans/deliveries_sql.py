"""Schema inference for incoming CSV files, in DuckDB SQL."""

_FIELD = '"(?:[^"]|"")*"|[^",]*'

DECIMAL_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

# CTEs that parse the files. The last, ``fields``, has one row per field of each well-formed line.
CSV_FIELDS = rf"""
pieces AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id,
                 regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS parts
          FROM district_files)
),
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           regexp_extract_all(line || ',', '({_FIELD}),', 1) AS parts
    FROM pieces WHERE line <> ''
    QUALIFY regexp_full_match(line || ',', '(?:(?:{_FIELD}),)*')
),
fields AS (
    SELECT *, if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS unquoted,
           if(unquoted IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, unquoted) AS text
    FROM (SELECT file_id, line_no, is_header, len(parts) AS width, unnest(parts) AS raw,
                 (generate_subscripts(parts, 1) - 1)::INT AS position
          FROM lines)
)"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {CSV_FIELDS}
SELECT h.file_id, h.position, h.unquoted AS column_name,
       CASE WHEN count(d.line_no) = 0 THEN 'string'
            WHEN bool_or(NOT (regexp_full_match(d.text, '{DECIMAL_NUMBER}')
                              AND coalesce(isfinite(try_cast(d.text AS DOUBLE)), d.text IS NULL)))
                THEN 'string'
            WHEN bool_and(regexp_full_match(d.text, ' *[+-]?\d+ *')
                          AND try_cast(d.text AS BIGINT) IS NOT NULL) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(d.text) AS n_present, count(d.line_no) - count(d.text) AS n_missing
FROM fields h LEFT JOIN fields d
  ON d.file_id = h.file_id AND d.position = h.position AND d.width = h.width AND NOT d.is_header
WHERE h.is_header GROUP BY h.file_id, h.position, h.unquoted
"""
