"""DuckDB SQL equivalents of the :mod:`filmframe.queries.deliveries` queries."""

from filmframe.queries.shared_sql import each, finite_or_null, null_if_placeholder
from filmframe.schemas import CLEAN_COLUMNS, NUMERIC_COLUMNS, RANK_COLUMNS, RAW_COLUMNS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_FIELD_EXPRS = ", ".join(
    f"{null_if_placeholder(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(RAW_COLUMNS, 1)
)
_LINES_CTE = f"""decoded AS (
    SELECT *, CASE charset
        WHEN 'UTF-8' THEN TRY(decode(line_bytes))
        WHEN 'ISO-8859-1' THEN array_to_string(
            list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), '')
        END || ',' AS text
    FROM export_lines
),
lines AS (
    SELECT *,
        list_transform(regexp_extract_all(text, '{_CSV_FIELD_PATTERN},', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields,
        CASE WHEN octet_length(line_bytes) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'undecodable'
            WHEN NOT regexp_full_match(text, '({_CSV_FIELD_PATTERN},)+') THEN 'bad_quotes'
            WHEN len(fields) <> 27 THEN 'wrong_width'
            WHEN fields[1] = 'title_id' THEN 'header'
            WHEN {null_if_placeholder('fields[1]')} IS NULL THEN 'no_id'
            ELSE 'records' END AS class
    FROM decoded
),
delivered AS (SELECT line_id, file_name, {_FIELD_EXPRS} FROM lines WHERE class = 'records')"""

_LINE_CLASSES = (
    "empty",
    "undecodable",
    "bad_quotes",
    "wrong_width",
    "header",
    "no_id",
    "records",
)
FILE_REPORT_SQL = f"""
WITH {_LINES_CTE}
SELECT file_name, count(*) AS n_lines, {each("count(*) FILTER (class = '{c}') AS n_{c}", _LINE_CLASSES)},
    bool_or(line_no = 1 AND class = 'header') AS starts_with_header
FROM lines GROUP BY file_name
"""

DELIVERED_RECORDS_SQL = f"WITH {_LINES_CTE} SELECT * FROM delivered"

MERGED_FOLDER_SQL = f"""
WITH {_LINES_CTE},
merged AS (
    SELECT * EXCLUDE (row_id) FROM titles_raw
    UNION ALL
    SELECT * EXCLUDE (line_id, file_name) FROM delivered WHERE title_id NOT IN (SELECT title_id FROM titles_raw)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY title_id)
)
SELECT title_id, count(*) AS n_rows, {each(f"count({null_if_placeholder('{c}')})", RAW_COLUMNS, " + ")} AS n_values,
    sum({each(f"coalesce(length({null_if_placeholder('{c}')}), 0)", RAW_COLUMNS, " + ")})::BIGINT AS n_chars
FROM merged GROUP BY title_id
"""

CURRENT_TITLES_SQL = f"""
WITH {_LINES_CTE},
stored AS (
    SELECT title_id, {each(null_if_placeholder('{c}') + ' AS {c}', RAW_COLUMNS[1:])} FROM titles_raw
    QUALIFY row_id = max(row_id) OVER (PARTITION BY title_id)
),
changed AS (SELECT * FROM delivered QUALIFY line_id = max(line_id) OVER (PARTITION BY title_id))
SELECT {each('if(line_id IS NULL, stored.{c}, changed.{c}) AS {c}', RAW_COLUMNS)},
    CASE WHEN stored.title_id IS NULL THEN 'inserted' WHEN line_id IS NULL THEN 'kept'
        WHEN {each('(stored.{c} IS NOT DISTINCT FROM changed.{c})', RAW_COLUMNS, ' AND ')} THEN 'unchanged'
        ELSE 'updated' END AS action
FROM stored FULL JOIN changed ON stored.title_id = changed.title_id
"""

_DOUBLE_COLUMNS = [name for name in NUMERIC_COLUMNS if name not in RANK_COLUMNS]
CATALOG_SNAPSHOT_SQL = f"""
SELECT * REPLACE (
    {each(finite_or_null('{c}') + ' AS {c}', _DOUBLE_COLUMNS)},
    {each(null_if_placeholder('{c}') + ' AS {c}', (name for name in CLEAN_COLUMNS if name not in _DOUBLE_COLUMNS))}
) FROM title_catalog
"""
