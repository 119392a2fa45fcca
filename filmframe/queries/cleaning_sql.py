"""DuckDB SQL equivalents of the :mod:`filmframe.queries.cleaning` queries that do not use a random forest."""

from filmframe.queries.shared_sql import (
    CATALOG_CTE,
    RECORDS_CTE,
    RELEASE_PATTERN,
    density_query,
    each,
    finite_or_null,
    parse_minutes,
    mode,
    split_tokens,
    null_if_placeholder,
    union_per_column,
    typed_rows_query,
)
from filmframe.schemas import (
    CLEAN_COLUMNS,
    GUIDE_COLUMNS,
    LIST_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
)

COLUMN_TYPES_SQL = rf"""
SELECT *, CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
    WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type, inferred_type <> 'string' AS is_numeric
FROM (
    SELECT column_name, count(*) - count(value) AS n_missing,
        count(*) FILTER (regexp_full_match(value, '-?[0-9]{{1,18}}')) AS n_integer,
        count(*) FILTER (regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS n_decimal,
        count(value) - n_integer - n_decimal AS n_text
    FROM ({union_per_column("SELECT '{c}' AS column_name, " + null_if_placeholder('{c}') + " AS value FROM titles_raw", RAW_COLUMNS)})
    GROUP BY column_name
)
"""

DISTINCT_ROWS_SQL = f"""
SELECT min(row_id) AS row_id, {each('{c}', RAW_COLUMNS)}, count(*) AS n_copies FROM titles_raw GROUP BY ALL
"""

NULLED_FLAGS_SQL = f"SELECT row_id, {each(null_if_placeholder('{c}') + ' AS {c}', RAW_COLUMNS)} FROM titles_raw"

DURATIONS_SQL = f"SELECT row_id, {each(parse_minutes('{c}') + ' AS {c}_minutes', ('duration', 'runtime'))} FROM titles_raw"

MONEY_SQL = f"SELECT row_id, budget, gross_worldwide, profit_margin FROM ({typed_rows_query('titles_raw')})"

RELEASES_SQL = f"""
SELECT row_id, nullif(regexp_extract(release_date, '{RELEASE_PATTERN}', 1), '') AS release_text,
    nullif(regexp_extract(release_date, '{RELEASE_PATTERN}', 2), '') AS place,
    CASE WHEN regexp_full_match(release_text, '([A-Za-z]+ ([0-9]{{1,2}}, )?)?[0-9]{{4}}')
        THEN try_strptime(release_text, ['%B %d, %Y', '%B %Y', '%Y'])::DATE END AS release_day
FROM titles_raw
"""

_COERCE_TEMPLATE = (
    finite_or_null("TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DOUBLE)")
    + " AS {c}"
)
COERCED_NUMBERS_SQL = f"""
SELECT row_id, {each(_COERCE_TEMPLATE, ('year', 'rating', 'votes', 'critic_reviews', 'budget', 'gross_worldwide'))}
FROM titles_raw
"""

GUIDE_COLUMNS_SQL = f"SELECT row_id, {each('{c}', GUIDE_COLUMNS)} FROM ({typed_rows_query('titles_raw')})"

LIST_TOKENS_SQL = f"""
SELECT row_id, column_name, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM ({union_per_column("SELECT row_id, '{c}' AS column_name, " + split_tokens('{c}') + " AS tokens FROM titles_raw", LIST_COLUMNS)})
"""

TYPED_RECORDS_SQL = (
    f"WITH {RECORDS_CTE} SELECT *, n_null = 0 AS is_complete FROM records"
)

_OUTLIER_STATS_TEMPLATE = """SELECT row_id, '{c}' AS column_name, title_id, {c}::DOUBLE AS value, n_null,
    avg({c}) FILTER (n_null = 0) OVER () AS mean_value, stddev_samp({c}) OVER () AS sd_value FROM records"""
_OUTLIERS_CTE = f"""{RECORDS_CTE},
outliers AS (
    SELECT * EXCLUDE (n_null)
    FROM ({union_per_column(_OUTLIER_STATS_TEMPLATE, ('rating', 'votes', 'critic_reviews', 'budget', 'gross_worldwide'))})
    WHERE n_null = 0 AND abs(value - mean_value) > 3 * sd_value
),
kept AS (SELECT * FROM records WHERE row_id NOT IN (SELECT row_id FROM outliers))"""

OUTLIERS_SQL = f"WITH {_OUTLIERS_CTE} SELECT * FROM outliers"

_IS_IMPUTED_TEMPLATE = "(records.{c} IS NULL AND count(records.{c}) OVER () > 0)::INT"
MEAN_IMPUTED_SQL = f"""
WITH {RECORDS_CTE}
SELECT row_id, {each('coalesce({c}, avg({c}) OVER ()) AS {c}', NUMERIC_COLUMNS)},
    {each(_IS_IMPUTED_TEMPLATE, NUMERIC_COLUMNS, ' + ')} AS n_filled
FROM records
"""

MODE_IMPUTED_SQL = f"""
WITH {RECORDS_CTE}
SELECT row_id, {each('coalesce({c}, ' + mode('{c}', 'records') + ') AS {c}', TEXT_COLUMNS)},
    {each(_IS_IMPUTED_TEMPLATE, TEXT_COLUMNS, ' + ')} AS n_filled
FROM records
"""

_BATCH_MODE_TEMPLATE = mode("{c}", "(FROM batched WHERE batch_no = own.batch_no)")
BATCH_IMPUTED_SQL = f"""
WITH {RECORDS_CTE},
batched AS (
    SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // 1000 AS batch_no, {each('{c}', CLEAN_COLUMNS)}
    FROM records WHERE n_null > 0
)
SELECT * REPLACE (
    {each('coalesce({c}, avg({c}) OVER (PARTITION BY batch_no)) AS {c}', NUMERIC_COLUMNS)},
    {each('coalesce({c}, ' + _BATCH_MODE_TEMPLATE + ') AS {c}', TEXT_COLUMNS)}
) FROM batched AS own
"""

_NEW_VALUES_TEMPLATE = """SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_records
    FROM records ANTI JOIN catalog USING ({c}) WHERE {c} IS NOT NULL GROUP BY {c}"""
NEW_VALUES_SQL = f"WITH {RECORDS_CTE}, {CATALOG_CTE} {union_per_column(_NEW_VALUES_TEMPLATE, TEXT_COLUMNS)}"

CLEAN_GENRE_COUNTS_SQL = f"""
WITH {_OUTLIERS_CTE},
filled AS (SELECT title_id, coalesce(genre, {mode('genre', 'records')}) AS genres FROM kept)
SELECT genre, count(*) AS n, count(DISTINCT title_id) AS n_titles
FROM (SELECT title_id, unnest({split_tokens('genres')}) AS genre FROM filled)
GROUP BY genre HAVING n >= 1230 OR 20 * n >= (SELECT count(*) FROM kept)
"""

_BEFORE_AFTER_TEMPLATE = """SELECT '{c}' AS column_name, 'before' AS stage, {c}::DOUBLE AS value FROM all_rows
    UNION ALL SELECT '{c}', 'after', coalesce({c}, (SELECT avg({c}) FROM records)) FROM kept"""
AUDIT_DENSITY_SQL = f"""
WITH {_OUTLIERS_CTE}, all_rows AS ({typed_rows_query('titles_raw')}),
staged AS ({union_per_column(_BEFORE_AFTER_TEMPLATE, ('year', 'critic_reviews', 'metascore', 'rating', 'votes'))})
{density_query('staged', 'column_name, stage')}
"""
