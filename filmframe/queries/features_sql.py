"""DuckDB SQL equivalents of the :mod:`filmframe.queries.features` queries that are exact and need no linear algebra."""

from filmframe.queries.shared_sql import (
    CATALOG_CTE,
    CODE_LOOKUP_TEMPLATE,
    REPLACE_LOCATIONS_CLAUSE,
    ENCODED_CTE,
    FEATURES_CTE,
    each,
    split_tokens,
    union_per_column,
    typed_rows_query,
)
from filmframe.schemas import (
    LABEL_ENCODED_COLUMNS,
    FEATURE_COLUMNS,
    LIST_COLUMNS,
    SINGLE_VALUE_COLUMNS,
)

DICTIONARY_SQL = f"WITH {ENCODED_CTE} SELECT * FROM codes"

ENCODED_CATALOG_SQL = f"WITH {ENCODED_CTE} SELECT * FROM encoded"

ENCODED_NEW_TITLES_SQL = f"""
WITH {ENCODED_CTE}
SELECT row_id, {each('CASE WHEN {c} IS NOT NULL THEN coalesce(' + CODE_LOOKUP_TEMPLATE + ', -1) END AS {c}', LABEL_ENCODED_COLUMNS)}
FROM (SELECT * {REPLACE_LOCATIONS_CLAUSE} FROM ({typed_rows_query('titles_raw')})) AS titles
"""

_CATEGORICAL_COLUMNS = (*LIST_COLUMNS, *SINGLE_VALUE_COLUMNS)
_VOCABULARY_CTE = f"""{CATALOG_CTE},
tokenized AS (
    SELECT row_id, {each(split_tokens('{c}') + ' AS {c}', LIST_COLUMNS)}, {each('[{c}] AS {c}', SINGLE_VALUE_COLUMNS)}
    FROM catalog
),
cells AS ({union_per_column("SELECT row_id, '{c}' AS column_name, {c} AS tokens FROM tokenized", _CATEGORICAL_COLUMNS)}),
vocabulary AS (
    SELECT column_name, token,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, token))::INT AS rank_no, count(*) AS n
    FROM (SELECT column_name, unnest(tokens) AS token FROM cells) WHERE token IS NOT NULL
    GROUP BY column_name, token QUALIFY rank_no <= 200
),
ordered AS (SELECT column_name, list(token ORDER BY rank_no) AS known FROM vocabulary GROUP BY column_name)"""

TOP_TOKENS_SQL = f"WITH {_VOCABULARY_CTE} SELECT * FROM vocabulary"


def _build_indicator_query(text_expr: str) -> str:
    return f"""
WITH {_VOCABULARY_CTE}
SELECT row_id, {each("coalesce(any_value(text) FILTER (column_name = '{c}'), '') AS {c}", _CATEGORICAL_COLUMNS)}
FROM (SELECT row_id, column_name, {text_expr} AS text FROM cells LEFT JOIN ordered USING (column_name)) GROUP BY row_id
"""


INDICATORS_SQL = _build_indicator_query(
    "array_to_string(list_transform(known, lambda t: if(list_contains(tokens, t), '1', '0')), '')"
)

DECODED_INDICATORS_SQL = _build_indicator_query(
    "array_to_string(list_filter(known, lambda t: list_contains(tokens, t)), '|')"
)

_MINMAX_SCALE_TEMPLATE = "({c} - min({c}) OVER ()) / coalesce(nullif(max({c}) OVER () - min({c}) OVER (), 0), 1) AS {c}"
MINMAX_SCALED_SQL = f"WITH {FEATURES_CTE} SELECT row_id, {each(_MINMAX_SCALE_TEMPLATE, FEATURE_COLUMNS)} FROM features"

_ROBUST_SCALE_TEMPLATE = """({c} - (SELECT median({c}) FROM features))
    / (SELECT coalesce(nullif(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25), 0), 1) FROM features) AS {c}"""
ROBUST_SCALED_SQL = f"WITH {FEATURES_CTE} SELECT row_id, {each(_ROBUST_SCALE_TEMPLATE, FEATURE_COLUMNS)} FROM features"
