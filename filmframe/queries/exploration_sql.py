"""DuckDB SQL equivalents of the :mod:`filmframe.queries.exploration` queries."""

from filmframe.queries.shared_sql import (
    CATALOG_CTE,
    ENCODED_CTE,
    FEATURES_CTE,
    GENRES_CTE,
    last_segment,
    null_if_placeholder,
    union_per_column,
)
from filmframe.schemas import (
    LABEL_ENCODED_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)

_COUNTS_TEMPLATE = """count(*) AS n_rows, count(*) - count({c}) AS n_missing, count({c}) AS n_present,
    count(DISTINCT {c}) AS n_distinct"""
_NUMERIC_PROFILE_TEMPLATE = f"""SELECT '{{c}}' AS column_name, 'number' AS kind, {_COUNTS_TEMPLATE},
    min({{c}})::DOUBLE AS min_value, max({{c}})::DOUBLE AS max_value, avg({{c}}) AS mean_value FROM profiled"""
_TEXT_PROFILE_TEMPLATE = (
    f"SELECT '{{c}}', 'text', {_COUNTS_TEMPLATE}, NULL, NULL, NULL FROM profiled"
)
COLUMN_PROFILE_SQL = f"""
WITH {CATALOG_CTE}, profiled AS (SELECT * REPLACE ({null_if_placeholder('title_id')} AS title_id) FROM catalog)
{union_per_column(_NUMERIC_PROFILE_TEMPLATE, NUMERIC_COLUMNS)} UNION ALL {union_per_column(_TEXT_PROFILE_TEMPLATE, ('title_id', *TEXT_COLUMNS))}
"""

GENRE_COUNTS_SQL = f"""
WITH {GENRES_CTE}
SELECT token AS genre, n, row_number() OVER (ORDER BY n DESC, token) AS rank_no, is_frequent FROM genres
"""

FREQUENT_GENRE_TITLES_SQL = f"""
WITH {GENRES_CTE} SELECT row_id, title_id, genre, n_frequent FROM title_catalog JOIN genre_sets USING (row_id)
"""

TITLES_PER_YEAR_SQL = f"""
WITH {CATALOG_CTE} SELECT year, count(*) AS n_rows, count(DISTINCT title_id) AS n_titles FROM catalog GROUP BY year
"""

FILMING_COUNTRIES_SQL = f"""
SELECT {last_segment('filming_locations')} AS filming_country, count(*) AS n_rows FROM title_catalog GROUP BY 1
"""

_UNPIVOT_TEMPLATE = "SELECT row_id, '{c}' AS name, {c}::DOUBLE AS value FROM "
CORRELATIONS_SQL = f"""
WITH {ENCODED_CTE}, cells AS ({union_per_column(_UNPIVOT_TEMPLATE + 'encoded', ('year', LABEL, *LABEL_ENCODED_COLUMNS))})
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS r
FROM cells AS a JOIN cells AS b USING (row_id) GROUP BY 1, 2
"""

REGRESSION_LINES_SQL = f"""
WITH {CATALOG_CTE}, cells AS ({union_per_column(_UNPIVOT_TEMPLATE + 'catalog', MEASURE_COLUMNS)})
SELECT x.name AS x_column, y.name AS y_column, count(x.value + y.value) AS n,
    nullif(regr_slope(y.value, x.value), 'nan'::DOUBLE) AS slope,
    nullif(regr_intercept(y.value, x.value), 'nan'::DOUBLE) AS intercept
FROM cells AS x JOIN cells AS y USING (row_id) WHERE x.name <> y.name GROUP BY 1, 2
"""

HISTOGRAMS_SQL = f"""
WITH {FEATURES_CTE},
cells AS (FROM ({union_per_column(_UNPIVOT_TEMPLATE + 'features', (*FEATURE_COLUMNS, LABEL))}) WHERE value IS NOT NULL),
layouts AS (
    SELECT name, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        if(span = 0, 1, greatest(ceil(log2(n) + 1), if(iqr = 0, 1, ceil(span / (2 * iqr * pow(n, -1 / 3))))))::BIGINT
            AS n_bins
    FROM cells GROUP BY name
),
binned AS (
    SELECT *, if(span = 0, 0, least(floor((value - low) * n_bins / span), n_bins - 1))::BIGINT AS bin_no
    FROM cells JOIN layouts USING (name)
)
SELECT name AS column_name, bin_no, n_bins, low + bin_no * span / n_bins AS bin_start,
    low + (bin_no + 1) * span / n_bins AS bin_end, count(*) AS n_values
FROM binned GROUP BY ALL
"""

CRITIC_GAP_SQL = f"""
WITH {FEATURES_CTE}
SELECT count(critic_reviews + rating) AS n, max(critic_reviews) AS max_reviews,
    avg(abs(critic_reviews / (10 * nullif((SELECT max(critic_reviews) FROM features), 0)) - rating)) AS mean_gap
FROM features
"""
