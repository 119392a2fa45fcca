"""DuckDB expressions and CTEs shared by the result queries."""

from __future__ import annotations

from collections.abc import Iterable

from filmframe.schemas import (
    CLEAN_COLUMNS,
    LABEL_ENCODED_COLUMNS,
    FEATURE_COLUMNS,
    GUIDE_HEADINGS,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RANK_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
)

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
RELEASE_PATTERN = r"(?s)^(.*[0-9]{4}) \((.*)\)$"


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` for each column, replacing ``{c}`` with its name, and join the results."""
    return separator.join(template.replace("{c}", name) for name in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Render one query per column and combine them with UNION ALL."""
    return each(template, columns, " UNION ALL ")


def null_if_placeholder(expr: str) -> str:
    """Return SQL that replaces missing-value placeholders with null."""
    return f"CASE WHEN {expr} NOT IN ('', 'N/A', 'N|/|A') THEN {expr} END"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def split_tokens(expr: str) -> str:
    """Return SQL that splits a pipe-delimited string into non-empty tokens."""
    return f"list_filter(string_split({null_if_placeholder(expr)}, '|'), lambda piece: piece <> '')"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, ignoring commas."""
    return f"TRY_CAST(regexp_extract(replace({expr}, ',', ''), '^-?[0-9]+$') AS BIGINT)"


def parse_minutes(expr: str) -> str:
    """Return SQL that parses a duration string into minutes."""
    hours, minutes = (
        f"TRY_CAST('0' || regexp_extract({expr}, '{pattern}', 1) AS BIGINT)::HUGEINT"
        for pattern in ("^([0-9]+)h", "^(?:[0-9]+h ?)?([0-9]+)m")
    )
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+[hm]') THEN TRY_CAST(60 * {hours} + {minutes} AS BIGINT) END"


def parse_dollars(expr: str) -> str:
    """Return SQL that parses a ``$``-prefixed amount into whole dollars."""
    amount = f"regexp_extract(translate({expr}, '$,', ''), '^[{WHITE_SPACE}]*([0-9]+)(?:[{WHITE_SPACE}]|$)', 1)"
    return f"CASE WHEN starts_with({expr}, '$') THEN TRY_CAST({amount} AS BIGINT) END"


def last_segment(expr: str) -> str:
    """Return SQL that extracts and trims the last comma-separated segment."""
    return null_if_placeholder(
        f"regexp_replace(string_split({expr}, ',')[-1], '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    )


def _typed_expressions() -> dict[str, str]:
    expressions = {name: null_if_placeholder(name) for name in CLEAN_COLUMNS}
    expressions |= {
        name: parse_integer(name)
        for name in ("critic_reviews", "metascore", "votes", *RANK_COLUMNS)
    }
    expressions |= {
        "year": "TRY_CAST(regexp_extract(year, '[0-9]{4}') AS BIGINT)",
        "duration": parse_minutes("duration"),
        "rating": r"TRY_CAST(regexp_extract(rating, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE)",
        "budget": parse_dollars("budget"),
        "gross_worldwide": parse_dollars("gross_worldwide"),
        "profit_margin": f"{parse_dollars('gross_worldwide')} - {parse_dollars('budget')}",
        "release_date": null_if_placeholder(
            f"regexp_extract(release_date, '{RELEASE_PATTERN}', 1)"
        ),
        "place": f"nullif(regexp_extract(release_date, '{RELEASE_PATTERN}', 2), '')",
    }
    for prefix, heading in GUIDE_HEADINGS.items():
        severity, votes, total, legacy_total = (
            f"json_extract_string(guide, '/{heading}/{key}')"
            for key in ("Severity", "Number of vote:", "Total votes:", "Total votes")
        )
        expressions[f"{prefix}_severity"] = null_if_placeholder(severity)
        expressions[f"{prefix}_votes"] = parse_integer(votes)
        expressions[f"{prefix}_total_votes"] = parse_integer(
            f"coalesce({total}, {legacy_total})"
        )
    return expressions


def typed_rows_query(source: str) -> str:
    """Build a query that parses the raw rows in ``source`` into the 40 clean columns."""
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in _typed_expressions().items()
    )
    return f"""SELECT row_id, {columns}
    FROM (SELECT *, TRY_CAST(replace(parental_guide, '''', '"') AS JSON) AS guide FROM {source})"""


def mode(column: str, source: str) -> str:
    """Build a scalar subquery for a column's most frequent non-null value, choosing the smallest on ties."""
    return f"(SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def density_query(source: str, group_columns: str) -> str:
    """Build a query for the Gaussian kernel density estimate of ``value`` in ``source``, per group."""
    return f"""
SELECT {group_columns}, point_no::INT AS point_no, n, bandwidth, x,
    sum(exp(-0.5 * pow((x - value) / bandwidth, 2))) / (n * bandwidth * sqrt(2 * pi())) AS density
FROM (
    SELECT *, low - 3 * bandwidth + point_no * (high - low + 6 * bandwidth) / 199 AS x
    FROM (
        SELECT {group_columns}, count(value) AS n, min(value) AS low, max(value) AS high,
            stddev_samp(value) * pow(count(value), -0.2) AS bandwidth, unnest(range(200)) AS point_no
        FROM {source} GROUP BY {group_columns} HAVING min(value) < max(value)
    )
) JOIN {source} USING ({group_columns})
GROUP BY {group_columns}, point_no, n, bandwidth, x"""


_DISTINCT_RAW_SUBQUERY = f"(SELECT min(row_id) AS row_id, {each('{c}', RAW_COLUMNS)} FROM titles_raw GROUP BY ALL)"
RECORDS_CTE = f"""records AS (
    SELECT *, ({each('({c} IS NULL)::INT', CLEAN_COLUMNS, ' + ')})::INT AS n_null FROM ({typed_rows_query(_DISTINCT_RAW_SUBQUERY)})
)"""

CATALOG_CTE = f"""catalog AS (
    SELECT * REPLACE (
        {each(null_if_placeholder('{c}') + ' AS {c}', TEXT_COLUMNS)},
        {each(parse_integer('{c}') + ' AS {c}', RANK_COLUMNS)},
        {each(finite_or_null('{c}') + ' AS {c}', (name for name in NUMERIC_COLUMNS if name not in RANK_COLUMNS))}
    ) FROM title_catalog
)"""

FEATURES_CTE = f"""features AS (
    SELECT row_id, title_id, {each(finite_or_null('{c}::DOUBLE') + ' AS {c}', (*FEATURE_COLUMNS, LABEL))} FROM title_features
)"""

REPLACE_LOCATIONS_CLAUSE = (
    f"REPLACE ({last_segment('filming_locations')} AS filming_locations)"
)
CODE_LOOKUP_TEMPLATE = (
    "(SELECT code FROM codes WHERE column_name = '{c}' AND value = titles.{c})"
)
ENCODED_CTE = f"""{CATALOG_CTE},
cut AS (SELECT * {REPLACE_LOCATIONS_CLAUSE} FROM catalog),
codes AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code, count(*) AS n
    FROM ({union_per_column("SELECT '{c}' AS column_name, {c} AS value FROM cut", LABEL_ENCODED_COLUMNS)})
    WHERE value IS NOT NULL GROUP BY column_name, value
),
encoded AS (
    SELECT row_id, {each(CODE_LOOKUP_TEMPLATE + ' AS {c}', LABEL_ENCODED_COLUMNS)}, {each('{c}', (*RANK_COLUMNS, *MEASURE_COLUMNS))}
    FROM cut AS titles
)"""

GENRES_CTE = f"""genre_tokens AS (SELECT row_id, unnest({split_tokens('genre')}) AS token FROM title_catalog),
genres AS (
    SELECT token, count(*) AS n, n >= 1230 OR 20 * n >= (SELECT count(*) FROM title_catalog) AS is_frequent
    FROM genre_tokens GROUP BY token
),
genre_sets AS (
    SELECT row_id, list(DISTINCT token ORDER BY token) AS tokens,
        count(DISTINCT token) FILTER (is_frequent)::INT AS n_frequent
    FROM genre_tokens JOIN genres USING (token) GROUP BY row_id HAVING bool_or(is_frequent)
)"""
