"""DuckDB SQL equivalents of the :mod:`filmframe.queries.collection` queries that need no DOM parsing."""

FETCHES_CTE = """fetches AS (
    SELECT DISTINCT page_id, title_id, fetched_at, status,
        CASE string_split(url, '/')[-1] WHEN '' THEN 'main' WHEN 'fullcredits' THEN 'credits'
            WHEN 'technical' THEN 'technical' WHEN 'parentalguide' THEN 'guide' END AS kind
    FROM title_pages WHERE kind IS NOT NULL
)"""

LINKED_TITLES_SQL = r"""
WITH listed AS (
    SELECT page_id, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)', '', 'g'),
        '<(?i:a\s(?:[^>]*\s)?href)=["'']/title/(tt[^/"'']*)', 1) AS ids
    FROM (SELECT DISTINCT page_id, html FROM listing_pages WHERE status = 200)
),
links AS (SELECT page_id, unnest(ids) AS title_id, generate_subscripts(ids, 1) AS link_no FROM listed)
SELECT title_id, min(page_id) AS page_id, first(link_no ORDER BY page_id, link_no)::INT AS link_no,
    count(DISTINCT page_id) AS n_pages, count(*) AS n_links
FROM links GROUP BY title_id
"""

DISCOVERED_TITLES_SQL = f"""
SELECT title_id, page_id, link_no, row_number() OVER (ORDER BY page_id, link_no) AS discovery_no
FROM ({LINKED_TITLES_SQL}) WHERE title_id NOT IN (SELECT title_id FROM title_frontier)
"""

_CURRENT_PAGE_EXPRS = ", ".join(
    f"last(page_id ORDER BY fetched_at, page_id) FILTER (kind = '{kind}' AND status = 200) AS {kind}_page_id"
    for kind in ("main", "credits", "technical", "guide")
)
CURRENT_PAGES_SQL = f"""
WITH {FETCHES_CTE}
SELECT title_id, {_CURRENT_PAGE_EXPRS}, count(*) AS n_fetches, count(*) FILTER (status = 200) AS n_good
FROM fetches GROUP BY title_id
"""

FAILED_TITLES_SQL = f"""
WITH {FETCHES_CTE},
titles AS (
    SELECT title_id, list(kind) AS requested, coalesce(list(kind) FILTER (status IS NOT NULL), []) AS answered,
        count(*) FILTER (status IS NULL) AS n_unanswered, max(page_id) AS last_page_id
    FROM fetches GROUP BY title_id
),
judged AS (
    SELECT *,
        list_filter(['credits', 'guide', 'main', 'technical'], lambda k: NOT list_contains(answered, k)) AS lacking
    FROM titles
)
SELECT title_id, if(list_has_any(lacking, requested), 'no_answer', 'not_requested') AS reason,
    array_to_string(lacking, '|') AS lacking_kinds, n_unanswered, last_page_id
FROM judged WHERE len(lacking) > 0
"""

REMAINING_TITLES_SQL = """
SELECT title_id, min(seq) AS first_seq FROM title_frontier
WHERE title_id NOT IN (SELECT title_id FROM titles_raw) GROUP BY title_id
"""

NEXT_BATCH_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY first_seq))::INT AS queue_no
FROM ({REMAINING_TITLES_SQL}) QUALIFY queue_no <= 1000
"""

PROGRESS_SQL = """
WITH listed AS (SELECT DISTINCT title_id FROM title_frontier), done AS (SELECT DISTINCT title_id FROM titles_raw)
SELECT (SELECT count(*) FROM listed) AS n_total, (SELECT count(*) FROM done) AS n_done,
    (SELECT count(*) FROM (FROM listed EXCEPT FROM done)) AS n_remaining,
    (SELECT count(*) FROM (FROM done EXCEPT FROM listed)) AS n_unlisted
"""
