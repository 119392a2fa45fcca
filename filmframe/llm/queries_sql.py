"""Simple DuckDB SQL reference implementations of selected corpus queries, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

# Defines the ``runs`` CTE (``doc_id``, ``word``), with one row per contiguous sequence of Latin letters.
LETTER_RUNS_CTE = rf"""
runs AS (SELECT doc_id, unnest(regexp_extract_all({_LOWERED_TEXT}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word FROM documents)
"""

# Builds variant groups from ``occurrences``. Candidate pairs match after deleting at most one letter from each word.
VARIANT_GROUPS_SQL = """
words AS (SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5),
shortened AS (
    SELECT DISTINCT word, n, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words)
),
near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM shortened a JOIN shortened b USING (rest)
    WHERE length(a.word) != length(b.word)
        OR len(list_filter(range(1, length(a.word) + 1), lambda i: a.word[i] != b.word[i])) = 1
),
best AS (
    SELECT word, count(*) AS n_near, first(other ORDER BY other_n DESC, other) AS other, max(other_n) AS other_n
    FROM near GROUP BY word
),
forms AS MATERIALIZED (
    SELECT word, if(other_n >= 5 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(other_n >= 5 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
chains AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = chains.onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL
"""

SPELLING_VARIANTS_SQL = f"WITH RECURSIVE {LETTER_RUNS_CTE}, occurrences AS (FROM runs), {VARIANT_GROUPS_SQL}"

# Computes the sizes and targets of the source mix. The random sampling step is not reproduced in SQL.
MIX_TARGETS_SQL = r"""
WITH RECURSIVE
sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
),
sources AS MATERIALIZED (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT 0::DOUBLE AS level
    UNION
    SELECT (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
        / sum(if(level * weight > 3 * source_size, 0, weight))
    FROM levels, sources GROUP BY level
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

RANKED_DOCUMENTS_SQL = f"""
WITH
counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
norms AS (SELECT doc_id, 10 + (90 * n * n_docs) // n_terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark))
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
