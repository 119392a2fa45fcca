"""Shared helpers for building small document tables and comparing against reference results."""

import random

import duckdb

from filmframe.runtime import create_small_df
from tests.support import assert_same_rows

# Extra input columns whose names collide with columns that the operators create or use.
CONFLICTING_COLUMNS = "score ids start fingerprint text_hash toxic secrets row keeper found scan count _key _salt".split()
# Synthetic texts that tend to break text processing. The last two are very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12345 !!! ???",
    "It's THEY'RE we'll 'd ''s",
    "Ünïcödé ÉTÉ e\u0301 İstanbul ΟΔΟΣ ǅ ß J\u030c ſ \u212a",
    "中文没有空格，日本語も。한국어 \u1100\u1161 ไทย हिन्दी",
    "emoji 😀👩‍👩‍👧 𝒳 \ufeff\x00\x1c\x85\xa0\u2028\u3000 end",
    "<|endoftext|> in<|startoftext|>side <|ENDOFTEXT|> <|endoftext",
    "the same words " * 20_000,
    "x" + "ab" * 30_000,
]


def make_documents_df(spark, texts, ids=None, langs=None):
    """Build a documents DataFrame with three partitions and all the conflicting columns."""
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    rows = [
        [*row, None, None, *CONFLICTING_COLUMNS]
        for row in zip(ids, texts, langs, strict=True)
    ]
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra_fields}"
    return create_small_df(spark, rows, schema).repartition(3)


def make_edge_case_documents(spark):
    """Return the edge-case texts plus a duplicate row, a duplicate id and a null id, as pairs and as a DataFrame."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "another text"),
        (None, "no id"),
    ]
    return rows, make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )


def generate_random_words(n, seed):
    """Generate ``n`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(5, 9)))
        for _ in range(n)
    ]


def make_benchmark_items_df(spark, rows):
    """Build a benchmark items DataFrame from (id, text) pairs, with all the conflicting columns."""
    ids = [item_id for item_id, _ in rows]
    texts = [text for _, text in rows]
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def assert_matches_corpus_sql(df, sql, corpus_dir):
    """Assert that column names and rows match DuckDB's result for ``sql`` over the tables in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall())
