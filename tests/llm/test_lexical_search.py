"""Tests for BM25 search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from filmframe.llm.batches import sizes_to_offsets
from filmframe.llm.fp_tree import (
    DocumentTree,
    TopKDocuments,
    TermVectors,
    bm25_term_weight,
)
from filmframe.llm.lexical_search import LexicalSearch
from filmframe.llm.queries import ranked_documents
from filmframe.llm.queries_sql import RANKED_DOCUMENTS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_benchmark_items_df,
    make_documents_df,
    generate_random_words,
    make_edge_case_documents,
)


def _terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _brute_force_search(docs, items, k):
    doc_term_counts = [
        (doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(_terms(text))

    def bm25_score(terms, counts):
        length_norm = 10 + 90 * counts.total() * n_docs // n_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term, idf in idfs.items()
        )

    expected = Counter()
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-bm25_score(terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )[:k]
        expected.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return expected


def _run_search(search, docs_df, items):
    return Counter(
        map(
            tuple,
            search.run(
                docs_df, make_benchmark_items_df(docs_df.sparkSession, items)
            ).collect(),
        )
    )


def _to_term_vectors(matrix):
    return TermVectors(
        sizes_to_offsets(np.count_nonzero(matrix, axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


@pytest.mark.parametrize("n_docs", [1, 2, 3, 3_000])
def test_tree_search_returns_exact_top_k_and_prunes_most_documents(n_docs):
    rng = np.random.default_rng(n_docs)
    counts = rng.poisson(4 / np.arange(1, 501), (n_docs, 500)) + (np.arange(500) == 0)
    norms = rng.integers(10, 400, n_docs)
    doc_ids = rng.permutation(n_docs)
    counts[: n_docs // 3], norms[: n_docs // 3] = counts[0], norms[0]
    weights = np.vstack([counts[0] > 0, rng.random((19, 500)) < 0.02]) * np.arange(
        500
    ) + (np.arange(500) == 0)
    top_k = TopKDocuments(len(weights), 5)
    n_bounds = DocumentTree(_to_term_vectors(counts), norms, doc_ids, 500).search(
        _to_term_vectors(weights), top_k
    )
    for query_index, scores in enumerate(
        weights @ bm25_term_weight(counts, norms[:, None]).T
    ):
        top_indices = np.lexsort((doc_ids, -scores))[:5]
        assert (
            top_k.doc_ids[query_index, : len(top_indices)].tolist()
            == doc_ids[top_indices].tolist()
        )
        assert (
            top_k.scores[query_index, : len(top_indices)].tolist()
            == scores[top_indices].tolist()
        )
    assert n_docs < 100 or n_bounds < len(weights) * n_docs / 2


@pytest.mark.parametrize(
    "search", [LexicalSearch(), LexicalSearch(k=3, block_bytes=2_000, tree_cells=3_000)]
)
def test_ranking_is_independent_of_block_and_tree_size(spark, search):
    rng = random.Random(3)
    words = generate_random_words(300, seed=3)

    def generate_text(n_words):
        return " ".join(
            rng.choices(words, [1 / rank for rank in range(1, 301)], k=n_words)
        )

    texts = [generate_text(rng.randint(1, 120)) for _ in range(400)] + [
        generate_text(30)
    ] * 200
    doc_ids = rng.sample(range(-500, 500), len(texts))
    items = [
        *enumerate(generate_text(rng.randint(1, 25)) for _ in range(25)),
        (99, texts[-1]),
        (100, "absent"),
    ]
    expected = _brute_force_search(zip(doc_ids, texts), items, search.k)
    assert (
        _run_search(search, make_documents_df(spark, texts, doc_ids), items) == expected
    )


def test_edge_case_documents_and_queries_match_brute_force(spark):
    rows, docs_df = make_edge_case_documents(spark)
    long_text = " ".join(generate_random_words(20_000, seed=1))
    rows = [*rows, (50, long_text)]
    docs_df = docs_df.union(make_documents_df(spark, [long_text], [50]))
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (3, "TEXT"),
        (None, "no id, WORDS"),
        (40, "été ÉtÉ"),
        (41, long_text),
    ]
    assert _run_search(LexicalSearch(), docs_df, items) == _brute_force_search(
        rows, items, 10
    )


def test_empty_inputs_return_no_rows(spark):
    assert not _run_search(LexicalSearch(), make_documents_df(spark, []), [(1, "word")])
    assert not _run_search(
        LexicalSearch(), make_documents_df(spark, ["word", None]), []
    )


def test_ranked_documents_matches_reference_sql(spark, data_dir):
    ranked_df = ranked_documents(spark, data_dir)
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_corpus_sql(ranked_df, RANKED_DOCUMENTS_SQL, data_dir)
