"""Tests for spelling variant grouping against an all-pairs comparison. Words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from filmframe.llm.queries import spelling_variants
from filmframe.llm.queries_sql import SPELLING_VARIANTS_SQL
from filmframe.llm.spelling import SpellingVariants
from tests.llm.support import (
    assert_matches_corpus_sql,
    make_documents_df,
    make_edge_case_documents,
)


def _is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def _brute_force_variant_groups(texts, variants):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= variants.min_length and n >= variants.min_count
    }
    neighbours = {
        word: [other for other in counts if _is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= variants.dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def _collect_variant_groups(docs_df, variants):
    return sorted(map(tuple, variants.group(variants.occurrences(docs_df)).collect()))


@pytest.mark.parametrize("states_per_task", [10, 100_000], ids=["salted", "plain"])
@pytest.mark.parametrize("max_levels", [2, 6])
def test_dense_tries_emit_each_pair_once(
    spark, many_partitions, max_levels, states_per_task
):
    rng = random.Random(max_levels)
    words = [
        "".join(rng.choices("abBéÉ", [6, 3, 3, 1, 1], k=rng.randint(1, 14)))
        for _ in range(900)
    ]
    words += ["common" + "".join(suffix) for suffix in product("abcdefgh", repeat=3)]
    texts = [f"{word}, " * int(rng.paretovariate(0.8) % 400 + 1) for word in words]
    variants = SpellingVariants(
        min_length=1,
        min_count=2,
        max_levels=max_levels,
        states_per_task=states_per_task,
    )
    assert _collect_variant_groups(
        make_documents_df(spark, texts), variants
    ) == _brute_force_variant_groups(texts, variants)


def test_resolves_corrections_transitively_and_breaks_ties_lexicographically(spark):
    chain = ["b" * n + "a" * (8 - n) for n in range(7)]
    texts = [f"{word} " * 2**i for i, word in enumerate(chain)] + [
        "tiedxx",
        "tiedxé tiedzx " * 2,
    ]
    rows = {
        row[0]: row[1:]
        for row in _collect_variant_groups(
            make_documents_df(spark, texts), SpellingVariants(min_count=1, dominance=2)
        )
    }
    assert rows[chain[0]] == (chain[1], chain[-1], 1, 1, 2) and rows[chain[-1]] == (
        None,
        chain[-1],
        64,
        1,
        None,
    )
    assert rows["tiedxx"] == ("tiedxé", "tiedxé", 1, 2, 2)


def test_handles_edge_case_rows_and_very_long_words(spark):
    rows, docs_df = make_edge_case_documents(spark)
    long_word = "x" + "ab" * 30_000
    edited_words = [
        long_word[1:],
        long_word[:-1],
        long_word[:777] + "z" + long_word[778:],
        long_word[:50_000] + "zz",
    ]
    docs_df = docs_df.union(make_documents_df(spark, edited_words)).withColumns(
        dict.fromkeys(["word", "run", "n"], lit(0))
    )
    variants = SpellingVariants(min_length=2, min_count=1)
    groups = _collect_variant_groups(docs_df, variants)
    assert groups == _brute_force_variant_groups(
        [text for _, text in rows] + edited_words, variants
    )
    assert [row[4] for row in groups if row[0] == long_word] == [3]


def test_empty_input_returns_no_groups(spark):
    assert (
        _collect_variant_groups(make_documents_df(spark, []), SpellingVariants()) == []
    )


def test_rejects_dominance_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="dominance"):
        SpellingVariants(dominance=1)


def test_spelling_variants_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        spelling_variants(spark, data_dir), SPELLING_VARIANTS_SQL, data_dir
    )
