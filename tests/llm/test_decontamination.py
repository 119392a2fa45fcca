"""Tests that benchmark contamination is detected at the target recall, with exact edit distances and no false positives."""

import random
import re
from collections import Counter

import pytest

from filmframe.llm import decontamination
from filmframe.llm.decontamination import Decontaminator
from filmframe.llm.queries import benchmark_leaks
from tests.llm.support import (
    make_benchmark_items_df,
    make_documents_df,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support import read_rows

SETTINGS = Decontaminator()


def min_substring_edit_distance(item_words, text_words):
    """Return the minimum edit distance between ``item_words`` and any contiguous span of ``text_words``."""
    row = [0] * (len(text_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text_words):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [f"new{position}"], [f"new{position}", words[position]]]
        )
    return words


def search(spark, items, texts):
    """Return the list of benchmark matches for each text."""
    matches_by_doc = [[] for _ in texts]
    for row in sorted(
        SETTINGS.find(
            make_documents_df(spark, texts),
            make_benchmark_items_df(spark, list(enumerate(items))),
        ).collect()
    ):
        matches_by_doc[row.doc_id].append(
            {name: row[name] for name in ("item_id", "distance", "start", "end")}
        )
    return matches_by_doc


def test_finds_exact_matches_of_any_length_at_any_offset(spark):
    items = [
        " ".join(generate_random_words(size, seed=size))
        for size in [*range(1, 70), 500]
    ]
    cases = [
        (item_id, "é " * offset)
        for item_id in range(len(items))
        for offset in range(17)
    ]
    matches_by_doc = search(
        spark, items, [prefix + items[item_id].upper() for item_id, prefix in cases]
    )
    spans = [
        (item_id, len(prefix), len(prefix) + len(items[item_id]))
        for item_id, prefix in cases
    ]
    assert matches_by_doc == [
        [{"item_id": item_id, "distance": 0, "start": start, "end": end}]
        for item_id, start, end in spans
    ]


@pytest.mark.parametrize("context", [0, 20])
def test_meets_target_recall_with_exact_distances_at_max_edit_rate(spark, context):
    rng = random.Random(context)
    items = [generate_random_words(rng.randint(8, 80), seed) for seed in range(500)]
    copies = [
        apply_random_edits(item, int(len(item) * SETTINGS.max_edit_rate), rng)
        for item in items
    ]
    texts = [
        ["before"] * rng.randint(0, context) + copy + ["after"] * context
        for copy in copies
    ]
    matches_by_doc = search(
        spark, list(map(" ".join, items)), list(map(" ".join, texts))
    )
    assert sum(map(bool, matches_by_doc)) / len(items) >= SETTINGS.target_recall - 0.02
    for index, copies in enumerate(matches_by_doc):
        expected = [(index, min_substring_edit_distance(items[index], texts[index]))]
        assert [(copy["item_id"], copy["distance"]) for copy in copies] in (
            [],
            expected,
        )


def test_ignores_passages_over_edit_limit_or_split_across_documents(spark):
    item = generate_random_words(40, seed=1)
    texts = [
        item[:31],
        item[31:],
        [*item[:31], *generate_random_words(9, seed=2)],
        item[::-1],
    ]
    assert search(spark, [" ".join(item)], list(map(" ".join, texts))) == [[]] * 4


def test_reports_contaminated_sample_documents(spark, data_dir):
    def normalize_text(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = {
        row["item_id"]: normalize_text(row["text"])
        for row in read_rows(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    leaks = benchmark_leaks(spark, data_dir).collect()
    assert exact_matches and exact_matches == {
        (leak.doc_id, leak.item_id) for leak in leaks if leak.distance == 0
    }
    for leak in leaks:
        assert leak.distance == min_substring_edit_distance(
            items[leak.item_id].split(), texts[leak.doc_id].split()
        )


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_handles_edge_cases_with_single_or_multiple_scans(spark, filter_bytes):
    rows, docs = make_edge_case_documents(spark)
    leaked_items = [
        (1, "Same words; the same words, the same."),
        (2, "没有空格"),
        (3, "a"),
        (None, "NO ID"),
    ]
    items = make_benchmark_items_df(
        spark, [*leaked_items, (5, None), (6, ""), (7, "?!")]
    )
    decontaminator = Decontaminator(min_item_words=1, filter_bytes=filter_bytes)
    expected = [
        (10, 1, 0, 4, 38),
        (7, 2, 0, 2, 6),
        (3, 3, 0, 0, 1),
        (3, 3, 0, 0, 1),
        (None, None, 0, 0, 5),
    ]
    assert Counter(map(tuple, decontaminator.find(docs, items).collect())) == Counter(
        expected
    )
    clean_df = decontaminator.drop(docs, items)
    expected_clean_rows = [
        row for row in rows if row[0] not in (10, 7, None) and row[1] != "a"
    ]
    assert clean_df.columns == docs.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(expected_clean_rows)


@pytest.mark.parametrize("n_words", [200, 1_000])
def test_finds_long_items_at_max_edit_rate(spark, n_words):
    rng = random.Random(n_words)
    items = [generate_random_words(n_words, seed) for seed in range(50)]
    texts = [
        generate_random_words(rng.randrange(300), seed=99)
        + apply_random_edits(item, n_words // 5, rng)
        for item in items
    ]
    matches_by_doc = search(
        spark, list(map(" ".join, items)), list(map(" ".join, texts))
    )
    assert (
        sum(
            [match["item_id"] for match in matches] == [index]
            for index, matches in enumerate(matches_by_doc)
        )
        >= 45
    )


def test_agrees_with_brute_force_search_on_sample_text(spark, tiny_dir):
    rng = random.Random(5)
    corpus_text = " ".join(row["text"] for row in read_rows(tiny_dir, "documents"))
    words = re.findall(r"[^\W_]+", corpus_text.lower())
    texts = [words[start : start + 150] for start in range(0, 6_000, 150)]
    items = [
        apply_random_edits(text[20 : rng.randint(35, 70)], rng.randint(0, 12), rng)
        for text in texts
    ]
    distances = {
        (doc_id, item_id): min_substring_edit_distance(item, text)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        (doc_id, item_id, distance)
        for (doc_id, item_id), distance in distances.items()
        if distance <= len(items[item_id]) // 5
    }
    matches_by_doc = search(
        spark, list(map(" ".join, items)), list(map(" ".join, texts))
    )
    actual = {
        (doc_id, match["item_id"], match["distance"])
        for doc_id, matches in enumerate(matches_by_doc)
        for match in matches
    }
    assert (
        actual <= expected
        and len(actual) >= 0.9 * len(expected)
        and 15 < len(expected) < len(items)
    )


def test_shared_prompt_does_not_inflate_candidate_pairs(spark, monkeypatch):
    rng = random.Random(6)
    prompt = generate_random_words(24, seed=-1_000)
    candidate_pairs = set()
    items = [prompt + generate_random_words(12, seed) for seed in range(400)]
    texts = [prompt + generate_random_words(30, -seed) for seed in range(500, 520)]
    # The second copy has edits throughout its item-specific words, so only keys from the prompt can match it.
    texts += [
        items[7],
        prompt
        + [
            word if position % 2 else "other"
            for position, word in enumerate(items[9][24:])
        ],
    ]
    texts.append(apply_random_edits(items[11], 3, rng))
    original_verify = decontamination._verified

    def verify_spy(candidates, *tables):
        candidate_pairs.update(candidates.select("text_hash", "item_no").collect())
        return original_verify(candidates, *tables)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    matches_by_doc = search(
        spark, list(map(" ".join, items)), list(map(" ".join, texts))
    )
    assert [[match["item_id"] for match in matches] for matches in matches_by_doc] == [
        []
    ] * 20 + [[7], [9], [11]]
    assert len(candidate_pairs) == 3


def test_short_item_is_reported_without_dropping_documents(spark):
    docs = make_documents_df(spark, ["in the garden", "elsewhere"])
    items = make_benchmark_items_df(spark, [(1, "the")])
    assert (SETTINGS.find(docs, items).count(), SETTINGS.drop(docs, items).count()) == (
        1,
        2,
    )


def test_empty_tables(spark):
    assert (
        SETTINGS.drop(
            make_documents_df(spark, ["some text", None]),
            make_benchmark_items_df(spark, []),
        ).count()
        == 2
    )
    assert (
        SETTINGS.find(
            make_documents_df(spark, []),
            make_benchmark_items_df(spark, [(1, "some text")]),
        ).count()
        == 0
    )
