"""Tests for rule-based URL filtering with fallback to a model trained on labelled URLs. All URLs are synthetic."""

import random
import re
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmframe.llm.queries import URL_RULES, url_verdicts
from filmframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    GRAM_SIZES,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from filmframe.llm.url_labels import starter_labels
from filmframe.runtime import create_small_df
from filmframe.sources.tables import write_table
from tests.llm.support import generate_random_words
from tests.support import get_physical_plan, read_rows

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(n, seed):
    """Generate (url, blocked) rows, with 10% blocked by host and another 10% by path."""
    rng, rows = random.Random(seed), []
    for i, name in enumerate(generate_random_words(n, seed)):
        topic = rng.choice(
            ["casino", "pills"]
            if i % 10 == 0
            else ["news", "school", "garden", "films"]
        )
        path_segment = (
            "clicktrack" if i % 10 == 1 else rng.choice(["about", "articles", "help"])
        )
        rows.append(
            (
                f"https://{name}{topic}.example/{path_segment}/{rng.randrange(999)}",
                i % 10 < 2,
            )
        )
    return rows


def make_pages_df(spark, urls):
    rows = [(page_id, url, "x", "y", None) for page_id, url in enumerate(urls)]
    return create_small_df(
        spark,
        rows,
        "page_id bigint, url string, host string, rule string, verdict string",
    )


def fit(spark, rows, **fit_kwargs):
    return fit_url_model(
        create_small_df(spark, rows, "url string, blocked boolean"), **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(600, seed=1)
    return fit(
        spark,
        [*rows, *rows[:5], (None, True), ("https://a.example/", None)],
        max_examples=500,
    )


def test_classifies_unseen_urls_without_python_udfs_or_shuffle(spark, model):
    urls, labels = zip(*generate_labelled_urls(300, seed=2))
    classified_df = classify_urls(make_pages_df(spark, urls), model)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(classified_df)
    )
    assert (
        sum(
            (row.verdict == BLOCK) == labels[row.page_id]
            for row in classified_df.collect()
        )
        >= 294
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "HTTP://WWW.Example.COM/en/A?b=/c#d": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "https://awww.example.com/en/x": (
            "awww.example.com",
            "/en/x",
            "example.com/en/",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/"),
        "https://casino.com/clicktrack/1": ("casino.com", "/clicktrack/1", "com/"),
        "https://example.com?next=http://b.com/": ("example.com", "", None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None),
        "://Ü.telecom/😀\n#": ("Ü.telecom", "/😀\n", None),
        "x://com/" + "é" * 200_000: ("com", "/" + "é" * 200_000, "com/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = sorted(
        classify_urls(make_pages_df(spark, cases), model, RULES).collect()
    )
    assert [(row.host, row.path, row.rule) for row in classified_rows] == list(
        cases.values()
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )


def test_handles_duplicate_rows_tied_rules_and_empty_input(spark, model):
    duplicates_df = create_small_df(
        spark, [(None, "https://a.org/")] * 2, "page_id bigint, url string"
    )
    classified_df = classify_urls(
        duplicates_df, model, [UrlRule(BLOCK, "org"), UrlRule(ALLOW, "org")]
    )
    assert [(row.page_id, row.verdict) for row in classified_df.collect()] == [
        (None, BLOCK)
    ] * 2
    assert classify_urls(make_pages_df(spark, []), model, RULES).count() == 0


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ALLOW), ([("x://a/", False)], ALLOW), ([("x://a/", True)], BLOCK)],
)
def test_empty_training_set_allows_and_single_class_predicts_that_class(
    spark, rows, verdict
):
    assert (
        classify_urls(
            make_pages_df(spark, ["https://b.org/"]), fit(spark, rows, steps=2)
        )
        .first()
        .verdict
        == verdict
    )


def test_features_and_weights_match_reference_logistic_regression(spark):
    rows = generate_labelled_urls(40, seed=3)
    n_features = 256
    steps = 4
    ngrams = [
        (row_index, name, f"^{part}$"[start : start + size])
        for row_index, (url, _) in enumerate(rows)
        for name, part in zip(("host", "path"), urlsplit(url)[1:3])
        for size in GRAM_SIZES
        for start in range(len(part) + 3 - size)
    ]
    features = np.eye(1, n_features).repeat(len(rows), axis=0)
    for row_index, ngram_hash in (
        create_small_df(spark, ngrams, "n int, a string, b string")
        .select("n", F.hash("a", "b"))
        .collect()
    ):
        features[row_index, ngram_hash % (n_features - 1) + 1] += 1
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    labels = np.array([label for _, label in rows])
    weights = np.zeros(n_features)
    squared_gradient_sum = 1e-6
    for _ in range(steps):
        errors = (1 / (1 + np.exp(-features @ weights)) - labels) / (
            2 * np.bincount(labels)[labels.astype(int)]
        )
        gradient = features.T @ errors + 1e-4 * weights
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    model = fit(spark, rows, n_features=n_features, steps=steps)
    np.testing.assert_allclose(model.weights, weights, atol=1e-4)
    classified_rows = sorted(
        classify_urls(make_pages_df(spark, [url for url, _ in rows]), model).collect()
    )
    expected = 1 / (1 + np.exp(-features @ weights))
    np.testing.assert_allclose(
        [row.block_probability for row in classified_rows], expected, atol=1e-4
    )


def test_url_verdicts_applies_rules_and_classifies_unseen_hosts(
    spark, large_dir, tmp_path
):
    urls = [row["url"] for row in read_rows(large_dir, "pages")]
    edge_case_urls = [None, "", "x://a/" + "é" * 100_000]
    pages_df = make_pages_df(spark, urls + edge_case_urls)
    write_table(pages_df.union(pages_df.where("page_id = 0")), str(tmp_path), "pages")
    _, *classified_rows = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row.page_id for row in classified_rows] == list(
        range(len(urls) + len(edge_case_urls))
    )
    assert not {row.host for row in classified_rows} & {
        urlsplit(row.url).netloc for row in starter_labels(spark).collect()
    }
    predictions_by_label = {True: [], False: []}
    for url, row in zip(urls, classified_rows):
        _, host, path, *_ = urlsplit(url)
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        model_verdict = BLOCK if row.block_probability > 0.5 else ALLOW
        assert row[1:5] == (
            host,
            path,
            *((rule.name, rule.verdict) if rule else (None, model_verdict)),
        )
        predictions_by_label[bool(re.search("casino|bets|pills", host))].append(
            model_verdict == BLOCK
        )
    assert (
        np.mean(predictions_by_label[True]) > 0.9
        and np.mean(predictions_by_label[False]) < 0.05
    )


def test_url_verdicts_handles_empty_input(spark, tmp_path):
    write_table(make_pages_df(spark, []), str(tmp_path), "pages")
    assert (
        url_verdicts(spark, str(tmp_path), starter_labels(spark).limit(0)).count() == 0
    )
