"""Tests for maximal segment search and toxic passage detection in unseen documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmframe.llm import toxicity
from filmframe.llm.queries import toxicity_scores
from filmframe.llm.toxicity import fit_toxicity, maximal_segments
from filmframe.runtime import create_small_df
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support import collect_by_key, read_pandas

# Use synthetic words as placeholders for real insults.
INSULTS = ["grobnik", "zarfel", "klumpish"]
HARMLESS = generate_random_words(3_000, seed=1)


def reference_maximal_segments(scores, offset=0):
    spans = [
        (i, j)
        for i in range(len(scores))
        for j in range(i + 1, len(scores) + 1)
        if sum(scores[i:j]) > 0
    ]
    if not spans:
        return []
    i, j = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (offset + i, offset + j - 1, sum(scores[i:j]))
    return [
        *reference_maximal_segments(scores[:i], offset),
        best,
        *reference_maximal_segments(scores[j:], offset + j),
    ]


def generate_harmless_text(n_words, seed):
    return " ".join(random.Random(seed).choices(HARMLESS, k=n_words))


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_harmless_text(80, i) + f" {INSULTS[i % 3]}" * (i % 4 == 0)
        for i in range(3_000)
    ]
    near_duplicates = [
        f"{generate_harmless_text(200, -1_000)} {HARMLESS[i]} grobnik"
        for i in range(1_500)
    ]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 3_000)) for doc_id in range(4_500)
    ]
    return fit_toxicity(
        make_documents_df(spark, texts + near_duplicates),
        make_labels_df(spark, [*labels, labels[0], (1, None), (None, 1)]),
    )


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_detects_all_passages_in_long_text_with_code_point_offsets(spark, model):
    text = f"😀 {generate_harmless_text(9_000, 1)} Grobnik, and ZARFEL! {generate_harmless_text(40_000, 2)} klumpish zarfel"
    (row,) = model.score(make_documents_df(spark, [text])).collect()
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.passages] == [
        "Grobnik, and ZARFEL",
        "klumpish zarfel",
    ]


def reference_log_odds(texts, labels):
    """Return the log-odds of each discriminative word and stem, and the background log-odds for all other tokens."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else clean).update(
            {token for word in text.split() for token in (word, f"{word[:4]}*")}
        )
    toxic_fraction = toxic.total() / (toxic.total() + clean.total())
    prior = toxicity.PRIOR_COUNT

    def log_odds(n_toxic, n_clean):
        return math.log(
            (n_toxic / toxic_fraction + prior)
            / (n_clean / (1 - toxic_fraction) + prior)
        )

    def is_discriminative(n_toxic, n_clean):
        g_statistic = sum(
            2 * n * math.log(n / ((n_toxic + n_clean) * p))
            for n, p in ((n_toxic, toxic_fraction), (n_clean, 1 - toxic_fraction))
            if n
        )
        return (
            abs(log_odds(n_toxic, n_clean)) >= toxicity.MIN_LOG_ODDS
            and g_statistic >= toxicity.MIN_G_STATISTIC
        )

    lexicon = {
        t: log_odds(toxic[t], clean[t])
        for t in toxic + clean
        if is_discriminative(toxic[t], clean[t])
    }
    return lexicon, min(
        log_odds(
            *(
                sum(n for t, n in counts.items() if t not in lexicon)
                for counts in (toxic, clean)
            )
        ),
        0,
    )


@pytest.mark.parametrize("max_shipped", [3, 1_000])
def test_scores_match_reference_with_broadcast_or_joined_lexicon(spark, max_shipped):
    labels = [int(doc_id % 3 == 0) for doc_id in range(600)]
    texts = [
        " ".join(
            f"{generate_harmless_text(150, 9 * n + part)} {INSULTS[n // 3 % 3] * label}"
            for part in range(1 + n % 2)
        )
        for n, label in enumerate(labels)
    ]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, enumerate(labels)),
        max_shipped=max_shipped,
    )
    (lexicon, background), word_penalty = (
        reference_log_odds(texts, labels),
        toxicity.WORD_COST,
    )
    assert sorted(
        row.log_odds for row in model.lexicon.table.collect()
    ) == pytest.approx(sorted(lexicon.values()))
    assert model.lexicon.is_small == (max_shipped > 3)

    eval_texts = [
        "",
        "calm",
        "a grobniks b",
        f"zarfel {generate_harmless_text(900, -5)} klumpish grobnik",
        *texts[:20],
    ]
    for row in model.score(make_documents_df(spark, eval_texts)).collect():
        words = eval_texts[row.doc_id].split()
        scores = np.array(
            [
                lexicon.get(word, lexicon.get(f"{word[:4]}*", background))
                - word_penalty
                for word in words
            ]
        )
        evidence = [
            model.decay * total - math.log(model.rate * len(words))
            for *_, total in maximal_segments(scores)
        ]
        significant = [
            value for value in evidence if value >= -math.log(toxicity.SIGNIFICANCE)
        ]
        if (r := len(significant)) > 1:
            p_value = (
                math.exp(-sum(significant))
                * sum(significant) ** (r - 1)
                / math.factorial(r)
                / math.factorial(r - 1)
            )
            evidence.append(-math.log(p_value))
        assert [passage.evidence for passage in row.passages] == pytest.approx(
            significant
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(model.threshold - max(evidence))) if evidence else 0
        )


def test_two_toxic_passages_score_higher_than_one(spark, model):
    filler = generate_harmless_text(3_000, 3)
    scores = collect_by_key(
        model.score(
            make_documents_df(
                spark, [f"zarfel {filler} calm", f"zarfel {filler} zarfel"]
            )
        ),
        "doc_id",
    )
    assert scores[0]["score"] < scores[1]["score"]


def test_toxic_near_duplicates_do_not_bias_harmless_words(spark, model):
    assert (
        model.score(make_documents_df(spark, [generate_harmless_text(200, -1_000)]))
        .first()
        .predicted
        == 0
    )


def test_edge_case_rows_score_zero(spark, model):
    rows, docs_df = make_edge_case_documents(spark)
    assert [row[1:] for row in model.score(docs_df).collect()] == [(0.0, 0, [])] * len(
        rows
    )
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "marks",
    [[], [(doc_id, 1) for doc_id in range(12)], [(n, n % 2) for n in range(12)]],
)
def test_insufficient_labels_produce_zero_scores(spark, marks):
    _, docs_df = make_edge_case_documents(spark)
    assert {
        row.score
        for row in fit_toxicity(docs_df, make_labels_df(spark, marks), max_labels=11)
        .score(docs_df)
        .collect()
    } == {0.0}


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_pdf = toxicity_scores(spark, large_dir).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(
        read_pandas(large_dir, "documents").doc_id
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_pandas(large_dir, "labels")
    )
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.7
