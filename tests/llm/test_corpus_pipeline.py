"""Tests that each corpus pipeline stage processes the previous stage's output. The texts and password are synthetic."""

import random

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from filmframe import runtime
from filmframe.runtime import create_small_df
from filmframe.sources.tables import materialize_table, write_table
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_documents,
)

VOCABULARY = generate_random_words(300, seed=1)


def generate_text(n_words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def write_corpus(corpus_dir, docs, items):
    write_table(docs, corpus_dir, "documents")
    write_table(
        create_small_df(
            docs.sparkSession, enumerate(items), "item_id bigint, text string"
        ),
        corpus_dir,
        "benchmark",
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_removes_intermediate_tables(
    spark, tmp_path, library_ids, monkeypatch
):
    texts = [
        generate_text(3_000, 0),
        "12345 ?!",
        generate_text(3_000, 0) + " extra",
        f"{generate_text(50, 3)} {generate_text(30, -1)} {generate_text(50, 4)}",
        f"{generate_text(50, 5)} password=made-up-for-this-test",
        None,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        make_documents_df(spark, texts, langs=["xx"] * 6),
        [generate_text(30, -1)],
    )
    expected = {
        0: library_ids(texts[0]),
        4: library_ids(f"{generate_text(50, 5)} [SECRET]"),
    }
    runtime.shared_folder(spark)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: f"{tmp_path}/shared")
    assert {row.doc_id: row.ids for row in run(spark, corpus_dir).collect()} == expected
    assert [
        path.name.partition("-")[0] for path in (tmp_path / "shared").iterdir()
    ] == ["corpus"]


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(PIPELINE_STAGES, [11, 12, 14, 15, 15])),
    ids=dict(PIPELINE_STAGES),
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_kept):
    _, docs = make_edge_case_documents(spark)
    stage_name, stage_fn = stage
    corpus_dir = write_corpus(
        tmp_path, docs, ["the same words " * 4, "another text", None]
    )
    result = materialize_table(stage_fn(spark, docs, corpus_dir), stage_name)
    assert result.count() == n_kept
    assert result.dtypes == docs.dtypes or stage == PIPELINE_STAGES[-1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        run(spark, write_corpus(tmp_path, make_documents_df(spark, []), [])).count()
        == 0
    )
