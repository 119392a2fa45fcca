"""Five-stage pipeline that converts raw documents into token ids for training. Each stage feeds the next.

Every stage returns an empty table for empty input, and all but the last pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from filmframe.llm.bpe import build_codec
from filmframe.llm.decontamination import Decontaminator
from filmframe.llm.language import fit_languages
from filmframe.llm.queries import default_tokenizer_path, read_corpus_table
from filmframe.llm.secret_scan import SecretScanner
from filmframe.llm.simhash import drop_near_duplicates
from filmframe.runtime import new_scratch_path, scratch_space, spread
from filmframe.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that match no language, such as nulls."""
    docs = spread(docs)
    return fit_languages(docs).calibrate_and_keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a ``benchmark`` item of eight or more words. An empty benchmark drops nothing."""
    return Decontaminator().drop(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and set ``n_chars`` to the length of the redacted text. No rows are dropped."""
    return (
        SecretScanner()
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``n_tokens``. Null or blank text produces no ids."""
    return build_codec(docs, default_tokenizer_path()).encode_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output in the shared directory.

    A stage's intermediate tables are deleted once its output is written. Only the final output and the
    codec's small lexicon file remain after the run.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    with scratch_space(spark):
        stage_dirs = [
            *(new_scratch_path(spark, name) for name, _ in PIPELINE_STAGES[:-1]),
            output_dir,
        ]
        for (name, stage), stage_dir in zip(PIPELINE_STAGES, stage_dirs, strict=True):
            with scratch_space(spark):
                docs = write_table(stage(spark, docs, sf_dir), stage_dir, name)
    return docs
