"""Predefined queries over the ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from filmframe.llm.bpe import build_codec
from filmframe.llm.decontamination import Decontaminator
from filmframe.llm.grammar_store import read_token_store, write_token_store
from filmframe.llm.language import fit_languages
from filmframe.llm.lexical_search import LexicalSearch
from filmframe.llm.mixing import SourceMix, cyclic_weights
from filmframe.llm.neighbours import NeighbourSearch
from filmframe.llm.secret_scan import PATTERN_RULES, SecretScanner
from filmframe.llm.simhash import near_duplicate_groups
from filmframe.llm.spelling import SpellingVariants
from filmframe.llm.toxicity import fit_toxicity
from filmframe.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from filmframe.llm.url_labels import starter_labels
from filmframe.runtime import new_scratch_path, spread
from filmframe.sources.tables import read_table, table_path

END_ID = 1
QUERY_INTERVAL = 20
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE file, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table in ``data_dir``."""
    return read_table(spark, table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def compressed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus to a grammar-compressed token store, then read it back and summarize each document."""
    store_dir = output_dir or new_scratch_path(spark, "token_store")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, store_dir, tokenizer_file or default_tokenizer_path(), END_ID
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 20% of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(5).eqNullSafe(0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    passages = array_join(
        transform("passages", lambda span: concat_ws(":", span.start, span.end)), ","
    )
    scored = model.score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        passages.alias("passages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the lowest id among its near duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return (
        NeighbourSearch()
        .run(embeddings, embeddings.filter(col("vec_id") % QUERY_INTERVAL == 0))
        .neighbours
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, edit distance and match position."""
    return Decontaminator().find(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(4).eqNullSafe(2)
    predictions = fit_languages(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [rule.kind for rule in PATTERN_RULES]
    return (
        SecretScanner()
        .scan(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(
                size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in pattern_kinds
            ),
            sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias(
                "base_sha256"
            ),
            format_spans("secrets").alias("spans"),
        )
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to a model trained on ``labelled_urls``.

    The starter labels are used by default. Null and malformed URLs get an empty host and path, duplicate rows
    are each classified, other columns are ignored, and empty input returns no rows.
    """
    model = fit_url_model(
        starter_labels(spark) if labelled_urls is None else labelled_urls
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), model, URL_RULES)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    codec = build_codec(docs, tokenizer_file or default_tokenizer_path())
    return codec.encode_documents(docs).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent long words in the corpus, each mapped to its more common spelling if one exists."""
    variants = SpellingVariants()
    return variants.group(variants.occurrences(_read_documents(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    weights = cyclic_weights(read_corpus_table(spark, data_dir, "documents"))
    plan = SourceMix().plan(_read_documents(spark, data_dir), weights)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by lexical relevance for each benchmark item."""
    return LexicalSearch().run(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
