"""BPE encoding and decoding. Encoding uses a memory-mapped lexicon of the corpus's most frequent words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, get, size, transform

from filmframe.functions.sql import array_literal
from filmframe.llm.batches import (
    as_bytes,
    concat_lists_by_row,
    merge_by_mask,
    map_batches,
    map_texts,
    sizes_to_offsets,
    slice_texts,
)
from filmframe.llm.merges import SHORT_WORD_BYTES, Vocabulary
from filmframe.llm.transducer import END_OF_WORD, Transducer
from filmframe.llm.wordwise import SLICE_BYTES, WordwiseEncoder
from filmframe.runtime import shared_folder
from filmframe.sources.files import write_bytes
from filmframe.sources.tables import materialize_table

LEXICON_WORDS = 100_000
_CANDIDATES_PER_SLOT = 30


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder backed by a vocabulary and a lexicon file that Spark distributes to every executor.

    The lexicon is only a cache. Words missing from it are encoded by applying BPE merges to their bytes,
    so the token ids match those of the ``tokenizers`` library for any text.
    """

    vocabulary: Vocabulary
    lexicon_name: str

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids without adding start or end tokens. Null or blank text produces no ids."""
        return map_texts(
            text, WordwiseEncoder(self._encode_chunks), "array<int>", SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids into space-separated tokens, including special tokens.

        Null and unknown ids are skipped. A null array returns null.
        """
        tokens = array_literal(self.vocabulary.tokens, "string")
        return array_join(transform(ids, lambda token_id: get(tokens, token_id)), " ")

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and ``n_tokens`` for every input row, including duplicates."""
        encoded_df = docs.select("doc_id", self.encode("text").alias("ids"))
        return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self.vocabulary.cut(chunks)
        dict_encoded = words.flatten().dictionary_encode()
        word_bytes, offsets = _pack_words(dict_encoded.dictionary)
        in_lexicon, lexicon_ids = Transducer.map_file(
            SparkFiles.get(self.lexicon_name)
        ).translate(word_bytes, offsets)
        merged_ids = self.vocabulary.merge(
            word_bytes, offsets[:-1][~in_lexicon], np.diff(offsets)[~in_lexicon] - 1
        )
        return concat_lists_by_row(
            merge_by_mask(in_lexicon, lexicon_ids, merged_ids).take(
                dict_encoded.indices
            ),
            words,
        )


def build_codec(
    docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS
) -> BpeCodec:
    """Build a codec whose lexicon holds up to ``lexicon_words`` of the most frequent words in the documents.

    Ties are broken in lexicographic order. The lexicon is written to the shared directory so executors added
    later can also fetch it. An empty table produces a codec that applies BPE merges to every word.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_file)
    counts_df = map_batches(
        docs.select(col("text").cast("string")), _count_chunks, "chunk string, n bigint"
    )
    repeated_df = materialize_table(
        counts_df.groupBy("chunk").agg(F.sum("n").alias("n")).filter("n > 1"),
        "word_counts",
    )
    total = repeated_df.agg(F.sum("n")).first()[0] or 0
    # A minimum relative frequency caps the number of candidates to sort, regardless of corpus size.
    candidates_df = repeated_df.filter(
        col("n") >= total / (_CANDIDATES_PER_SLOT * max(lexicon_words, 1))
    )
    top_chunks = (
        candidates_df.orderBy(desc("n"), "chunk")
        .limit(lexicon_words)
        .toArrow()["chunk"]
        .combine_chunks()
    )

    words = vocabulary.cut(top_chunks).flatten().unique()
    word_bytes, offsets = _pack_words(words)
    ids = vocabulary.merge(word_bytes, offsets[:-1], np.diff(offsets) - 1).to_pylist()
    added_tokens = {
        token.encode(): [token_id] for token, token_id in vocabulary.added.items()
    }
    lexicon = Transducer.compile(
        dict(zip(as_bytes(words), ids, strict=True)) | added_tokens
    )

    name = f"lexicon-{uuid.uuid4().hex}.bin"
    # Keep the file out of scratch space, since new executors fetch it throughout the application's lifetime.
    spark.sparkContext.addFile(
        write_bytes(
            spark, f"{shared_folder(spark)}/lexicons/{name}", lexicon.to_bytes()
        )
    )
    return BpeCodec(vocabulary, name)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of short whitespace-delimited chunks for each slice of texts."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], SLICE_BYTES):
            chunks, counts = (
                pc.ascii_split_whitespace(batch["text"][row_slice])
                .flatten()
                .value_counts()
                .flatten()
            )
            is_short = pc.less_equal(pc.binary_length(chunks), SHORT_WORD_BYTES)
            yield pa.record_batch({"chunk": chunks, "n": counts}).filter(is_short)


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the words, each terminated by ``END_OF_WORD``, and their offsets."""
    word_bytes = np.frombuffer(END_OF_WORD.join([*as_bytes(words), b""]), np.uint8)
    return word_bytes, sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
