"""Tests that grammar compression is lossless and supports random access."""

import os
import random
import string
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from filmframe.llm.grammar import compress, pack_bits, unpack_bits
from filmframe.llm.grammar_store import read_token_store, write_token_store
from filmframe.llm.queries import compressed_tokens, default_tokenizer_path
from filmframe.llm.wordwise import build_library_encoder
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.support import read_rows


def max_pair_frequency(sequence):
    pair_counts, last_position = Counter(), {}
    for position, pair in enumerate(zip(sequence, sequence[1:])):
        if last_position.get(pair) != position - 1:
            pair_counts[pair] += 1
            last_position[pair] = position
    return max(pair_counts.values(), default=0)


def read_stored_token_ids(spark, store_dir, **token_range):
    rows = sorted(
        read_token_store(spark, store_dir, **token_range).collect(),
        key=lambda row: row.start,
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.integers(1, 5),
    st.integers(2, 4),
    st.data(),
)
def test_compress_round_trips_any_range_and_replaces_all_frequent_pairs(
    pattern, repeats, min_frequency, data
):
    tokens = pattern * repeats
    grammar = compress(np.array(tokens, np.int32), min_frequency)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(tokens))] * 2)))
    assert grammar.expand(0, len(tokens)).tolist() == tokens
    assert grammar.expand(start, stop).tolist() == tokens[start:stop]
    assert max_pair_frequency(grammar.sequence.tolist()) < min_frequency


def test_compress_replaces_most_frequent_overlapping_pair():
    grammar = compress(np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]), min_uses=2)
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, 6, 3),
    ]
    assert grammar.sequence.tolist() == [7, 4, 7, 5, 6]


def test_repeated_sequences_and_long_runs_compress_to_few_symbols():
    tokens = np.concatenate([np.tile(np.arange(5_000), 8), np.full(100_000, 7)])
    assert len(compress(tokens).sequence) < 50


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9)))
def test_packed_bits_round_trip(values):
    assert unpack_bits(pack_bits(np.array(values, np.int64))).tolist() == values


def test_per_word_encoding_matches_full_text_encoding(library_ids):
    rng = random.Random(1)
    encode = build_library_encoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    fragments = [*string.printable, *"ßéö÷ÉÃ×\xa0\u0301\u030c\u0338中"]
    fragments += [" The", " Jo", "'s", "'Re", "<|endoftext|>", "<|Endoftext|>"]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4_000)
        ]
        assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_store_matches_library_tokenizer_and_is_smaller_than_raw_ids(
    spark, data_dir, tmp_path, library_ids
):
    rows = sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    token_ids = [np.array([*library_ids(row["text"]), 1], "<u4") for row in rows]
    offsets = list(accumulate(map(len, token_ids), initial=0))
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, offsets, token_ids)
    ]
    assert (
        sorted(map(tuple, compressed_tokens(spark, data_dir, str(tmp_path)).collect()))
        == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < 0.7 * 2 * offsets[-1]
    )


def test_edge_case_rows_are_stored_in_order_and_support_range_reads(
    spark, tmp_path, library_ids, many_partitions
):
    rows, docs_df = make_edge_case_documents(spark)
    write_token_store(
        docs_df, str(tmp_path), default_tokenizer_path(), end_id=1, shard_tokens=40
    )
    stored = read_stored_token_ids(spark, str(tmp_path))
    expected = Counter((doc_id, (*library_ids(text), 1)) for doc_id, text in rows)
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in stored) == expected
    assert [doc_id for doc_id, _, _ in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [start for _, start, _ in stored] == list(
        accumulate((len(ids) for _, _, ids in stored), initial=0)
    )[:-1]

    stream = [token for _, _, ids in stored for token in ids]
    for start, stop in [
        (2, 150),
        (30_001, 30_008),
        (7, 7),
        (len(stream) - 1, len(stream) + 9),
        (10**9, 10**10),
    ]:
        chunks = read_stored_token_ids(spark, str(tmp_path), start=start, stop=stop)
        assert [token for _, _, ids in chunks for token in ids] == stream[start:stop]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces\nand a line"
    write_token_store(
        make_documents_df(spark, [text]), str(tmp_path), tokenizer_path, end_id=50256
    )
    assert read_stored_token_ids(spark, str(tmp_path)) == [
        (0, 0, [*Tokenizer.from_file(tokenizer_path).encode(text).ids, 50256])
    ]


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []), str(tmp_path), default_tokenizer_path(), end_id=1
    )
    assert read_stored_token_ids(spark, str(tmp_path)) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            make_documents_df(spark, ["a"]),
            str(tmp_path),
            default_tokenizer_path(),
            end_id=1,
        )
