"""Tests that lexicon lookups and BPE merges produce the same token ids as the tokenizers library."""

import hashlib
import os
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmframe.llm.batches import sizes_to_offsets
from filmframe.llm.bpe import build_codec
from filmframe.llm.queries import bpe_round_trip, default_tokenizer_path
from filmframe.llm.transducer import Transducer
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.support import apply_column_function, get_physical_plan, read_rows

WORD_STRATEGY = st.text("abé", min_size=1, max_size=4).map(str.encode)


def translate(lexicon, words):
    text = np.frombuffer(b"".join(word + b" " for word in words), np.uint8)
    known_mask, ids = lexicon.translate(
        text, sizes_to_offsets([len(word) + 1 for word in words])
    )
    return dict(
        zip(
            [word for word, is_known in zip(words, known_mask) if is_known],
            ids.to_pylist(),
            strict=True,
        )
    )


def count_minimal_transducer_states(ids_by_word):
    """Count the minimal transducer's states. Prefixes are equivalent if their remaining inputs and outputs match."""
    entries = {word + b" ": tuple(ids) for word, ids in ids_by_word.items()}
    states = set()
    for prefix in {word[:size] for word in entries for size in range(len(word) + 1)}:
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        n_emitted = len(commonprefix(list(ids_by_suffix.values())))
        states.add(
            frozenset(
                (suffix, ids[n_emitted:]) for suffix, ids in ids_by_suffix.items()
            )
        )
    return max(len(states), 1)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec(spark):
    return build_codec(
        make_edge_case_documents(spark)[1], default_tokenizer_path(), lexicon_words=3
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        WORD_STRATEGY, st.lists(st.integers(0, 2), max_size=3), max_size=30
    ),
    st.lists(WORD_STRATEGY),
)
def test_transducer_is_minimal_and_accepts_only_lexicon_words(ids_by_word, other_words):
    lexicon = Transducer.compile(ids_by_word)
    assert translate(lexicon, [*other_words, *ids_by_word]) == ids_by_word
    assert lexicon.n_states == count_minimal_transducer_states(ids_by_word)


def test_memory_mapped_transducer_shares_suffixes(tmp_path):
    ids_by_word = {
        b"walking": [1, 9],
        b"walked": [1, 8],
        b"talking": [2, 9],
        b"talked": [2, 8],
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(ids_by_word).to_bytes())
    lexicon = Transducer.map_file(str(tmp_path / "lexicon"))
    assert translate(lexicon, [b"walk", *ids_by_word, b"talkeds"]) == ids_by_word
    assert lexicon.n_states == 10 and not lexicon.keys.flags.owndata


def test_sample_documents_match_reference_tokenizer(
    spark, data_dir, tokenizer, library_ids
):
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = library_ids(row["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    result = bpe_round_trip(spark, data_dir)
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_edge_case_rows_match_reference_tokenizer(spark, codec, tokenizer, library_ids):
    rows, docs = make_edge_case_documents(spark)
    actual = (
        codec.encode_documents(docs)
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *library_ids(text)) for doc_id, text in rows
    )
    assert all(
        row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        for row in actual
    )


def test_latin_characters_and_random_unicode_match_reference_tokenizer(
    spark, codec, library_ids
):
    rng = random.Random(1)
    alphabets = [
        range(0x250),
        range(0x61, 0x64),
        range(0x61, 0x7B),
        range(0x3100),
        range(0xE000, 0x20000),
    ]
    texts = [
        f"{chr(codepoint)} a{chr(codepoint)}b '{chr(codepoint)} !{chr(codepoint)}1"
        for codepoint in range(0x400)
    ]
    texts += [
        "".join(map(chr, rng.choices(alphabet, k=size)))
        for alphabet in alphabets
        for size in range(200)
    ]
    assert apply_column_function(spark, codec.encode, texts) == list(
        map(library_ids, texts)
    )


def test_decoding_skips_unknown_ids(spark, codec):
    assert apply_column_function(
        spark, codec.decode, [None, [], [-1, 0, None, 10**6, 1]], "array<int>"
    ) == [None, "", '! "']


def test_codec_built_from_empty_table_falls_back_to_merges(spark, library_ids):
    codec = build_codec(make_documents_df(spark, []), default_tokenizer_path())
    assert codec.encode_documents(make_documents_df(spark, [])).count() == 0
    assert apply_column_function(spark, codec.encode, ["Unseen words"]) == [
        library_ids("Unseen words")
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        build_codec(
            make_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
