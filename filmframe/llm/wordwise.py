"""Tokenize each distinct word only once, for tokenizers that discard whitespace between words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filmframe.llm.batches import (
    as_bytes,
    as_strings,
    concat_lists_by_row,
    merge_by_mask,
    make_list_array,
    sizes_to_offsets,
)

Encode = Callable[[pa.Array], pa.ListArray]

# At this size, most words in a slice are duplicates.
SLICE_BYTES = 6 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 100
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "It's 12,5 ÉTÉs  (中文)\n\tThe Endlessness, or not... né?! x2 ."


class WordwiseEncoder:
    """Encodes texts by concatenating the token IDs of their words, using a size-bounded word cache."""

    def __init__(self, encode_words: Encode):
        self._encode_words = encode_words
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        return concat_lists_by_row(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices), words
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs per word, encoding cache misses. The hash table is built on ``words``, the smaller side."""
        hit_positions = pc.index_in(pa.chunked_array(self._words, pa.string()), words)
        cached_ids = (
            pa.chunked_array(self._ids, pa.list_(pa.int32()))
            .filter(hit_positions.is_valid())
            .combine_chunks()
        )
        take_indices = np.full(len(words), -1)
        take_indices[hit_positions.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        if (
            sum(
                chunk.nbytes for chunk in [*self._words, *self._ids, new_words, new_ids]
            )
            <= _CACHE_BYTES
        ):
            self._words.append(new_words)
            self._ids.append(new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)


def build_library_encoder(tokenizer_json: str) -> Encode:
    """Build a text encoder from a ``tokenizers`` JSON definition. No special tokens are added.

    If the tokenizer lowercases and uses an end-of-word suffix, each distinct word is encoded once.
    Compatibility is checked on a probe text, and other tokenizers fall back to encoding whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(encode, as_strings(texts)), pa.list_(pa.int32()))

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return encode_full_texts
    end_of_word_ids = np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode words, batching Latin-letter words per tokenizer call and splitting on end-of-word tokens."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        batch_texts = map(
            " ".join, batched(as_strings(words.filter(is_latin)), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(encode, batch_texts)), np.int32)
        latin_ids = make_list_array(
            np.append(0, np.flatnonzero(np.isin(ids, end_of_word_ids)) + 1), ids
        )
        if len(latin_ids) != is_latin.sum():
            return encode_full_texts(words)
        return merge_by_mask(
            is_latin, latin_ids, encode_full_texts(words.filter(~is_latin))
        )

    wordwise_encoder = WordwiseEncoder(encode_words)
    probe_texts = pa.array(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )

    def encode_wordwise(texts: pa.Array) -> pa.ListArray:
        return wordwise_encoder(_normalize_texts(texts))

    return (
        encode_wordwise
        if encode_wordwise(probe_texts).equals(encode_full_texts(probe_texts))
        else encode_full_texts
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ,", which tokenizes identically. Apostrophes are skipped, as they may start a word."""
    text_bytes = np.frombuffer(bytearray(b" ").join([b"", *as_bytes(texts)]), np.uint8)
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    is_lowercase = text_bytes - ord("a") < 26
    capital_positions = (
        np.flatnonzero(
            (text_bytes[:-2] <= ord(" "))
            & (text_bytes[1:-1] - ord("A") < 26)
            & is_lowercase[2:]
        )
        + 1
    )
    text_bytes[capital_positions] += ord("a") - ord("A")
    split_positions = np.flatnonzero(
        (text_bytes - ord("!") <= ord("@") - ord("!")) & (text_bytes != ord("'"))
    )
    # In UTF-8, the letters from ß to ö are 0xC3 followed by 0x9F to 0xB6.
    split_positions = split_positions[
        is_lowercase[split_positions - 1]
        | (
            (text_bytes[split_positions - 2] == 0xC3)
            & (text_bytes[split_positions - 1] - 0x9F <= 0xB6 - 0x9F)
        )
    ]
    new_offsets = (offsets + np.searchsorted(split_positions, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(new_offsets),
        pa.py_buffer(np.insert(text_bytes, split_positions, ord(" "))),
    )
