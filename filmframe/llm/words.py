"""Vectorized character encoding, word segmentation and word hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from filmframe.llm.batches import as_strings, sizes_to_offsets

# Scripts written without spaces: Thai and Lao, kana, and the Han ideographs.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_SINGLE_CHAR_WORD_FLAG = 1 << 24
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def encode_characters(
    texts: pa.Array, encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all character codes, with newlines around and between the texts, and each text's start offset.

    ``encode_char`` is called once per distinct character. The last offset is the total length.
    """
    strings = as_strings(texts)
    code_points = np.frombuffer(
        "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [encode_char(chr(code_point)) for code_point in alphabet]
    return (
        lookup_table.take(code_points),
        sizes_to_offsets(np.array([len(string) + 1 for string in strings], np.int64))
        + 1,
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _word_code(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_single_char_word = any(
        first <= ord(character) <= last for first, last in _UNSPACED_SCRIPTS
    )
    return ord(character.casefold()[0]) + _SINGLE_CHAR_WORD_FLAG * is_single_char_word


def _powers(base: int, n: int) -> np.ndarray:
    """Return ``base**1`` through ``base**n``, modulo 2**64."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(
        np.concatenate([np.ones(1, np.uint64), np.full(n // 1024, low[-1])])
    )
    return np.multiply.outer(high, low).ravel()[:n]


class Words:
    """A batch of texts segmented into words: case-insensitive runs of letters, combining marks and digits.

    In scripts written without spaces, each character is a word. Words are indexed across the whole batch,
    and text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        codes, self._text_starts = encode_characters(texts, _word_code)
        is_word_char = codes > 0
        is_joinable = is_word_char & (codes < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self._starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self._ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        terms = _powers(_BASE, len(codes))
        terms *= codes
        self._sums = np.cumsum(terms, out=terms)
        self._scales = _powers(_INVERSE_BASE, len(codes))[self._starts]
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self._ends
            if prefix_length is None
            else np.minimum(self._ends, self._starts + prefix_length)
        )
        return splitmix64_finalize(
            (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._scales
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return ``start`` and exclusive ``end`` of each inclusive word range, as code point offsets into its text."""
        text_starts = self._text_starts[self.text_of(first_indices)]
        return {
            "start": self._starts[first_indices] - text_starts,
            "end": self._ends[last_indices] - text_starts,
        }
