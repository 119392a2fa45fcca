"""Byte-level BPE with an end-of-word suffix: pre-tokenizes text into words and merges their bytes into tokens."""

from __future__ import annotations

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from filmframe.llm.batches import (
    as_strings,
    slice_by_size,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
)

# Words up to this many bytes use the vectorized path (one merge per word per pass); longer words use a heap.
SHORT_WORD_BYTES = 64
_BYTES_PER_BATCH = 1 << 16
_NO_MERGE = (1 << 31) - 1
# Printable ASCII and Latin letters, for which normalization is just lowercasing in every Unicode version.
_PLAIN_TEXT_PATTERN = r"^[\x21-\x7e\x{c0}-\x{24f}]*$"
_TOKENIZER_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


class Vocabulary:
    """BPE vocabulary loaded from a ``tokenizers`` JSON file.

    The tokenizer must lowercase, drop whitespace, use an end-of-word suffix and have no decoder.
    """

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = spec["model"]
        steps = [
            *(spec["normalizer"] or {}).get("normalizers", []),
            *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        unsupported = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        suffix = model.get("end_of_word_suffix")
        if (
            [step["type"] for step in steps] != _TOKENIZER_STEPS
            or not suffix
            or spec["decoder"]
            or unsupported
        ):
            raise ValueError(
                f"{tokenizer_file} is not a lower-casing byte-level BPE with word ends"
            )

        token_to_id = model["vocab"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.added).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self._word_pattern = steps[_TOKENIZER_STEPS.index("Split")]["pattern"]["Regex"]
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._cutter = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

        characters = _bytes_to_unicode()
        self._bytes_of = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        self._inner = np.array([token_to_id[character] for character in characters])
        self._final = np.array(
            [token_to_id[character + suffix] for character in characters]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )

    def cut(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into normalized words and added tokens.

        For non-Latin scripts the result depends on the Unicode tables in use, so those texts fall back to
        the tokenizer's own normalizer and pre-tokenizer.
        """
        find_words = regex.compile(self._word_pattern).findall
        tokenizer = Tokenizer.from_str(self._cutter)
        split_added = re.compile(f"({self._added_pattern})").split

        def split_plain(lowercased: str) -> list[str]:
            return [lowercased] if lowercased.isalpha() else find_words(lowercased)

        def split_with_tokenizer(text: str) -> list[str]:
            if text in self.added:
                return [text]
            words = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
            return [
                word.translate(self._bytes_of).encode("latin-1").decode()
                for word, _ in words
            ]

        has_added = pc.match_substring_regex(chunks, self._added_pattern)
        is_plain = pc.and_not(
            pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN), has_added
        ).to_numpy(zero_copy_only=False)
        words = [
            (
                split_plain(chunk.lower())
                if plain
                else [
                    word
                    for part in split_added(chunk)
                    for word in split_with_tokenizer(part)
                ]
            )
            for chunk, plain in zip(as_strings(chunks), is_plain.tolist(), strict=True)
        ]
        return pa.array(words, pa.list_(pa.string()))

    def merge(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.ListArray:
        """Apply BPE merges to each word in the byte array ``text`` and return its token ids.

        The lowest-ranked pair is always merged first, and ties go to the leftmost pair.
        """
        short_words = np.flatnonzero(sizes <= SHORT_WORD_BYTES)
        long_words = np.flatnonzero(sizes > SHORT_WORD_BYTES)

        def get_initial_symbols(words: np.ndarray) -> np.ndarray:
            word_bytes = text[concat_ranges(starts[words], sizes[words])]
            last_indices = np.cumsum(sizes[words]) - 1
            ids = self._inner[word_bytes]
            ids[last_indices] = self._final[word_bytes[last_indices]]
            return ids

        batches = (
            short_words[chunk]
            for chunk in slice_by_size(sizes[short_words], _BYTES_PER_BATCH)
        )
        merged = [
            self._merge_side_by_side(get_initial_symbols(words), sizes[words])
            for words in batches
        ]
        ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            if len(long_words)
            else {}
        )
        long_word_tokens = [
            self._merge_by_heap(get_initial_symbols(word).tolist(), ranks)
            for word in long_words[:, None]
        ]
        merged.append(pa.array(long_word_tokens, pa.list_(pa.int32())))
        return pa.concat_arrays(merged).take(
            np.argsort(np.concatenate([short_words, long_words]))
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(self._pairs)
        sorted_pairs = np.append(self._pairs[order], np.iinfo(np.int64).max)
        pair_ranks = np.append(order, _NO_MERGE)
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(sizes) - 1] = True

        def get_ranks(positions: np.ndarray) -> np.ndarray:
            pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
            indices = np.searchsorted(sorted_pairs, pairs)
            return np.where(
                (sorted_pairs[indices] == pairs) & ~is_last[positions],
                pair_ranks[indices],
                _NO_MERGE,
            )

        ranks = get_ranks(np.arange(len(symbols)))
        offsets = sizes_to_offsets(sizes)
        while True:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            positions = best[has_merge] & 0xFFFFFFFF
            if not len(positions):
                return make_list_array(offsets, symbols.astype(np.int32))
            symbols[positions + 1] = self._merged[ranks[positions]]
            keep = np.ones(len(symbols), bool)
            keep[positions] = False
            keep = np.flatnonzero(keep)
            symbols, ranks, is_last, offsets = (
                symbols[keep],
                ranks[keep],
                is_last[keep],
                offsets - sizes_to_offsets(has_merge),
            )
            positions -= np.arange(len(positions))
            changed = np.concatenate([positions, positions - 1])
            ranks[changed] = get_ranks(changed)

    def _merge_by_heap(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply BPE merges using a min-heap over a linked list, where -1 marks removed symbols and both ends."""
        n_symbols = len(symbols)
        symbols.append(-1)
        next_pos = list(range(1, n_symbols + 2))
        prev_pos = list(range(-1, n_symbols))

        def get_rank(pos: int) -> int | None:
            return (
                ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if symbols[pos] >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(n_symbols)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                removed = next_pos[pos]
                symbols[pos], symbols[removed] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                for changed in (prev_pos[pos], pos):
                    if (rank := get_rank(changed)) is not None:
                        heapq.heappush(heap, (rank, changed))
        return [symbol for symbol in symbols if symbol >= 0]
