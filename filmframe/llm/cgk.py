"""Locality-sensitive hash (LSH) keys for finding passages within a small word-level edit distance of an item.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits
the current word, and a random bit derived from the word and step decides whether to advance. Two walks
misaligned by an edit tend to resynchronize, so a small edit distance becomes a small Hamming distance. Keys
built from a few sampled coordinates find such pairs (Zhang and Zhang, 2017).

Items are grouped by size, and each group scans the text with its own sliding window. The window is narrower
than the item by enough to offset the stride, so at least one window lies entirely inside any copy. Items are
indexed at every offset, so that window aligns with an indexed one and an exact copy is never missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from filmframe.llm.batches import sizes_to_offsets, concat_ranges
from filmframe.llm.key_filters import BloomFilter
from filmframe.llm.words import splitmix64_finalize

# Each key samples its coordinates from one segment of a walk, since walks rarely stay aligned across a long window.
STRETCH_STEPS = 100
KEYS_PER_STRETCH = 6
COORDINATES_PER_KEY = 4
MAX_WALKS = 200
_WINDOWS_PER_BATCH = 1 << 13
# Total word budget for estimating recall, and bounds on the number of trials.
_TRIAL_WORDS = 1 << 18
_MIN_TRIALS = 40
_MAX_TRIALS = 1_000
_TRIAL_OFFSETS = 64

Keys = Iterator[tuple[np.ndarray, np.ndarray]]


def group_size(n_words: np.ndarray | int) -> np.ndarray:
    """Round a word count down to the lower bound of its size group: 1, 2, 3, 4, 6, 8, 12, 16 and so on."""
    dropped_bits = np.maximum(np.frexp(n_words)[1] - 2, 0)
    return np.asarray(n_words) >> dropped_bits << dropped_bits


def allowed_edits(n_words: np.ndarray | int, max_edit_rate: float) -> np.ndarray:
    """Return the maximum number of word substitutions, deletions and insertions allowed for an item."""
    return np.floor(np.asarray(n_words) * max_edit_rate + 1e-9).astype(np.int64)


@dataclass(frozen=True)
class Walk:
    """A random embedding for one size group. ``stretches`` holds each segment's multipliers and coordinates."""

    size: int
    stride: int
    overhang: int
    """Number of words a window may extend past its text, in case a copy at the very end has deletions."""
    stretches: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def draw(cls, size: int, max_edit_rate: float, rng: np.random.Generator) -> Walk:
        """Sample a walk with two steps per word. Each key's coordinates are stratified across its segment."""
        stride, segments = _stride(size), []
        n_steps = 2 * (size - stride + 1)
        multipliers = rng.integers(1 << 32, size=n_steps, dtype=np.uint32) | np.uint32(
            1
        )
        for segment in np.array_split(multipliers, math.ceil(n_steps / STRETCH_STEPS)):
            samples = np.arange(COORDINATES_PER_KEY) + rng.random(
                (KEYS_PER_STRETCH, COORDINATES_PER_KEY)
            )
            segments.append(
                (
                    segment,
                    (samples * len(segment) / COORDINATES_PER_KEY).astype(np.int64),
                )
            )
        return cls(
            size,
            stride,
            min(int(allowed_edits(2 * size, max_edit_rate)), size - stride),
            tuple(segments),
        )

    @property
    def width(self) -> int:
        """Window width in words."""
        return self.size - self.stride + 1

    def item_keys(
        self, symbols: np.ndarray, item_starts: np.ndarray, sizes: np.ndarray
    ) -> Keys:
        """Yield the keys and segment start positions of the item windows at every offset."""
        starts = concat_ranges(item_starts, sizes - self.width + 1)
        return self._keys(symbols, starts, starts + self.width - 1, None)

    def text_keys(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        wanted: BloomFilter | None = None,
    ) -> Keys:
        """Yield the keys and segment start positions of the strided text windows, filtered by ``wanted`` if given."""
        counts = np.maximum(
            (np.diff(offsets) + self.overhang - self.width) // self.stride + 1, 0
        )
        starts = concat_ranges(offsets[:-1], counts, self.stride)
        return self._keys(
            symbols,
            starts,
            np.minimum(starts + self.width, np.repeat(offsets[1:], counts)) - 1,
            wanted,
        )

    def _keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        last_positions: np.ndarray,
        wanted: BloomFilter | None,
    ) -> Keys:
        for batch in (
            slice(start, start + _WINDOWS_PER_BATCH)
            for start in range(0, len(starts), _WINDOWS_PER_BATCH)
        ):
            for anchors, embedded, coordinates in self._embed(
                symbols, starts[batch], last_positions[batch]
            ):
                sums = np.zeros((KEYS_PER_STRETCH, len(anchors)), np.uint32)
                for total, steps in zip(sums, coordinates.tolist(), strict=True):
                    for step in steps:
                        total += embedded[step]
                # The sum is a key's high 32 bits. The low bits are computed only if it passes the prefilter.
                passed = (
                    np.arange(sums.size)
                    if wanted is None
                    else wanted.screen(sums.ravel())
                )
                if not len(passed):
                    continue
                key_indices, windows = np.divmod(passed, len(anchors))
                low_bits = (
                    splitmix64_finalize(
                        embedded[coordinates[key_indices], windows[:, None]].astype(
                            np.uint64
                        )
                    ).sum(axis=1)
                    >> 32
                )
                keys = sums.ravel()[passed].astype(np.uint64) << 32 | low_bits
                positions = anchors[windows]
                selection = slice(None) if wanted is None else wanted.holds(keys)
                yield keys[selection].view(np.int64), positions[selection]

    def _embed(
        self, symbols: np.ndarray, starts: np.ndarray, last_positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each segment's start positions, word hashes indexed by step and window, and key coordinates."""
        positions = starts.copy()
        unclamped_steps = int((last_positions - starts).min())
        for multipliers, coordinates in self.stretches:
            anchors = positions.copy()
            embedded = np.empty((len(multipliers), len(positions)), np.uint32)
            for row, multiplier in zip(embedded, multipliers, strict=True):
                symbols.take(positions, out=row, mode="clip")
                row *= multiplier
                positions += row >> 31
                # Clamp each walk to the last word of its window.
                if (unclamped_steps := unclamped_steps - 1) < 0:
                    np.minimum(positions, last_positions, out=positions)
            yield anchors, embedded, coordinates
            # Walks from adjacent offsets stay in sync once they converge, so deduplicate them.
            is_distinct = np.append(positions[:-1] != positions[1:], True)
            positions = positions[is_distinct]
            last_positions = last_positions[is_distinct]


def sample_walks_for_recall(
    size: int, max_edit_rate: float, target_recall: float, seed: int
) -> list[Walk]:
    """Sample walks until they reach ``target_recall`` on synthetic copies with the maximum number of edits.

    All window offsets in a long item are equivalent, so the trials use only the first ones.
    """
    rng = np.random.default_rng([seed, size])
    sizes_in_group = size + np.flatnonzero(
        group_size(np.arange(size, 2 * size)) == size
    )
    sizes = rng.choice(
        sizes_in_group, min(max(_TRIAL_WORDS // size, _MIN_TRIALS), _MAX_TRIALS)
    )
    item_offsets = sizes_to_offsets(sizes)
    items = rng.integers(1 << 32, size=item_offsets[-1], dtype=np.uint32)
    copies = [
        _make_edited_copy(item, max_edit_rate, _stride(size), rng)
        for item in np.split(items, item_offsets[1:-1])
    ]
    texts = np.concatenate(copies)
    offsets = sizes_to_offsets([len(copy) for copy in copies])

    walks, found = [], np.zeros(len(sizes), bool)
    while found.mean() < target_recall or not walks:
        if len(walks) == MAX_WALKS:
            raise ValueError(
                f"{MAX_WALKS} walks miss a recall of {target_recall} at an edit rate of {max_edit_rate}"
            )
        walks.append(walk := Walk.draw(size, max_edit_rate, rng))
        key_batches = walk.item_keys(
            items, item_offsets[:-1], np.minimum(sizes, walk.width + _TRIAL_OFFSETS)
        )
        indexed_keys = np.sort(np.concatenate([keys for keys, _ in key_batches]))
        for keys, positions in walk.text_keys(texts, offsets):
            is_match = indexed_keys[np.searchsorted(indexed_keys[:-1], keys)] == keys
            found[np.searchsorted(offsets, positions[is_match], "right") - 1] = True
    return walks


def _stride(size: int) -> int:
    return max(size // 4, 1)


def _make_edited_copy(
    item: np.ndarray, max_edit_rate: float, stride: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, deletions and insertions to the item and place it at a random offset in noise."""
    n_edits = int(allowed_edits(len(item), max_edit_rate))
    words = item.tolist()
    noise = rng.integers(1 << 32, size=2 * (stride + n_edits)).tolist()
    for position in sorted(rng.permutation(len(item))[:n_edits].tolist(), reverse=True):
        new_word = noise.pop()
        words[position : position + 1] = ([new_word], [], [new_word, words[position]])[
            new_word % 3
        ]
    prefix_length = -(noise[0] % min(stride, _TRIAL_OFFSETS // 2)) % stride
    return np.array(noise[:prefix_length] + words + noise[prefix_length:], np.uint32)
