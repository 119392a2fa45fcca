"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), laid out for memory mapping.

Each arc consumes one byte and emits the remaining id prefix shared by all words that pass through it. Emitting
ids as early as possible lets identical suffixes lead to equivalent states, which are deduplicated. Each word is
terminated by a space, which no word contains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from filmframe.llm.batches import make_list_array, sizes_to_offsets, concat_ranges

END_OF_WORD = b" "
_CELL_DTYPE = np.dtype("<i4")
_MAX_STATES = 1 << 23

Entry = tuple[bytes, tuple[int, ...]]
Arc = tuple[int, tuple[int, ...], int]


@dataclass(frozen=True)
class Transducer:
    """Arcs sorted by ``keys``, which pack the state and input byte; arc ``i`` emits ``outputs[cuts[i]:cuts[i + 1]]``.

    State 0 is the final state of every word, and the highest-numbered state is the start state.
    """

    keys: np.ndarray
    targets: np.ndarray
    cuts: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer for the given words, each of which must be at most a few hundred bytes."""
        states: dict[tuple[Arc, ...], int] = {(): 0}

        def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
            if depth == len(entries[0][0]):
                return 0
            arcs = []
            for byte, group in groupby(entries, key=lambda entry: entry[0][depth]):
                child_entries = list(group)
                output_prefix = (
                    child_entries[0][1]
                    if len(child_entries) == 1
                    else commonprefix([ids for _, ids in child_entries])
                )
                arcs.append(
                    (
                        byte,
                        output_prefix[n_emitted:],
                        build_state(child_entries, depth + 1, len(output_prefix)),
                    )
                )
            return states.setdefault(tuple(arcs), len(states))

        if ids_by_word:
            build_state(
                sorted(
                    (word + END_OF_WORD, tuple(ids))
                    for word, ids in ids_by_word.items()
                ),
                0,
                0,
            )
        if len(states) > _MAX_STATES:
            raise ValueError(f"the words need more than {_MAX_STATES} states")
        arcs = [
            (state << 8 | byte, target, ids)
            for state_arcs, state in states.items()
            for byte, ids, target in state_arcs
        ]
        return cls(
            np.array([key for key, _, _ in arcs], _CELL_DTYPE),
            np.array([target for _, target, _ in arcs], _CELL_DTYPE),
            sizes_to_offsets([len(ids) for _, _, ids in arcs]).astype(_CELL_DTYPE),
            np.fromiter(chain.from_iterable(ids for _, _, ids in arcs), _CELL_DTYPE),
        )

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        """Memory-map a file in the :meth:`to_bytes` format, so that all workers on a machine share one copy."""
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        n_arcs = int(cells[0])
        return cls(*np.split(cells[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def to_bytes(self) -> bytes:
        """Serialize the arc count and the four arrays as little-endian 32-bit integers."""
        arrays = [[len(self.keys)], self.keys, self.targets, self.cuts, self.outputs]
        return np.concatenate(arrays).astype(_CELL_DTYPE).tobytes()

    @property
    def n_states(self) -> int:
        """The number of states."""
        return int(self.keys[-1] >> 8) + 1 if len(self.keys) else 1

    def translate(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and their token ids. ``text`` holds each word's bytes and terminator."""
        is_known = np.zeros(len(offsets) - 1, bool)
        arc_by_position = np.zeros(len(text), np.int32)
        word_indices = np.arange(len(is_known) if len(self.keys) else 0)
        positions = offsets[word_indices]
        states = np.full(len(word_indices), self.n_states - 1, _CELL_DTYPE)
        while len(word_indices):
            lookup_keys = states << 8 | text[positions]
            arcs = arc_by_position[positions] = np.searchsorted(
                self.keys[:-1], lookup_keys
            )
            has_arc = self.keys[arcs] == lookup_keys
            states = self.targets[arcs]
            is_known[word_indices[has_arc & (states == 0)]] = True
            active = np.flatnonzero(has_arc & (states != 0))
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = states[active]
        word_lengths = np.diff(offsets)
        path = arc_by_position[np.repeat(is_known, word_lengths)]
        output_sizes = self.cuts[path + 1] - self.cuts[path]
        return is_known, make_list_array(
            sizes_to_offsets(output_sizes)[sizes_to_offsets(word_lengths[is_known])],
            self.outputs[concat_ranges(self.cuts[path], output_sizes)],
        )
