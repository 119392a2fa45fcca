"""Re-Pair grammar compression (Larsson and Moffat, 2000) for one shard of token ids.

Each pass replaces many frequent pairs at once. Where two occurrences overlap, the more frequent pair
takes priority, as it would if pairs were replaced one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from filmframe.llm.batches import run_starts

# Storing a rule costs about three symbols, so replacing rarer pairs saves no space.
MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand it.

    A symbol below ``n_terminals`` is a token id. Symbol ``n_terminals + r`` expands to ``left[r]``
    followed by ``right[r]``, for a total of ``lengths[r]`` tokens.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the tokens from ``start`` to ``stop``, using the stored lengths to skip symbols outside the range."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        symbols = self.sequence
        ends = np.cumsum(sizes[symbols])
        positions = ends - sizes[symbols] - start
        tokens = np.empty(stop - start, "<u4")
        is_full_range = len(ends) > 0 and len(tokens) == ends[-1]
        while len(symbols):
            if is_full_range:
                # A nonterminal is overwritten by its left symbol, and eventually by its first token.
                tokens[positions] = symbols
            else:
                in_range = (positions < len(tokens)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
                tokens[positions[positions >= 0]] = symbols[positions >= 0]
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols[nonterminal_indices] - self.n_terminals
            positions = positions[nonterminal_indices]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + sizes[left]])
        return tokens


def compress(tokens: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Replace pairs with new symbols until no pair has ``min_uses`` non-overlapping occurrences."""
    if min_uses < 2:
        raise ValueError("min_uses must be 2 or more")
    sequence = tokens.astype(np.int32)
    n_terminals = int(sequence.max(initial=0)) + 1
    sizes = np.ones(n_terminals, np.int64)
    lefts, rights = [sequence[:0]], [sequence[:0]]
    # The count of a pair of existing symbols can only decrease, so infrequent pairs are never recounted.
    is_candidate = np.ones(len(sequence), bool)
    while True:
        positions, counts = _find_frequent_pairs(
            sequence, is_candidate, len(sizes), min_uses
        )
        if not len(counts):
            return Grammar(
                n_terminals,
                np.concatenate(lefts),
                np.concatenate(rights),
                sizes[n_terminals:],
                sequence,
            )
        is_candidate = np.zeros(len(sequence), bool)
        is_candidate[positions] = True
        positions, counts = _select_pairs_to_merge(
            positions, counts, len(sequence), min_uses
        )

        last_occurrences = positions[np.cumsum(counts) - 1]
        lefts.append(sequence[last_occurrences])
        rights.append(sequence[last_occurrences + 1])
        sequence[positions] = np.repeat(
            np.arange(len(sizes), len(sizes) + len(counts), dtype=np.int32), counts
        )
        is_replaced = sequence >= len(sizes)
        sizes = np.concatenate([sizes, sizes[lefts[-1]] + sizes[rights[-1]]])
        is_candidate[:-1] |= is_replaced[1:]
        keep_indices = np.flatnonzero(~np.roll(is_replaced, 1))
        sequence = sequence[keep_indices]
        is_candidate = is_candidate[keep_indices]


def _find_frequent_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of frequent pairs, grouped by pair, and each pair's count."""
    should_count = is_candidate[:-1].copy()
    repeat_positions = np.flatnonzero(sequence[:-1] == sequence[1:])
    runs = run_starts(repeat_positions - np.arange(len(repeat_positions)))
    offset_in_run = np.arange(len(repeat_positions)) - np.repeat(
        runs, np.diff(runs, append=len(repeat_positions))
    )
    should_count[repeat_positions[offset_in_run % 2 == 1]] = False

    positions = np.flatnonzero(should_count)
    pairs = sequence[positions].astype(np.int64)
    pairs *= n_symbols
    pairs += sequence[1:][positions]
    pairs, positions = _sort_by_key(pairs, positions, n_symbols**2, len(sequence))
    counts = np.diff(run_starts(pairs), append=len(pairs))
    is_frequent = counts >= min_uses
    return positions[np.repeat(is_frequent, counts)], counts[is_frequent]


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, n_keys: int, n_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, packing key and position into one integer if they fit (several times faster than argsort)."""
    position_bits = n_positions.bit_length()
    if n_keys.bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    np.bitwise_and(keys, (1 << position_bits) - 1, out=positions)
    keys >>= position_bits
    return keys, positions


def _select_pairs_to_merge(
    positions: np.ndarray, counts: np.ndarray, length: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the occurrences that outrank both neighbours, for pairs with at least ``min_uses`` such occurrences.

    Ties in count are broken by a hash, so each pass shrinks a long repeated passage by a third.
    The top-ranked pair keeps all its occurrences, so every pass makes progress.
    """
    tiebreakers = np.arange(len(counts), dtype=np.uint32) * np.uint32(0x9E3779B1)
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts << 32 | tiebreakers)] = np.arange(1, len(counts) + 1)
    rank_at = np.zeros(length + 1, np.int32)
    rank_at[1:][positions] = np.repeat(ranks, counts)
    is_local_max = ((rank_at[1:-1] > rank_at[:-2]) & (rank_at[1:-1] > rank_at[2:]))[
        positions
    ]
    merge_counts = np.add.reduceat(
        is_local_max, np.cumsum(counts) - counts, dtype=np.int64
    )
    is_frequent = merge_counts >= min_uses
    return (
        positions.compress(is_local_max & np.repeat(is_frequent, counts)),
        merge_counts[is_frequent],
    )


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack unsigned 32-bit values as a count (4 bytes), a bit width (1 byte) and a little-endian payload."""
    width = int(values.max(initial=1)).bit_length()
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    header = len(values).to_bytes(4, "little") + bytes([width])
    return header + np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(packed: bytes) -> np.ndarray:
    """Decode values encoded by :func:`pack_bits`."""
    count = int.from_bytes(packed[:4], "little")
    width = packed[4]
    payload = np.unpackbits(
        np.frombuffer(packed, np.uint8)[5:], count=count * width, bitorder="little"
    )
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = payload.reshape(count, width)
    return np.packbits(bits, bitorder="little").view("<u4").astype(np.int64)
