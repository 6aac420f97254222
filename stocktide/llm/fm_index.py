"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized batch queries."""

from __future__ import annotations

import numpy as np

from stocktide.llm.batches import run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


class FmIndex:
    """A phrase index over ``text``, which must end with a unique 0 sentinel and have no symbol above its length."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        self._length = len(text)
        self._preceding = _WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase, using backward search.

        Phrase ``i`` is ``symbols[ends[i] - lengths[i]:ends[i]]``. Negative values mark symbols absent from the text.
        """
        bounds = np.tile([[0], [self._length]], len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (bounds[0] < bounds[1]))
            next_symbols = symbols[ends[active] - step]
            bounds[:, active] = self._preceding.sorted_position(
                next_symbols, bounds[:, active]
            ) * (next_symbols >= 0)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows``, applying LF-mapping until each reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.own_sorted_position(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    index_bits = len(text).bit_length()
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_len = 1
    while len(tied):
        starts = suffix_array[tied]
        keys, starts = _sort_by_key(
            ranks[starts] << index_bits | ranks.take(starts + prefix_len, mode="clip"),
            starts,
            index_bits,
        )
        is_run_start = run_start_mask(keys)
        suffix_array[tied], ranks[starts] = starts, np.maximum.accumulate(
            tied * is_run_start
        )
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len = 2 * prefix_len
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, starts: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if 3 * index_bits > 63:
        order = np.argsort(keys)
        return keys[order], starts[order]
    # Sorting packed integers is several times faster than argsort.
    packed = np.sort(keys << index_bits | starts)
    return packed >> index_bits, packed & (1 << index_bits) - 1


class _RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<i8"
        )
        popcounts = np.bitwise_count(self._words.view(np.uint64))
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & ~(-1 << (positions & 63))
        return self._ones_before[positions >> 6] + np.bitwise_count(
            lower_bits.astype(np.uint64)
        )


class _WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro, "The Wavelet Matrix", 2012).

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol. A traversal therefore
    ends at the number of smaller symbols plus the rank, which is the LF-mapping step of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[_RankBitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << level != 0
            zero_bit_symbols = symbols.compress(~is_set)
            self._levels.append((_RankBitVector(is_set), len(zero_bit_symbols)))
            symbols = np.concatenate((zero_bit_symbols, symbols.compress(is_set)))

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, return the count of smaller symbols plus its own occurrences before the given position."""
        for level, (bit_vector, n_zeros) in enumerate(self._levels):
            ones_before = bit_vector.rank(positions)
            positions = np.where(
                symbols >> level & 1, n_zeros + ones_before, positions - ones_before
            )
        return positions

    def own_sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return ``sorted_position`` for the symbol stored at each position."""
        for bit_vector, n_zeros in self._levels:
            ones_before = bit_vector.rank(positions)
            positions = np.where(
                bit_vector.at(positions), n_zeros + ones_before, positions - ones_before
            )
        return positions
