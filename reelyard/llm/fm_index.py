"""A word-level FM-index over one shard, with vectorized search for many phrases at once.

Based on "Opportunistic Data Structures with Applications" (Ferragina and Manzini, 2000), with
the wavelet tree laid out level by level as in "The Wavelet Matrix" (Claude and Navarro, 2012).
"""

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - popcounts.sum()

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        block_indices = positions >> 6
        return self._ones_before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & prefix_masks
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, least significant bit first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the rank before each position.

        If `symbols` is omitted, the symbols stored at `positions` are used.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits.at(positions) if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Counts and locates phrases in a sequence of positive symbols without storing the original."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._size, self._largest = len(text), text.max()
        self._last_column = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each slice of `symbols` given by `starts` and `lengths`.

        Returns each phrase's first row in the suffix array and its number of occurrences.
        A phrase that contains the symbol 0 never matches.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        unknown_before = np.append(
            0, np.cumsum((symbols == 0) | (symbols > self._largest))
        )
        high[unknown_before[starts + lengths] > unknown_before[starts]] = 0
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[(lengths[active] > step) & (low[active] < high[active])]
            query_symbols = symbols[starts[active] + lengths[active] - step - 1]
            low[active] = self._last_column.sorted_rank(low[active], query_symbols)
            high[active] = self._last_column.sorted_rank(high[active], query_symbols)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._last_column.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique 0 sentinel.

    Uses prefix doubling, and each pass re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    base = max(size, int(text.max()) + 1)
    ranks = text.astype(np.int64)
    suffix_array = np.arange(size)
    tied_rows, prefix_length = np.arange(size), 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = (
            ranks[suffixes] * base
            + ranks[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        tied_rows = tied_rows.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array
