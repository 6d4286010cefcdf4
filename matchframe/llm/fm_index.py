"""A compressed FM-index over word sequences, with search vectorized across thousands of positions.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude,
Navarro and Ordóñez, "The Wavelet Matrix" (2015), for pointerless wavelet trees.
"""

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FMIndex:
    """An index of symbol sequences, stored as two wavelet trees in suffix array order.

    One stores the Burrows-Wheeler transform (the symbol before each suffix), compressed to roughly
    its entropy. The other stores the id of the sequence containing each suffix.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, alphabet: int):
        """Index concatenated sequences of the given `lengths`. Symbols must be integers below `alphabet`."""
        text = np.insert(symbols.astype(np.int64), np.cumsum(lengths), alphabet)
        suffix_array = _build_suffix_array(text, depth=int(lengths.max()))
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths + 1)
        counts = np.bincount(text)
        self._size = len(text)
        self._owners = WaveletTree(
            sequence_ids[suffix_array], fixed_length_codes(len(lengths) + 1)
        )
        self._preceding = WaveletTree(
            text[suffix_array - 1], shannon_codes(np.maximum(counts, 1))
        )
        self._first_rows = np.cumsum(counts) - counts

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        id_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest indexed substring of `query` ending at each offset in `ends`.

        Backward search extends each match to the left, up to its entry in `max_lengths`, while it
        still occurs in a sequence whose id is less than its entry in `id_bounds`.
        """
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        intervals = np.repeat([[0], [self._size]], len(active), axis=1)
        length = 0
        while len(active):
            length += 1
            symbols = query[ends[active] - length]
            intervals = self._first_rows[symbols] + self._preceding.rank(
                symbols, intervals
            )
            found = self._owners.count_below(id_bounds[active], intervals) > 0
            match_lengths[active[found]] = length
            can_extend = found & (length < max_lengths[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return match_lengths


class WaveletTree:
    """A sequence of values stored as one bit vector per level of a code tree.

    `codes[value]` encodes the root-to-leaf path, least significant bit first, followed by a sentinel 1 bit.
    """

    def __init__(self, values: np.ndarray, codes: np.ndarray):
        self._codes = codes
        self._levels = []
        paths = codes[values]
        while len(paths):
            goes_right = (paths & 1).astype(bool)
            self._levels.append(_WaveletLevel(goes_right))
            paths = (
                np.concatenate(
                    [paths.compress(~goes_right), paths.compress(goes_right)]
                )
                >> 1
            )
            paths = paths[: np.count_nonzero(paths > 1)]
        self._leaf_starts = self._descend(codes, np.zeros((1, len(codes)), np.int64))[0]

    @property
    def bits(self) -> int:
        """The total length of the bit vectors."""
        return sum(level.size for level in self._levels)

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the offsets in its column of `positions`."""
        return self._descend(self._codes[values], positions) - self._leaf_starts[values]

    def count_below(self, values: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Count entries less than each value in `[spans[0], spans[1])`. Requires order-preserving codes."""
        paths, counts = self._codes[values], 0
        for depth, level in enumerate(self._levels):
            goes_right = (paths >> depth) & 1
            child_spans = level.follow(spans, goes_right)
            counts = counts + goes_right * (
                spans[1] - spans[0] - child_spans[1] + child_spans[0]
            )
            spans = child_spans
        return counts

    def _descend(self, paths: np.ndarray, positions: np.ndarray) -> np.ndarray:
        length_order = np.argsort(paths)
        paths = paths[length_order]
        cursors = positions.take(length_order, axis=1)
        for depth, level in enumerate(self._levels):
            first_active = np.searchsorted(paths, 2 << depth)
            cursors[:, first_active:] = level.follow(
                cursors[:, first_active:], (paths[first_active:] >> depth) & 1
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, length_order] = cursors
        return leaf_positions


class _WaveletLevel:
    """A packed bit vector with cumulative popcounts. Entries with a 0 bit come first on the next level."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.size = len(bits)
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros = self.size - int(popcounts.sum())

    def follow(self, positions: np.ndarray, goes_right: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        rank1 = self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )
        rank0 = positions - rank1
        return rank0 + goes_right * (self._zeros + rank1 - rank0)


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` symbols.

    Each pass packs as many ranks of consecutive sorted prefixes as fit into one sort key.
    """
    ranks, prefix_length = text + 1, 1
    while True:
        bit_width = int(ranks.max()).bit_length()
        ranks_per_key = 63 // bit_width
        keys = np.zeros(len(text), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bit_width
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def shannon_codes(counts: np.ndarray) -> np.ndarray:
    """Build Shannon codes with leaves placed last on each level, so completed entries can be truncated."""
    lengths = np.maximum(np.ceil(np.log2(counts.sum() / counts)), 1).astype(np.int64)
    codes = np.empty(len(counts), np.int64)
    nodes = np.zeros(1, np.int64)
    for length in range(1, lengths.max() + 1):
        nodes = np.concatenate([nodes, nodes | (1 << (length - 1))])
        leaf_symbols = np.flatnonzero(lengths == length)
        nodes, leaf_nodes = np.split(nodes, [len(nodes) - len(leaf_symbols)])
        codes[leaf_symbols] = leaf_nodes | (1 << length)
    return codes


def fixed_length_codes(count: int) -> np.ndarray:
    """Build fixed-length, order-preserving codes that branch on each value's most significant bit first."""
    bit_width = count.bit_length()
    values = np.arange(count)
    return sum(
        ((values >> (bit_width - 1 - depth)) & 1) << depth for depth in range(bit_width)
    ) | (1 << bit_width)
