"""A compressed FM-index over word sequences, with vectorized multi-pattern search.

The index stores only the Burrows-Wheeler transform, in a wavelet tree, using about
2 * log2(vocabulary size) bits per word. Neither the text nor its suffix array is retained
(Ferragina and Manzini, FOCS 2000).
"""

import numpy as np

from tieout.llm.words import run_start_mask


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, with each level's nodes concatenated.

    Uses the layout of Claude and Navarro (SPIRE 2012). Levels split on the least significant bit
    first, so the leaves end up in symbol order. Each 64-bit block packs 32 bits of a level into its
    low half and the number of preceding set bits into its high half.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded_bits = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
            blocks = (
                np.packbits(padded_bits, bitorder="little").view("<u4").astype(np.int64)
            )
            popcounts = np.bitwise_count(blocks).astype(np.int64)
            self.levels.append(
                (
                    blocks | (np.cumsum(popcounts) - popcounts) << 32,
                    len(bits) - popcounts.sum(),
                )
            )
            symbols = symbols[np.argsort(bits, kind="stable")]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: count of all smaller symbols plus equal ones before each position."""
        for level, (blocks, num_zeros) in enumerate(self.levels):
            block = blocks.take(positions >> 5)
            ones_before = (block >> 32) + np.bitwise_count(
                block & (1 << (positions & 31)) - 1
            )
            positions = positions - ones_before
            positions += (symbols >> level & 1) * (num_zeros + ones_before - positions)
        return positions


class FMIndex:
    """An FM-index over sequences of the given ``lengths``, concatenated in ``symbols``.

    Matches never cross a sequence boundary.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        text = np.insert(symbols + 1, np.cumsum(lengths), 0)
        self.size = len(text)
        self.highest = int(symbols.max(initial=-1))
        self.transform = WaveletTree(
            text[_build_suffix_array(text) - 1].astype(np.int32)
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        end_offsets: np.ndarray,
        max_lengths: np.ndarray,
        min_occurrences: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match ending just before each offset in ``symbols``.

        Each match is capped by ``max_lengths`` and must occur at least ``min_occurrences`` times in
        the index. Also returns the start of each match's suffix array interval. Two matches of the
        same length have the same start if and only if they are equal.
        """
        lengths, interval_starts = np.zeros((2, len(end_offsets)), np.int64)
        active_idx = np.flatnonzero(max_lengths > 0)
        intervals = np.repeat([[0], [self.size]], len(active_idx), axis=1)
        length = 0
        while len(active_idx):
            length += 1
            query_symbols = symbols[end_offsets[active_idx] - length]
            intervals = self.transform.sorted_places(query_symbols + 1, intervals)
            is_match = (intervals[1] - intervals[0] >= min_occurrences) & (
                query_symbols <= self.highest
            )
            lengths[active_idx[is_match]], interval_starts[active_idx[is_match]] = (
                length,
                intervals[0, is_match],
            )
            extendable_idx = np.flatnonzero(
                is_match & (max_lengths[active_idx] > length)
            )
            active_idx = active_idx[extendable_idx]
            intervals = intervals.take(extendable_idx, axis=1)
        return lengths, interval_starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling. Each 0 is a distinct terminator."""
    is_terminator = text == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
    )
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        sort_keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            sort_keys <<= rank_bits
            sort_keys[:-offset] |= ranks[offset:]
        order = np.argsort(sort_keys)
        is_run_start = run_start_mask(sort_keys[order])
        if is_run_start.all():
            return order
        ranks[order] = np.cumsum(is_run_start)
        prefix_length *= 63 // rank_bits
