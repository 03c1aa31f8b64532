"""An FM-index over passages of word codes, with vectorized backward search."""

from __future__ import annotations

import numpy as np

from hopspan.llm.kernels.arrays import lengths_to_offsets

# Two ranks and a position are packed into a single 64-bit sort key.
POSITION_BITS = 21
LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as one packed bit vector per level, in wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self.levels.append((words, ones_before, len(bits) - int(ones_before[-1])))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        Levels start at the least significant bit, so the sequence is sorted after the last level.
        """
        for level, (words, ones_before, n_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            low_bits = words.take(word_idx) & LOW_BIT_MASKS.take(positions & 63)
            n_ones = ones_before.take(word_idx) + np.bitwise_count(low_bits)
            positions = np.where(
                (symbols & (1 << level)) != 0, n_zeros + n_ones, positions - n_ones
            )
        return positions


class RangeMinimumQuery:
    """Range minimum queries backed by a sparse table of minima over power-of-two ranges."""

    def __init__(self, values: np.ndarray) -> None:
        self.table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self.table)):
            half = 1 << (level - 1)
            prev_level = self.table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self.table[level, :-half]
            )

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[low, high)``. Ranges must be non-empty."""
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self.table[level, low], self.table[level, high - (1 << level)]
        )


class FMIndex:
    """An FM-index over passages, each tagged with a small integer owner id.

    Passages are stored only as the wavelet tree of their Burrows-Wheeler transform. The suffix
    array is discarded after computing each row's owner and enclosing LCP interval.
    """

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(words.astype(np.int32) + 1, np.cumsum(lengths), 0)
        if len(text) >> POSITION_BITS:
            raise ValueError(f"a shard holds fewer than {1 << POSITION_BITS} words")
        suffix_array, self.common = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.symbols = int(text.max())
        self.transform = WaveletTree(text[suffix_array - 1])
        downcast_owners = owners.astype(np.min_scalar_type(owners.max()))
        self.owners = RangeMinimumQuery(
            np.repeat(downcast_owners, lengths + 1)[suffix_array]
        )
        self.enclosing = np.stack(
            [
                _previous_smaller(self.common),
                self.size - _previous_smaller(self.common[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, words: np.ndarray, lengths: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of each query passage.

        A query only matches indexed passages whose owner is below its limit. Queries are scanned
        backward. When a match cannot be extended by the next word, the search falls back to the
        enclosing LCP interval and retries with that shorter match.
        """
        match_lengths = np.zeros(len(words), np.int32)
        offsets = lengths_to_offsets(lengths)
        non_empty = np.flatnonzero(lengths)
        starts = offsets[non_empty]
        pos = offsets[non_empty + 1] - 1
        owner_limits = owner_limits[non_empty]
        intervals = np.repeat([[0], [self.size]], len(pos), axis=1)
        match_len = np.zeros(len(pos), np.int32)
        while len(pos):
            symbols = words[pos] + 1
            extended = self.transform.sorted_rank(symbols, intervals)
            found = (extended[0] < extended[1]) & (symbols <= self.symbols)
            found[found] = (
                self.owners.least(*extended.compress(found, axis=1))
                < owner_limits[found]
            )

            lcp = self.common[intervals]
            parents = self.enclosing.take(
                np.where(lcp[0] >= lcp[1], *intervals), axis=1
            )
            should_advance = found | (match_len == 0)
            intervals = np.where(found, extended, parents)
            match_len = np.where(found, match_len + 1, np.maximum(*lcp))
            match_lengths[pos] = match_len
            pos = pos - should_advance
            if not (active := pos >= starts).all():
                starts = starts[active]
                pos = pos[active]
                owner_limits = owner_limits[active]
                match_len = match_len[active]
                intervals = intervals.compress(active, axis=1)
        return match_lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array, zero-padded at both ends.

    Each 0 terminates a passage and acts as a unique sentinel, so no common prefix spans passages.
    """
    size = len(text)
    sentinels = np.flatnonzero(text == 0)
    rank = text + np.int32(len(sentinels))
    rank[sentinels] = np.arange(len(sentinels))
    positions, ranks_by_level = np.arange(size), []
    while True:
        span = 1 << len(ranks_by_level)
        ranks_by_level.append(rank)
        keys = rank.astype(np.int64) << POSITION_BITS
        keys[:-span] |= rank[span:]
        keys = np.sort(keys << POSITION_BITS | positions)
        suffix_array = keys & ((1 << POSITION_BITS) - 1)
        prefixes = keys >> POSITION_BITS
        differs = prefixes[1:] != prefixes[:-1]
        if differs.all():
            break
        rank = np.zeros(size, np.int32)
        rank[suffix_array[1:]] = np.cumsum(differs, dtype=np.int32)

    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        equal = rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        lcp += equal * np.int32(1 << level)
    return suffix_array, np.pad(lcp, 1)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    nearest = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
