"""An FM-index over one shard of passages, built within a single task.

All methods are vectorized over positions, so each step processes thousands of passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from liftlab.llm.arrays import lengths_to_offsets, concat_ranges

_BLOCK_BITS = 3


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()


class _WaveletLevel(NamedTuple):
    """The internal nodes at one depth of a wavelet tree; node ``n`` has children 2n and 2n + 1."""

    # The nodes' concatenated bit vectors. Each block stores 32 bits in its low half and the
    # number of preceding set bits in its high half.
    blocks: np.ndarray
    # The smallest symbol that each node routes to its right child.
    splits: np.ndarray
    # Per-child offset that converts a bit's rank within this level to a position in the child.
    moves: np.ndarray
    # Each child's node index in the next level, or -1 for a leaf.
    children: np.ndarray


class WaveletTree:
    """A symbol sequence stored as bit vectors whose total size is close to its entropy.

    Each node splits its symbol range by weight (Mehlhorn, 1975), so frequent symbols have short
    paths. Leaves are in symbol order, so tracing a position to its leaf gives its sorted position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        # Add a sentinel leaf for all symbols greater than the largest one in the input.
        counts = np.append(np.bincount(symbols), 0)
        cum_counts = lengths_to_offsets(counts)
        cum_weights = lengths_to_offsets(counts + 1)
        midpoints = cum_weights[:-1] + cum_weights[1:]
        low, high = np.array([0]), np.array([len(counts)])
        self.levels: list[_WaveletLevel] = []
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            splits = np.searchsorted(
                midpoints, cum_weights[low] + cum_weights[high]
            ).clip(low + 1, high - 1)
            bits = symbols >= np.repeat(splits, sizes)
            rank1 = lengths_to_offsets(bits)
            starts = lengths_to_offsets(sizes)[:-1]
            padded = np.pad(bits, (0, 32 - len(bits) % 32))
            blocks = np.packbits(padded, bitorder="little").view("<u4") | (
                rank1[::32] << 32
            )

            low = _interleave(low, splits)
            high = _interleave(splits, high)
            is_internal = high - low > 1
            internal_starts = lengths_to_offsets(
                (cum_counts[high] - cum_counts[low]) * is_internal
            )
            child_offsets = np.where(is_internal, internal_starts[:-1], cum_counts[low])
            child_offsets -= _interleave(starts - rank1[starts], rank1[starts])
            tables = (
                splits,
                child_offsets,
                np.where(is_internal, lengths_to_offsets(is_internal)[:-1], -1),
            )
            self.levels.append(
                _WaveletLevel(blocks, *(table.astype(np.int32) for table in tables))
            )

            child = np.repeat(2 * np.arange(len(sizes)), sizes) + bits
            positions = (
                np.where(bits, rank1[:-1], np.arange(len(bits)) - rank1[:-1])
                + child_offsets[child]
            )
            in_next_level = is_internal[child]
            next_symbols = np.empty(internal_starts[-1], symbols.dtype)
            next_symbols[positions[in_next_level]] = symbols[in_next_level]
            symbols = next_symbols
            low = low[is_internal]
            high = high[is_internal]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus equal ones before a position."""
        sorted_positions = np.empty_like(positions)
        query_idx, nodes = np.arange(len(symbols)), np.zeros(len(symbols), np.intp)
        for blocks, splits, child_offsets, children in self.levels:
            bits = symbols >= splits.take(nodes)
            child = 2 * nodes + bits
            block = blocks.take(positions >> 5)
            rank1 = (block >> 32) + np.bitwise_count(
                block & ((1 << (positions & 31)) - 1)
            )
            rank0 = positions - rank1
            positions = rank0 + bits * (rank1 - rank0) + child_offsets.take(child)
            nodes = children.take(child)
            if len(leaves := np.flatnonzero(nodes < 0)):
                sorted_positions[..., query_idx[leaves]] = positions.take(
                    leaves, axis=-1
                )
                active = np.flatnonzero(nodes >= 0)
                query_idx, symbols, nodes, positions = (
                    arr.take(active, axis=-1)
                    for arr in (query_idx, symbols, nodes, positions)
                )
        return sorted_positions


class _RangeMinimumQuery:
    """Answers range minimum queries in linear space.

    A sparse table of minima over 1, 2, 4 or 8 values covers both ends of a range. The remainder
    consists of whole blocks of 8, whose minima are queried recursively.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.minima = np.tile(values, (_BLOCK_BITS + 1, 1))
        for level in range(_BLOCK_BITS):
            prev_minima = self.minima[level]
            width = 1 << level
            np.minimum(
                prev_minima[:-width],
                prev_minima[width:],
                out=self.minima[level + 1, :-width],
            )
        if len(values) > 2 << _BLOCK_BITS:
            self.blocks = _RangeMinimumQuery(self.minima[-1, :: 1 << _BLOCK_BITS])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.minimum(np.frexp(ends - starts)[1] - 1, _BLOCK_BITS)
        range_min = np.minimum(
            self.minima[level, starts], self.minima[level, ends - (1 << level)]
        )
        if len(long_idx := np.flatnonzero(ends - starts > 2 << _BLOCK_BITS)):
            block_min = self.blocks.of(
                (starts[long_idx] >> _BLOCK_BITS) + 1, ends[long_idx] >> _BLOCK_BITS
            )
            range_min[long_idx] = np.minimum(range_min[long_idx], block_min)
        return range_min


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array by prefix doubling.

    Zeros terminate passages. Each gets a distinct rank, so no match crosses a passage boundary.
    """
    size = len(text)
    terminators = np.flatnonzero(text == 0)
    rank = (text + len(terminators)).astype(np.int32)
    rank[terminators] = np.arange(len(terminators))
    levels = []
    while True:
        keys = (rank.astype(np.int64) << 32) | np.roll(rank, -(1 << len(levels)))
        levels.append(rank)
        suffix_array = np.argsort(keys)
        dense_rank = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if dense_rank[-1] == size - 1:
            break
        rank = np.empty_like(rank)
        rank[suffix_array] = dense_rank
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(levels))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in ``direction``.

    The first and last elements are sentinels and must be smaller than all others.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """A full-text index over passages of positive symbols, each tagged with an owner ID.

    The Burrows-Wheeler transform is stored in a wavelet tree, so the original text is not needed.
    The index also keeps the LCP array, used to shorten a match that cannot be extended, and a range
    minimum structure that gives the earliest owner in any suffix range.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> None:
        self.size = len(symbols) + len(lengths)
        text = np.zeros(self.size, np.int64)
        text[concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)] = symbols
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        owners = owners.astype(np.min_scalar_type(owners.max()))
        self.earliest = _RangeMinimumQuery(np.repeat(owners, lengths + 1)[suffix_array])
        lcp = lcp.astype(np.min_scalar_type(-1 - lengths.max()))
        self.shared = np.pad(lcp, 1, constant_values=-1)
        self.enclosing = np.stack(
            [_nearest_smaller(self.shared, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match with an earlier owner starting at each position.

        Each query passage is scanned right to left by backward search. When the current match
        cannot be extended to the left, it is truncated on the right until its suffix range widens.
        """
        statistics = np.zeros(len(symbols), np.int64)
        bounds = lengths_to_offsets(lengths)
        starts, pos = bounds[:-1], bounds[1:] - 1
        match_len = np.zeros(len(lengths), np.int64)
        ranges = np.stack([match_len, match_len + self.size])
        while (active := pos >= starts).any():
            starts, pos, match_len, owners = (
                arr[active] for arr in (starts, pos, match_len, owners)
            )
            low, high = ranges = np.compress(active, ranges, axis=1)
            extended = self.transform.sorted_places(symbols[pos], ranges)
            can_extend = extended[0] < extended[1]
            can_extend[can_extend] = (
                self.earliest.of(*extended[:, can_extend]) < owners[can_extend]
            )
            statistics[pos[can_extend]] = match_len[can_extend] + 1
            pos = pos - (can_extend | (match_len == 0))
            boundary = np.where(self.shared[low] >= self.shared[high], low, high)
            ranges = np.where(
                can_extend,
                extended,
                np.where(match_len, self.enclosing[:, boundary], ranges),
            )
            match_len = np.where(
                can_extend, match_len + 1, np.maximum(self.shared[boundary], 0)
            )
        return statistics
