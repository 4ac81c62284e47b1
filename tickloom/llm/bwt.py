"""Build and merge Burrows-Wheeler transforms (BWTs) of small shards of byte strings.

The merge uses interleave refinement (Holt and McMillan, 2014). The interleave orders the rows of
all shards by a fixed-length prefix, and rows with equal prefixes form a block. Each shard is
already sorted, so refining a block only merges sorted runs. Single-row blocks are final and are
skipped, and the prefix depth roughly doubles in each iteration. The iteration in which two
adjacent rows are split determines their longest common prefix (LCP) length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Symbol 0 pads the end of the shard, 1 is the string terminator, and byte values start at 2.
_END, _FIRST_BYTE = 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


class ShardBwt(NamedTuple):
    """A shard's BWT and suffix array: each sorted suffix's preceding symbol and start position.

    Positions are offsets into the shard's concatenated strings, each followed by a terminator.
    """

    symbols: np.ndarray
    positions: np.ndarray


class MergedBwt(NamedTuple):
    """The global row indices of all shards, in merged order.

    ``common`` is the LCP array: the number of leading bytes each suffix shares with the previous one.
    """

    interleave: np.ndarray
    common: np.ndarray


class _PrefixKeys(NamedTuple):
    """Each row's first ``depth`` symbols packed into an integer, and their non-terminator count."""

    depth: int
    keys: np.ndarray
    sizes: np.ndarray

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of rows, capped at ``depth``."""
        diff_bits = self.keys[left] ^ self.keys[right]
        lcp = np.zeros(len(left), np.int8)
        for n_trailing in range(self.depth):
            lcp += diff_bits < 1 << n_trailing * _SYMBOL_BITS
        return np.minimum(lcp, self.sizes[left])


class _DoublingLevel(NamedTuple):
    """Each row's block at ``depth``, and the row of the suffix starting ``depth`` symbols later."""

    depth: int
    blocks: np.ndarray
    beyond: np.ndarray


def transform(strings: Sequence[bytes]) -> ShardBwt:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    text = (
        np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    text[np.cumsum([len(string) + 1 for string in strings]) - 1] = _END
    size = len(text)
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]

    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_boundary = _mark_block_boundaries(keys[sort_order])
        ranks[suffixes] = _block_starts(slots, is_boundary) + 1
        tied = _find_tied_rows(is_boundary)
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return ShardBwt(text[suffix_array - 1], suffix_array)


def merge(transforms: Sequence[np.ndarray], max_depth: int) -> MergedBwt:
    """Merge shards using only their BWT symbols.

    Suffixes are compared on their first ``max_depth`` bytes, and LCP lengths are capped at that
    depth. A common prefix never extends past the end of a string.
    """
    depths = _doubling_depths(max_depth)
    first_symbols, successor = _first_column(transforms)
    prefixes, last_compared = _build_prefix_keys(first_symbols, successor, depths[0])

    # Each block has one sorted run per shard, and NumPy's stable sort merges existing runs.
    interleave = np.argsort(prefixes.keys, kind="stable")
    lcp = np.concatenate([[0], prefixes.shared(interleave[:-1], interleave[1:])])
    slots = np.arange(len(lcp))
    rows = interleave
    is_boundary = lcp < depths[0]
    blocks, levels = np.zeros(len(lcp), np.int32), []
    for depth, next_depth in pairwise(depths):
        starts = _block_starts(slots, is_boundary)
        blocks = blocks.copy()
        blocks[rows] = starts
        tied = _find_tied_rows(is_boundary)
        slots = slots[tied]
        rows = rows[tied]
        was_boundary = is_boundary[tied]

        after_prefix = successor[last_compared]
        lookahead = after_prefix if next_depth == 2 * depth else last_compared
        keys = starts[tied] << 32 | blocks[lookahead[rows]]
        sort_order = np.argsort(keys, kind="stable")
        interleave[slots] = rows = rows[sort_order]
        is_boundary = _mark_block_boundaries(keys[sort_order])

        splits = np.flatnonzero(is_boundary & ~was_boundary)
        tail_lcp = _common_prefix_lengths(
            lookahead[rows[splits - 1]], lookahead[rows[splits]], levels, prefixes
        )
        lcp[slots[splits]] = next_depth - depth + tail_lcp
        levels.append(_DoublingLevel(depth, blocks, after_prefix))
        last_compared = last_compared[lookahead]
    lcp[slots[~is_boundary]] = max_depth
    return MergedBwt(interleave, lcp)


def find_repeat_starts(
    shards: Sequence[Sequence[bytes]], copy_counts: Sequence[int], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the start of every substring of ``length`` bytes that occurs more than once in the shards.

    Strings are indexed globally across shards, and ``copy_counts`` gives each one's multiplicity.
    Returns a tuple of string indices and offsets.
    """
    transforms = [transform(shard) for shard in shards]
    merged = merge([bwt.symbols for bwt in transforms], length)
    shard_offsets = np.cumsum([0, *(len(bwt.positions) for bwt in transforms)])
    positions = np.concatenate(
        [bwt.positions + offset for bwt, offset in zip(transforms, shard_offsets)]
    )
    positions = positions[merged.interleave]

    sizes = np.array([len(string) + 1 for shard in shards for string in shard])
    position_to_string = np.repeat(np.arange(len(sizes)), sizes)
    # A suffix interval with a long enough LCP is a repeat if it represents two or more occurrences.
    in_repeat = (np.asarray(copy_counts) > 1)[position_to_string][positions]
    in_repeat[_find_tied_rows(merged.common < length)] = True
    is_start = np.empty_like(in_repeat)
    is_start[positions] = in_repeat

    starts = np.flatnonzero(is_start)
    string_ids = position_to_string[starts]
    local_offsets = starts - (sizes.cumsum() - sizes)[string_ids]
    in_bounds = local_offsets + length < sizes[string_ids]
    return string_ids[in_bounds], local_offsets[in_bounds]


def _doubling_depths(depth: int) -> list[int]:
    """Return depths from one that fits in a key up to ``depth``, growing from d to 2d or 2d - 1."""
    return (
        [*_doubling_depths(depth - depth // 2), depth]
        if depth > _SYMBOLS_PER_KEY
        else [depth]
    )


def _first_column(transforms: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and the row of its next suffix. Terminators map to themselves."""
    # LF mapping: equal symbols have the same relative order in the last and first BWT columns.
    offsets = np.cumsum([0, *map(len, transforms)])
    successor = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[successor]
    terminator_rows = np.flatnonzero(first_symbols == _END)
    successor[terminator_rows] = terminator_rows
    return first_symbols, successor


def _build_prefix_keys(
    first_symbols: np.ndarray, successor: np.ndarray, depth: int
) -> tuple[_PrefixKeys, np.ndarray]:
    """Return each row's first ``depth`` symbols as a key, and the row starting at the last symbol."""
    keys = first_symbols.astype(np.int64)
    sizes = (first_symbols != _END).astype(np.int8)
    rows = np.arange(len(successor))
    for _ in range(depth - 1):
        rows = successor[rows]
        symbols = first_symbols[rows]
        keys = keys << _SYMBOL_BITS | symbols
        sizes += symbols != _END
    return _PrefixKeys(depth, keys, sizes), rows


def _mark_block_boundaries(keys: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:])
    return is_boundary


def _block_starts(slots: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(slots * is_boundary)


def _find_tied_rows(is_boundary: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_boundary & np.roll(is_boundary, -1)))


def _common_prefix_lengths(
    left: np.ndarray,
    right: np.ndarray,
    levels: list[_DoublingLevel],
    prefixes: _PrefixKeys,
) -> np.ndarray:
    """Return each row pair's LCP length, which must be below the depth following the last level."""
    lengths = np.zeros(len(left), np.int64)
    for depth, blocks, after_prefix in reversed(levels):
        matches = np.flatnonzero(blocks[left] == blocks[right])
        lengths[matches] += depth
        left[matches], right[matches] = (
            after_prefix[left[matches]],
            after_prefix[right[matches]],
        )
    return lengths + prefixes.shared(left, right)
