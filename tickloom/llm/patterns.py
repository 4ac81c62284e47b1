"""Plan sequence packing from a length histogram using non-negative least squares.

Based on Krell et al. (2021). A pattern is a combination of lengths that fills a sequence exactly.
Repeat counts are fitted so that the patterns approximate the histogram, and then rounded. The
remaining pieces are packed with best-fit decreasing. Time and memory depend on the sequence
capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ENUMERATIONS, _DESCENT_STEPS = 24, 120
_SUMS_PER_CHUNK = 64


class SequenceGroup(NamedTuple):
    """``repeats`` sequences with one layout, given by ``runs`` of (length, count per sequence)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray, depth: int) -> list[SequenceGroup]:
    """Plan sequences that hold exactly ``histogram[length]`` pieces of each positive length.

    The last index of the histogram is the capacity. A fitted pattern has at most ``depth`` pieces.
    """
    groups, remaining = round_repeats(histogram, *fit_patterns(histogram, depth))
    return groups + pack_best_fit(remaining)


def fit_patterns(histogram: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns as zero-padded rows of lengths, and their fractional repeat counts.

    Uses column generation, as there are far too many patterns for one matrix. Each iteration adds
    the patterns that would reduce the squared error fastest, then refits on the active set.
    """
    lengths = np.arange(len(histogram))
    # Weight each count error by its token length, and down-weight frequent lengths.
    weights = lengths / (histogram + 1.0)
    patterns = np.empty((0, depth), np.int64)
    repeats = np.empty(0)
    for _ in range(_ENUMERATIONS):
        gains = weights * (
            histogram - _count_pieces_used(patterns, repeats, len(histogram))
        )
        gains[(histogram == 0) & (lengths > 0)] = -np.inf
        candidates = _find_max_gain_patterns(gains, depth)
        if not len(candidates):
            break
        patterns, first_indices = np.unique(
            np.vstack([patterns, candidates]), axis=0, return_index=True
        )
        initial_repeats = np.pad(repeats, (0, len(candidates)))[first_indices]
        repeats = _least_squares(patterns, initial_repeats, histogram, weights)
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def round_repeats(
    histogram: np.ndarray, patterns: np.ndarray, repeats: np.ndarray
) -> tuple[list[SequenceGroup], np.ndarray]:
    """Round repeats, largest first, capped by available pieces. Return groups and remaining counts."""
    groups, remaining = [], histogram.tolist()
    for index in np.argsort(-repeats, kind="stable"):
        runs = Counter(length for length in patterns[index].tolist() if length)
        num_sequences = min(
            round(repeats[index]),
            *(remaining[length] // n for length, n in runs.items()),
        )
        if num_sequences:
            groups.append(SequenceGroup(tuple(runs.items()), num_sequences))
            for length, per_sequence in runs.items():
                remaining[length] -= num_sequences * per_sequence
    return groups, np.array(remaining)


def pack_best_fit(histogram: np.ndarray) -> list[SequenceGroup]:
    """Pack with best-fit decreasing, filling all sequences with the same layout at once."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, SequenceGroup]] = []
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, length, key=itemgetter(0))
            fits_existing = index < len(bins)
            free_space, group = (
                bins.pop(index)
                if fits_existing
                else (capacity, SequenceGroup((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(group.repeats, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    SequenceGroup((*group.runs, (length, per_sequence)), num_filled),
                ),
            )
            if fits_existing and num_filled < group.repeats:
                insort(
                    bins,
                    (free_space, SequenceGroup(group.runs, group.repeats - num_filled)),
                )
    return [group for _, group in bins]


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), size)


def _find_max_gain_patterns(gains: np.ndarray, depth: int) -> np.ndarray:
    """Return the highest-gain pattern containing each length, if its total gain is positive."""
    size = len(gains)
    best_gains = np.where(np.arange(size) == 0, 0.0, -np.inf)
    backpointers = []
    valid_lengths = np.flatnonzero(np.isfinite(gains))
    for _ in range(depth - 1):
        # remainder_gains[total, length] is the best gain of the other pieces if one has this length.
        padded = np.pad(best_gains, (size - 1, 0), constant_values=-np.inf)
        remainder_gains = sliding_window_view(padded[::-1].copy(), size)[::-1]
        best_lengths = np.concatenate(
            [
                (
                    remainder_gains[end - _SUMS_PER_CHUNK : end, :end] + gains[:end]
                ).argmax(axis=1)
                for end in range(
                    _SUMS_PER_CHUNK, size + _SUMS_PER_CHUNK, _SUMS_PER_CHUNK
                )
            ]
        )
        best_gains = (
            remainder_gains[np.arange(size), best_lengths] + gains[best_lengths]
        )
        backpointers.append(best_lengths)
    columns = [
        valid_lengths[
            gains[valid_lengths] + best_gains[size - 1 - valid_lengths] > 1e-9
        ]
    ]
    for best_lengths in reversed(backpointers):
        columns.append(best_lengths[size - 1 - sum(columns)])
    return np.sort(np.column_stack(columns), axis=1)[:, ::-1]


def _least_squares(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit repeats by projected gradient descent with momentum and a safe step size per pattern."""
    size = len(histogram)
    curvature = (weights * _count_pieces_used(patterns, np.ones(len(patterns)), size))[
        patterns.T
    ].sum(axis=0)
    lookahead = repeats
    for step in range(_DESCENT_STEPS):
        gains = weights * (histogram - _count_pieces_used(patterns, lookahead, size))
        updated = np.maximum(lookahead + gains[patterns.T].sum(axis=0) / curvature, 0)
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats
