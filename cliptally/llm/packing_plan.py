"""Plan sequence packing using only the histogram of piece lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate patterns
of a few lengths that fill a sequence exactly, fit their repeat counts to the histogram by non-negative least
squares, round, and pack the remainder with best-fit decreasing. Runtime and plan size depend on the sequence
length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FIT_ITERATIONS = 300


class Slot(NamedTuple):
    """Space reserved for `per_sequence` pieces of one length, starting at `offset`, in each of a range of sequences."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def plan_slots(histogram: np.ndarray, max_depth: int) -> list[Slot]:
    """Allocate slots for exactly `histogram[n]` pieces of each length n, in sequences of `len(histogram) - 1` tokens.

    Tries several ways to round the fitted counts and returns the plan with the fewest sequences.
    """
    patterns = enumerate_patterns(histogram, max_depth)
    fitted = fit_repeats(patterns, histogram)
    rounded = (
        round_repeats(patterns, candidate, histogram)
        for candidate in _get_rounding_candidates(patterns, fitted)
    )
    return min(
        (_build_slots(patterns, *counts) for counts in rounded), key=count_sequences
    )


def count_sequences(slots: list[Slot]) -> int:
    return max((slot.first_sequence + slot.n_sequences for slot in slots), default=0)


def _get_rounding_candidates(
    patterns: np.ndarray, fitted: np.ndarray
) -> list[np.ndarray]:
    """Return candidate repeat counts for rounding.

    Rounding up leaves the fewest pieces unpacked. The others reserve short pieces to pack with leftover long ones.
    """
    is_pair = np.count_nonzero(patterns, axis=1) <= 2
    return [fitted, np.floor(fitted), np.where(is_pair, fitted, np.floor(fitted / 4))]


def _build_slots(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> list[Slot]:
    slots, n_sequences = [], 0
    for pattern, count in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        offset = 0
        for length in sorted(set(pattern) - {0}, reverse=True):
            slots.append(
                Slot(length, n_sequences, count, pattern.count(length), offset)
            )
            offset += length * pattern.count(length)
        n_sequences += count
    return [*slots, *pack_best_fit(remaining, n_sequences)]


def enumerate_patterns(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Enumerate patterns of observed lengths that fill a sequence: one piece of any length, the rest split evenly.

    Rows are zero-padded. There are 1.4 million partitions of 4,096 into three lengths alone; this family
    has `max_depth` patterns per length, yet can trade off any length against any other.
    """
    capacity = len(histogram) - 1
    first_lengths = np.flatnonzero(histogram)[:, None]
    column = np.arange(max_depth - 1)
    families = [
        np.hstack(
            [
                first_lengths,
                np.where(
                    column < n_parts, (capacity - first_lengths + column) // n_parts, 0
                ),
            ]
        )
        for n_parts in range(1, max_depth)
    ]
    patterns = np.unique(np.sort(np.vstack(families), axis=1), axis=0)
    return patterns[((patterns == 0) | (histogram[patterns] > 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Errors are weighted by length, since leftover short pieces still fit into gaps. The solver is
    accelerated projected gradient descent, which uses `patterns` directly as the sparse pattern matrix.
    """
    weights = np.arange(len(histogram)) / len(histogram)

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        return (
            weights * (_count_pieces_used(patterns, repeats, len(histogram)) - target)
        )[patterns].sum(axis=1)

    step_size = 1 / gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_FIT_ITERATIONS):
        updated = np.maximum(lookahead - step_size * gradient(lookahead, histogram), 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, fitted: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer repeat counts limited to the available pieces, and the histogram of remaining pieces.

    Counts are rounded down, then up while pieces remain, starting with the patterns that have the longest pieces.
    """
    repeats = np.zeros(len(patterns), np.int64)
    remaining = histogram.tolist()
    order = [
        index
        for index in np.lexsort((-fitted, -patterns[:, -1])).tolist()
        if fitted[index] > 0
    ]
    for target in (np.floor(fitted), np.ceil(fitted)):
        for index in order:
            pattern = [length for length in patterns[index].tolist() if length]
            count = min(
                int(target[index] - repeats[index]),
                *(remaining[n] // pattern.count(n) for n in pattern)
            )
            repeats[index] += count
            for length in pattern:
                remaining[length] -= count
    return repeats, np.array(remaining)


def pack_best_fit(histogram: np.ndarray, first_sequence: int = 0) -> Iterator[Slot]:
    """Pack pieces with best-fit decreasing. Ranges of equally filled sequences are processed together."""
    capacity = len(histogram) - 1
    open_bins: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit_index = bisect_left(open_bins, (length,))
            if best_fit_index < len(open_bins):
                free_space, first, count = open_bins.pop(best_fit_index)
            else:
                free_space = capacity
                first = first_sequence
                count = max(remaining // (capacity // length), 1)
                first_sequence += count
            per_sequence = min(free_space // length, remaining)
            n_used = min(count, remaining // per_sequence)
            yield Slot(length, first, n_used, per_sequence, capacity - free_space)
            remaining -= n_used * per_sequence
            if n_used < count:
                insort(open_bins, (free_space, first + n_used, count - n_used))
            if free_space > per_sequence * length:
                insort(open_bins, (free_space - per_sequence * length, first, n_used))


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), size)
