"""Plan sequence packing as a cutting stock problem over a histogram of piece lengths (Gilmore and Gomory).

A pattern specifies how many pieces of each length share a sequence. The linear program minimises the number of
sequences needed to cover the histogram. It is solved by the revised simplex method with column generation: the entering
pattern is the optimal knapsack under the current dual prices. The problem size depends on the sequence length, not on
the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# The solver stops once the objective is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
PIVOT_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """The positions of a run of ``pieces`` equal-length pieces, starting at ``first_rank`` within that length.

    Positions are token offsets into the concatenated sequences. Consecutive pieces start ``stride`` tokens apart.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    stride: int


def solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each item. ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_item = [None] * (capacity + 1)
    for subcapacity, num_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    ):
        if num_feasible:
            candidate_values = (
                best_value[subcapacity - sizes[:num_feasible]] + values[:num_feasible]
            )
            item = candidate_values.argmax()
            if candidate_values[item] > 0:
                best_value[subcapacity], last_item[subcapacity] = (
                    candidate_values[item],
                    item,
                )
    pattern = np.zeros(len(sizes), np.int64)
    while (item := last_item[capacity]) is not None:
        pattern[item] += 1
        capacity -= sizes[item]
    return pattern


def generate_columns(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return its patterns, one per row, with their fractional usage counts."""
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to avoid ties in the ratio test, which could cause cycling.
    usage = basis_inverse @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    while usage.sum() > (1 + OPTIMALITY_GAP) * (sizes @ demands) / capacity:
        dual_prices = basis_inverse.sum(axis=0)
        pattern = solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ pattern <= 1 + OPTIMALITY_GAP:
            break
        direction = basis_inverse @ pattern
        candidate_rows = np.flatnonzero(direction > PIVOT_TOLERANCE)
        leaving = candidate_rows[
            np.argmin(usage[candidate_rows] / direction[candidate_rows])
        ]
        step_size = usage[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        usage = np.maximum(usage - step_size * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        patterns[leaving], usage[leaving], basis_inverse[leaving] = (
            pattern,
            step_size,
            pivot_row,
        )
    return patterns, usage


def plan_placements(
    histogram: np.ndarray, max_padding: float, length_classes: int
) -> list[Placement]:
    """Assign positions to all pieces in ``histogram``, which is indexed by length from 0 to the sequence length.

    Full-length pieces come first, one per sequence, followed by the rounded patterns. Pieces left over from rounding,
    and those in patterns whose padding fraction would exceed ``max_padding``, are concatenated at the end.
    """
    capacity = len(histogram) - 1
    placed_counts = Counter()
    placements = []

    def add_placement(length: int, num_pieces: int, position: int, stride: int) -> None:
        if num_pieces:
            placements.append(
                Placement(length, placed_counts[length], num_pieces, position, stride)
            )
            placed_counts[length] += num_pieces

    offset = 0
    for lengths, repeats in [
        ([capacity], int(histogram[-1])),
        *_rounded_patterns(histogram, length_classes),
    ]:
        if sum(lengths) >= (1 - max_padding) * capacity:
            for length, position in zip(lengths, accumulate(lengths, initial=offset)):
                add_placement(length, repeats, position, capacity)
            offset += repeats * capacity
    for length in range(capacity - 1, 0, -1):
        remaining = int(histogram[length]) - placed_counts[length]
        add_placement(length, remaining, offset, length)
        offset += remaining * length
    return placements


def _rounded_patterns(
    histogram: np.ndarray, length_classes: int
) -> Iterator[tuple[list[int], int]]:
    """Yield lists of exact piece lengths that fit in a sequence, each with the number of sequences it fills.

    Lengths are rounded up to one of ``length_classes`` sizes for the linear program. Its usage counts are rounded
    down, then rounded up in order of largest fractional part wherever enough pieces remain.
    """
    capacity = len(histogram) - 1
    bucket_width = math.ceil(capacity / length_classes)
    buckets: dict[int, Counter] = {}
    for length in np.flatnonzero(histogram[:capacity]).tolist():
        buckets.setdefault(
            min(math.ceil(length / bucket_width), capacity // bucket_width), Counter()
        )[length] = int(histogram[length])
    if not buckets:
        return
    sizes = np.array(list(buckets))
    demands = np.array([bucket.total() for bucket in buckets.values()])
    patterns, usage = generate_columns(sizes, demands, capacity // bucket_width)
    round_up_order = np.argsort(-(usage % 1), kind="stable")
    for pattern, repeats in [
        *zip(patterns, map(int, usage)),
        *((patterns[row], 1) for row in round_up_order),
    ]:
        yield from _fill_sequences(
            [buckets[size] for size in np.repeat(sizes, pattern).tolist()], repeats
        )


def _fill_sequences(
    slot_buckets: list[Counter], repeats: int
) -> Iterator[tuple[list[int], int]]:
    """Fill up to ``repeats`` sequences, consuming the longest available piece from each slot's length bucket."""
    while repeats:
        required, lengths = Counter(), []
        for bucket in slot_buckets:
            length = max(
                (
                    length
                    for length, available in bucket.items()
                    if available > required[length]
                ),
                default=None,
            )
            if length is None:
                return
            required[length] += 1
            lengths.append(length)
        num_sequences = min(
            repeats,
            *(
                bucket[length] // required[length]
                for bucket, length in zip(slot_buckets, lengths)
            ),
        )
        for bucket, length in zip(slot_buckets, lengths):
            bucket[length] -= num_sequences
        repeats -= num_sequences
        yield lengths, num_sequences
