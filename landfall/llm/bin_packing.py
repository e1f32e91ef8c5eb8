"""Bin packing within a single task: the reduction procedure of Martello and Toth (1990), then best-fit decreasing.

A feasible set of items *dominates* another if the latter can be partitioned into subsets, each no longer than a distinct
item of the former. If a set dominates all feasible sets containing a given item, some optimal packing has it as a bin.
Fixing that bin therefore preserves optimality and leaves a smaller instance.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence


def pack(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin index and offset within that bin. Items of equal length are placed in input order."""
    fixed_bins, remaining = reduce_instance(lengths, capacity)
    items_by_length = defaultdict(list)
    for item in reversed(range(len(lengths))):
        items_by_length[lengths[item]].append(item)
    bin_indices = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for bin_index, item_lengths in enumerate(
        fixed_bins + best_fit_decreasing(remaining, capacity)
    ):
        offset = 0
        for length in item_lengths:
            item = items_by_length[length].pop()
            bin_indices[item], offsets[item], offset = (
                bin_index,
                offset,
                offset + length,
            )
    return bin_indices, offsets


def reduce_instance(
    lengths: Sequence[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Fix dominating bins of up to three items until none are found. Return those bins and the remaining lengths."""
    remaining = sorted(lengths)
    fixed_bins = []
    previous_count = None
    while len(remaining) != previous_count:
        previous_count = len(remaining)
        for length in sorted(set(remaining), reverse=True):
            while _try_remove_length(remaining, length):
                dominating_lengths = _find_dominating_items(
                    remaining, capacity - length
                )
                if dominating_lengths is None:
                    insort(remaining, length)
                    break
                for other_length in dominating_lengths:
                    _try_remove_length(remaining, other_length)
                fixed_bins.append([length, *dominating_lengths])
    return fixed_bins, remaining


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    bins, residuals = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(residuals, (length, 0))
        if position == len(residuals):
            residual, bin_index = capacity, len(bins)
            bins.append([])
        else:
            residual, bin_index = residuals.pop(position)
        bins[bin_index].append(length)
        insort(residuals, (residual - length, bin_index))
    return bins


def _try_remove_length(sorted_lengths: list[int], length: int) -> bool:
    index = bisect_right(sorted_lengths, length) - 1
    if index < 0 or sorted_lengths[index] != length:
        return False
    del sorted_lengths[index]
    return True


def _find_dominating_items(
    sorted_lengths: list[int], residual: int
) -> list[int] | None:
    """Return up to two lengths that provably dominate every way to fill the ``residual`` capacity, or ``None``."""
    num_candidates = bisect_right(sorted_lengths, residual)
    if not num_candidates:
        return []
    longest = sorted_lengths[num_candidates - 1]
    if longest == residual:
        return [longest]
    if num_candidates >= 3 and sum(sorted_lengths[:3]) <= residual:
        return None
    # At most two items fit. The longest and its best-fitting second dominate any pair with an item up to that second.
    num_pairable = bisect_right(
        sorted_lengths, residual - longest, hi=num_candidates - 1
    )
    # In the remaining pairs, both items are longer than the second. Each pair's sum must not exceed the longest item.
    if _has_pair_between(sorted_lengths, num_pairable, longest, residual):
        return None
    return [longest, sorted_lengths[num_pairable - 1]] if num_pairable else [longest]


def _has_pair_between(
    sorted_lengths: list[int], start: int, lower_bound: int, upper_bound: int
) -> bool:
    """Return whether any pair in ``sorted_lengths[start:]`` has a sum in ``(lower_bound, upper_bound]``."""
    while (
        end := bisect_right(sorted_lengths, upper_bound - sorted_lengths[start]) - 1
    ) > start:
        if sorted_lengths[start] + sorted_lengths[end] > lower_bound:
            return True
        start = min(bisect_right(sorted_lengths, sorted_lengths[start]), end)
    return False
