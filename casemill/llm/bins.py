"""Bin packing for one bounded group of lengths: best-fit decreasing, followed by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items longest first, placing each in the fullest bin that can hold it."""
    bins: list[Bin] = []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[index]
            best_bin = bins_by_free_space[free_spaces[index]].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        best_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(best_bin)
    return bins


def improve_by_swaps(
    bins: list[Bin], capacity: int, max_stalled_passes: int = 10
) -> list[Bin]:
    """Swap items between underfilled bins to increase the sum of squared loads, and drop bins that become empty.

    The search stops when the bin count reaches its lower bound, when no improving swap remains, or after
    ``max_stalled_passes`` consecutive passes that emptied no bin.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    stalled_passes = 0
    while len(bins) > min_bins and stalled_passes < max_stalled_passes:
        if not _run_swap_pass(
            sorted(
                (items for items in bins if sum(items) < capacity),
                key=sum,
                reverse=True,
            ),
            capacity,
        ):
            break
        stalled_passes = stalled_passes + 1 if all(bins) else 0
        bins = [items for items in bins if items]
    return bins


def _swap_candidates(items: Bin) -> set[tuple[int, ...]]:
    """Return the distinct combinations of one or two items in a bin."""
    sizes = sorted(set(items))
    return {
        *zip(sizes),
        *combinations(sizes, 2),
        *((size, size) for size in sizes if items.count(size) > 1),
    }


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, with items from the emptier bins. Return whether any swap was made.

    A bin receives one or two items in exchange for up to two items with a smaller total. This increases the
    sum of squared loads if and only if the bin ends up fuller than the donor bin was.
    """
    candidates = sorted(
        (sum(subset), bin_index, subset)
        for bin_index, items in enumerate(bins)
        for subset in _swap_candidates(items)
    )

    def remove_candidates(bin_index: int) -> None:
        for subset in _swap_candidates(bins[bin_index]):
            del candidates[bisect_left(candidates, (sum(subset), bin_index, subset))]

    def find_best_swap(items: Bin) -> tuple[int, int, tuple[int, ...], tuple[int, ...]]:
        free_space = capacity - sum(items)
        best = (0, 0, (), ())
        for outgoing in ((), *_swap_candidates(items)):
            if n_feasible := bisect_left(candidates, (sum(outgoing) + free_space + 1,)):
                total, donor, incoming = candidates[n_feasible - 1]
                best = max(best, (total - sum(outgoing), donor, incoming, outgoing))
        return best

    changed = False
    for bin_index, items in enumerate(bins):
        remove_candidates(bin_index)
        while items and sum(items) < capacity:
            gain, donor, incoming, outgoing = find_best_swap(items)
            if gain <= 0 or sum(items) + gain <= sum(bins[donor]):
                break
            remove_candidates(donor)
            for source, target, subset in (
                (items, bins[donor], outgoing),
                (bins[donor], items, incoming),
            ):
                for size in subset:
                    source.remove(size)
                    target.append(size)
            for subset in _swap_candidates(bins[donor]):
                insort(candidates, (sum(subset), donor, subset))
            changed = True
    return changed
