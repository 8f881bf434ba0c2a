"""Best-fit-decreasing bin packing over a histogram of sizes."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, field

# (size, number of items of that size), largest size first.
Histogram = Sequence[tuple[int, int]]
# (remaining capacity, bin id)
BinKey = tuple[int, int]

# Relative tolerance of the binary search for the minimum capacity.
_CAPACITY_PRECISION = 1e-5


@dataclass(slots=True)
class _Node:
    room: BinKey
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class BinTree:
    """A balanced search tree (treap) of open bins, ordered by remaining capacity and then by bin id."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, key: BinKey) -> None:
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._priorities.random())), right)

    def pop_tightest(self, size: int) -> BinKey | None:
        """Remove and return the bin with the smallest remaining capacity that fits `size`."""
        too_small, candidates = _split(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            _, candidates = _split(candidates, (best_fit.room[0], best_fit.room[1] + 1))
        self._root = _merge(too_small, candidates)
        return best_fit.room if best_fit else None


def _split(node: _Node | None, key: BinKey) -> tuple[_Node | None, _Node | None]:
    """Split a treap into the nodes less than `key` and those greater than or equal to it."""
    if node is None:
        return None, None
    if node.room < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


@dataclass
class Packing:
    """Bin assignments by item rank (0 is largest). Ranks from `first_ranks[i]` up to the next entry are in `bins[i]`."""

    capacity: int
    num_bins: int = 0
    first_ranks: list[int] = field(default_factory=list)
    bins: list[int] = field(default_factory=list)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item, largest first, to its best-fit bin. An oversized item gets its own bin.

    A bin remains the best fit for items of the same size until it is full, so they are placed in
    one batch. Runtime scales with the number of distinct sizes and bins, not the number of items.
    """
    packing = Packing(capacity)
    tree = BinTree()
    rank = 0
    for size, count in histogram:
        while count:
            remaining, bin_id = tree.pop_tightest(size) or (
                max(capacity, size),
                packing.num_bins,
            )
            num_placed = min(count, remaining // size) if size else count
            tree.add((remaining - num_placed * size, bin_id))
            packing.num_bins = max(packing.num_bins, bin_id + 1)
            if packing.bins[-1:] != [bin_id]:
                packing.first_ranks.append(rank)
                packing.bins.append(bin_id)
            rank = rank + num_placed
            count = count - num_placed
    return packing


def pack_into_bins(histogram: Histogram, num_bins: int) -> Packing:
    """Pack items into at most `num_bins` balanced bins by searching for the smallest feasible capacity."""
    lower_bound = _capacity_lower_bound(histogram, num_bins) - 1
    step = tolerance = max(1, int(lower_bound * _CAPACITY_PRECISION))
    while (
        best := best_fit_decreasing(histogram, lower_bound + step)
    ).num_bins > num_bins:
        lower_bound, step = lower_bound + step, 2 * step
    while best.capacity - lower_bound > tolerance:
        candidate = best_fit_decreasing(histogram, (lower_bound + best.capacity) // 2)
        lower_bound, best = (
            (candidate.capacity, best)
            if candidate.num_bins > num_bins
            else (lower_bound, candidate)
        )
    return best


def _capacity_lower_bound(histogram: Histogram, num_bins: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than the mean its own bin."""
    load = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= load or count >= num_bins:
            break
        load = load - size * count
        num_bins = num_bins - count
    return max(1, -(-load // num_bins))
