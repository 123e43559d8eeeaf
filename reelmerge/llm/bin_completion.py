"""Bin packing by bin completion: Korf, "A New Algorithm for Optimal Bin Packing" (2002).

Sets of sizes are stored as integer bitmasks. Items of equal size are interchangeable, so a bin
is a list of sizes and unpacked items are tracked as a count per size.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = list[int]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, into the fewest bins found. Never worse than best-fit decreasing.

    The result always includes every item, and is optimal if the search finishes within ``max_steps``.
    """
    return _BinCompletionSearch(
        np.bincount(sizes, minlength=capacity + 1).tolist(), capacity, max_steps
    ).run()


def best_fit_decreasing(counts: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            if fit_mask := free_space_mask >> size:
                free_space = size + (fit_mask & -fit_mask).bit_length() - 1
                best_bin = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    free_space_mask ^= 1 << free_space
            else:
                free_space, best_bin = capacity, []
                bins.append(best_bin)
            best_bin.append(size)
            bins_by_free_space[free_space - size].append(best_bin)
            free_space_mask |= 1 << (free_space - size)
    return bins


def bin_count_lower_bound(counts: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count. Space left by a large item is waste unless small items can fill it."""
    total = waste = carryover = 0
    for size in range(1, capacity + 1):
        total += size * counts[size]
        if 2 * size <= capacity:
            carryover += size * counts[size]
        if 2 * size < capacity:
            free_space = size * counts[capacity - size]
            waste += max(0, free_space - carryover)
            carryover = max(0, carryover - free_space)
    return -(-(total + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first branch and bound. Each node completes one bin containing the largest remaining item."""

    def __init__(self, counts: list[int], capacity: int, max_steps: int) -> None:
        self.counts = counts
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(size * count for size, count in enumerate(counts))
        self.available = sum(1 << size for size, count in enumerate(counts) if count)
        self.incumbent = best_fit_decreasing(counts, capacity)
        self.path: list[Bin] = []
        self.waste = 0
        self._sums: tuple[int, list[int], list[int]] | None = None

    def run(self) -> list[Bin]:
        lower_bound = bin_count_lower_bound(self.counts, self.capacity)
        branches = [self._fillings()] if self.available else []
        while branches and len(self.incumbent) > lower_bound:
            completion = next(branches[-1], None)
            if self.steps_left <= 0:
                return min(
                    self.incumbent,
                    self.path + best_fit_decreasing(self.counts, self.capacity),
                    key=len,
                )
            if completion is None:
                branches.pop()
                if self.path:
                    self._reopen()
                continue
            self._close(completion)
            if self.available:
                branches.append(self._fillings())
            else:
                self.incumbent = list(self.path)
                self._reopen()
        return self.incumbent

    def _close(self, completion: Bin) -> None:
        self.path.append(completion)
        self.waste += self.capacity - sum(completion)
        for size in completion:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.available ^= 1 << size

    def _reopen(self) -> None:
        completion = self.path.pop()
        self.waste -= self.capacity - sum(completion)
        self._sums = None
        for size in completion:
            self.counts[size] += 1
            self.available |= 1 << size

    def _spare_waste(self) -> int:
        """Return how much more space a packing can waste and still improve on the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated completions containing the largest item, fullest first, within the waste bound."""
        largest = self.available.bit_length() - 1
        free_space = self.capacity - largest
        sizes, sums = self._subset_sums()
        for waste in range(free_space + 1):
            if waste > self._spare_waste():
                return
            if sums[-1] >> (free_space - waste) & 1:
                for completion in self._extend(
                    [largest], free_space - waste, sizes, sums
                ):
                    if waste > self._spare_waste():
                        return
                    if not self._is_dominated(completion, waste):
                        yield completion

    def _subset_sums(self) -> tuple[list[int], list[int]]:
        """Return the remaining sizes and a bitmask of reachable subset sums for each prefix of them.

        Packing items invalidates the cache only when a size is exhausted, so it may include
        unreachable sums but never omits a reachable one.
        """
        if self._sums is None or self._sums[0] != self.available:
            sizes = [size for size, count in enumerate(self.counts) if count]
            sums = [1]
            capacity_mask = (2 << self.capacity) - 1
            for size in sizes:
                reachable = sums[-1]
                for _ in range(min(self.counts[size], self.capacity // size)):
                    reachable |= reachable << size
                sums.append(reachable & capacity_mask)
            self.steps_left -= len(sizes) // 32
            self._sums = self.available, sizes, sums
        return self._sums[1:]

    def _extend(
        self, initial_bin: Bin, gap: int, sizes: list[int], sums: list[int]
    ) -> Iterator[Bin]:
        """Yield every completion that adds exactly ``gap`` using items no larger than the last, larger items first."""
        stack = [(initial_bin, gap, bisect_right(sizes, min(gap, initial_bin[-1])))]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            candidate, gap, prefix_len = stack.pop()
            if gap == 0:
                yield candidate
                continue
            while prefix_len and sums[prefix_len] >> gap & 1:
                size = sizes[prefix_len - 1]
                if (
                    sums[prefix_len] >> (gap - size) & 1
                    and candidate.count(size) < self.counts[size]
                ):
                    stack.append((candidate, gap, prefix_len - 1))
                    stack.append(
                        (
                            [*candidate, size],
                            gap - size,
                            bisect_right(sizes, min(gap - size, size)),
                        )
                    )
                    break
                prefix_len -= 1

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether one excluded item can replace a possibly empty subset of the bin of equal or smaller sum."""
        excluded_mask = self.available
        for size in set(completion):
            if completion.count(size) == self.counts[size]:
                excluded_mask ^= 1 << size
        nonempty_sums = multi_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= nonempty_sums << size
            nonempty_sums |= (nonempty_sums | 1) << size
        larger_sizes, covered = ((nonempty_sums | 1) << 1, 1) if waste else (0, 0)
        while covered < waste:
            shift = min(covered, waste - covered)
            larger_sizes = larger_sizes | larger_sizes << shift
            covered = covered + shift
        return bool((multi_item_sums | larger_sizes) & excluded_mask)
