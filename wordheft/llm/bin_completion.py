"""Bin packing with the bin completion algorithm, for a single bounded group of items.

Best-fit decreasing provides the initial solution. A branch-and-bound search then looks for one with
fewer bins: it branches on the undominated completions of the bin holding the largest remaining
item, and prunes a branch once its lower bound on waste reaches the incumbent's waste (Korf, "A new
algorithm for optimal bin packing", AAAI 2002). Partial solutions are periodically completed with
best fit, so the incumbent improves even if the search never reaches a leaf.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can still hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(residuals, (size, 0))
        if best_fit_index < len(residuals):
            residual, bin_index = residuals.pop(best_fit_index)
        else:
            residual, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return list(map(tuple, bins))


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found in ``steps`` search steps.

    All items are always packed, using no more bins than best-fit decreasing. If the search
    finishes within the step budget, the packing is optimal.
    """
    return _BinCompletionSearch(sizes, capacity, steps).run()


class _BinCompletionSearch:
    """Depth-first search over the multiset of unpacked item sizes.

    Items of equal size are interchangeable, so the state is a count per size plus two bitsets:
    the available sizes and their residual capacities (``capacity - size``). Items yielded by a
    generator remain unavailable until that generator is resumed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self._capacity = capacity
        self._steps = steps
        self._total = sum(sizes)
        self._counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
        self._in_stock = sum(1 << size for size in set(sizes))
        self._rooms_left = sum(1 << (capacity - size) for size in set(sizes))
        self._incumbent = best_fit_decreasing(sizes, capacity)

    def run(self) -> list[Bin]:
        min_waste = self._forced_waste()
        path: list[Bin] = []
        stack = [self._fillings(0)]
        next_best_fit_depth = len(self._incumbent) // 2
        while stack and self._steps > 0 and min_waste <= self._allowed_waste():
            del path[len(stack) - 1 :]
            if (branch := next(stack[-1], None)) is None:
                stack.pop()
                continue
            completion, path_waste = branch
            path.append(completion)
            if len(path) == next_best_fit_depth or not self._in_stock:
                self._finish_by_best_fit(path)
                next_best_fit_depth = (len(path) + len(self._incumbent)) // 2 + 1
            if (
                self._in_stock
                and path_waste + self._forced_waste() <= self._allowed_waste()
            ):
                stack.append(self._fillings(path_waste))
        return self._incumbent

    def _finish_by_best_fit(self, path: list[Bin]) -> None:
        remaining = np.repeat(np.arange(len(self._counts)), self._counts).tolist()
        packing = path + best_fit_decreasing(remaining, self._capacity)
        self._incumbent = min(self._incumbent, packing, key=len)

    def _allowed_waste(self) -> int:
        """Return the maximum waste a packing can have and still beat the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._total

    def _forced_waste(self) -> int:
        """Return a lower bound on waste: unfillable space in bins with an item over half a bin."""
        residuals = np.arange((self._capacity + 1) // 2)
        deficit = residuals * (
            self._counts[::-1][: len(residuals)] - self._counts[: len(residuals)]
        )
        return int(deficit.cumsum().max())

    def _fillings(self, path_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated bins holding the largest item, fullest first, with cumulative waste."""
        largest = self._largest()
        residual = self._capacity - largest
        self._restock(largest, -1)
        for bin_waste in range(residual + 1):
            if path_waste + bin_waste > self._allowed_waste() or self._steps <= 0:
                break
            for subset in self._subsets(residual - bin_waste):
                if not self._is_dominated(subset, bin_waste):
                    yield (largest, *subset), path_waste + bin_waste
        self._restock(largest, 1)

    def _subsets(self, total: int) -> Iterator[Bin]:
        """Yield subsets of the available items that sum to ``total``, fewest items first."""
        self._steps -= 1
        if total == 0:
            yield ()
        elif self._in_stock:
            smallest = (self._in_stock & -self._in_stock).bit_length() - 1
            for num_items in range(-(-total // self._largest()), total // smallest + 1):
                yield from self._choices(num_items, total, smallest)

    def _choices(self, num_items: int, total: int, min_size: int) -> Iterator[Bin]:
        """Yield subsets of ``num_items`` items, each at least ``min_size``, that sum to ``total``.

        Balanced subsets come first, which saves small items for the bins that will need them.
        """
        min_size = max(min_size, total - (num_items - 1) * self._largest())
        candidates = (
            (self._in_stock & ((2 << total // num_items) - 1)) >> min_size << min_size
        )
        if num_items == 2:
            candidates &= self._rooms_left >> (self._capacity - total)
        while candidates and self._steps > 0:
            size = candidates.bit_length() - 1
            candidates ^= 1 << size
            for copies in range(min(int(self._counts[size]), num_items), 0, -1):
                self._steps -= 1
                self._restock(size, -copies)
                if copies < num_items:
                    for larger in self._choices(
                        num_items - copies, total - copies * size, size + 1
                    ):
                        yield larger + (size,) * copies
                elif copies * size == total:
                    yield (size,) * copies
                self._restock(size, copies)

    def _is_dominated(self, subset: Bin, bin_waste: int) -> bool:
        """Check whether an available item fits as is, or in place of items no larger in total."""
        single_sizes = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_sizes | multi_item_sums) << size
            single_sizes |= 1 << size
        subset_sums = 1 | single_sizes | multi_item_sums
        return bool(self._in_stock & multi_item_sums) or any(
            self._in_stock & (subset_sums << gain) for gain in range(1, bin_waste + 1)
        )

    def _largest(self) -> int:
        return self._in_stock.bit_length() - 1

    def _restock(self, size: int, delta: int) -> None:
        previous_count = self._counts[size]
        self._counts[size] = previous_count + delta
        if previous_count == 0 or previous_count == -delta:
            self._in_stock ^= 1 << size
            self._rooms_left ^= 1 << (self._capacity - size)
