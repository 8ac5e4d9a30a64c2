"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item and branching over
that bin's undominated completions. A branch is pruned once it wastes too much capacity to use fewer bins than the
best solution so far. The initial solution comes from best-fit decreasing. Items are represented by their sizes.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins, bins_by_free_space = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(bins_by_free_space, (size, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(position)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return list(map(tuple, bins))


def compute_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste next to large items."""
    counts, carry, waste = Counter(sizes), 0, 0
    for free_space in range((capacity + 1) // 2):
        carry += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Pack items of positive size into the fewest bins, or the fewest found within ``max_steps``.

    The result always contains every item and never uses more bins than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = compute_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    state = _SearchState(sizes, max_steps)
    path = []
    branches = []
    waste = 0
    while len(best) > lower_bound:
        waste_budget = (len(best) - 1) * capacity - total_size - waste
        if len(branches) == len(path):
            branches.append(state.completions(capacity, waste_budget))
        completion = next(branches[-1], None)
        if completion and capacity - sum(completion) <= waste_budget:
            state.take(completion)
            path.append(completion)
            waste += capacity - sum(completion)
            continue
        if state.is_lowest_yet():
            best = min(best, path + best_fit_decreasing(state.sizes, capacity), key=len)
        if not path or state.steps_left <= 0:
            break
        branches.pop()
        waste -= capacity - sum(path[-1])
        state.put_back(path.pop())
    return best


class _SearchState:
    """The sizes of the unpacked items, in ascending order, and the remaining step budget."""

    def __init__(self, sizes: Sequence[int], max_steps: int) -> None:
        self.sizes = sorted(sizes)
        self.steps_left = max_steps
        self._lowest = len(sizes)

    def take(self, items: Bin) -> None:
        for size in items:
            del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            insort(self.sizes, size)

    def is_lowest_yet(self) -> bool:
        """Record the unpacked item count and return whether it is zero or lower than at any earlier dead end.

        If so, the partial solution is worth completing with best-fit decreasing.
        """
        is_lowest, self._lowest = len(self.sizes) < self._lowest, min(
            len(self.sizes), self._lowest
        )
        return is_lowest or not self.sizes

    def completions(self, capacity: int, waste_budget: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, ordered by waste and then by item count."""
        if not self.sizes:
            return
        largest = self.sizes[-1]
        num_others = len(self.sizes) - 1
        free_space = capacity - largest
        num_fitting = bisect_right(self.sizes, free_space, hi=num_others)
        if not num_fitting or self.sizes[num_fitting - 1] == free_space:
            yield (largest, free_space) if num_fitting else (largest,)
            return
        sum_bitset, num_summed = 1, 0
        for target_sum in range(free_space, max(free_space - waste_budget, 1) - 1, -1):
            while not sum_bitset >> target_sum & 1 and num_summed < num_fitting:
                sum_bitset = (sum_bitset | sum_bitset << self.sizes[num_summed]) & (
                    2 << free_space
                ) - 1
                num_summed = num_summed + 1
            if not sum_bitset >> target_sum & 1:
                continue
            for count in range(
                -(-target_sum // self.sizes[num_fitting - 1]),
                min(target_sum // self.sizes[0], num_fitting) + 1,
            ):
                for subset in self._subsets(target_sum, count, num_fitting):
                    if not self._is_dominated(subset, free_space - target_sum):
                        yield largest, *subset

    def _subsets(self, target_sum: int, count: int, end: int) -> Iterator[Bin]:
        """Yield distinct ``count``-item subsets of ``sizes[:end]`` that sum to ``target_sum``, most balanced first."""
        index = bisect_left(self.sizes, target_sum / count, hi=end)
        while (
            index < end
            and self.sizes[index] <= target_sum - (count - 1) * self.sizes[0]
            and self.steps_left > 0
        ):
            size = self.sizes[index]
            next_index = bisect_right(self.sizes, self.sizes[index], index, end)
            for copies in range(
                min(next_index - index, count, target_sum // size), 0, -1
            ):
                self.steps_left -= 1
                if copies == count:
                    yield (size,) * count
                elif count - copies <= index:
                    for rest in self._subsets(
                        target_sum - copies * size, count - copies, index
                    ):
                        yield (size,) * copies + rest
            index = next_index

    def _is_dominated(self, subset: Bin, slack: int) -> bool:
        """Return whether an excluded item can be added, or can replace items whose total size is at most its own."""
        self.steps_left -= len(subset)
        single_sizes, multi_item_sums = set(), set()
        for size in subset:
            multi_item_sums |= {
                size + total for total in multi_item_sums | single_sizes
            }
            single_sizes.add(size)
        swap_ranges = [(total + 1, total + slack) for total in single_sizes | {0}] + [
            (total, total + slack) for total in multi_item_sums
        ]
        num_others = len(self.sizes) - 1
        return any(
            bisect_right(self.sizes, max_size, hi=num_others)
            - bisect_left(self.sizes, min_size, hi=num_others)
            > sum(min_size <= size <= max_size for size in subset)
            for min_size, max_size in swap_ranges
        )
