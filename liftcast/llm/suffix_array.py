"""Non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction", 2016.
The algorithm is sequential within a text, so it is vectorized across many short texts, which all advance one step
per array operation. Each text gets a leading sentinel, which also terminates the previous text. A group's id is its
first slot in the suffix array, so comparing ids gives the order of the groups.
"""

import numpy as np

from liftcast.llm.arrays import concat_ranges, runs, find_runs

_ALPHABET_SIZE = 257
_INDEX_BITS = 31


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[bounds[i]:bounds[i + 1]]``, as indices into ``data``."""
    text_ids = np.arange(len(bounds) - 1)
    text_starts = bounds[:-1] + text_ids
    text_ends = bounds[1:] + text_ids + 1
    text_id_by_position = np.repeat(text_ids, text_ends - text_starts)
    groups = _SuffixGroups(
        text_id_by_position * _ALPHABET_SIZE
        + np.insert(data.astype(np.int64) + 1, bounds[:-1], 0)
    )
    next_smaller = _group_by_lyndon_prefix(groups, text_starts, text_ends)
    return np.delete(
        _induce_suffix_order(groups.name_of, next_smaller, text_starts, text_ends)
        - text_id_by_position
        - 1,
        text_starts,
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys << _INDEX_BITS | np.arange(len(keys))) & (2**_INDEX_BITS - 1)


class _SuffixGroups:
    """An ordered partition of the suffixes, initially grouped by first symbol.

    A group's member list is written once, in position order, when the group is created. Deletion is lazy: suffixes
    that have moved to another group are filtered out on read.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        order = _stable_argsort(symbols)
        self.name_of = np.empty(len(order), np.int64)
        self.ending_at, self._size, self._list_start, self._list_length = np.zeros(
            (4, len(order) + 1), np.int64
        )
        self._lists = np.empty(2 * len(order), np.int64)
        self._listed = 0
        starts, sizes = runs(symbols[order])
        self._form(starts, order, starts, sizes)

    def _form(
        self,
        group_ids: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.name_of[suffixes] = np.repeat(group_ids, sizes)
        self.ending_at[group_ids + sizes] = group_ids
        self._size[group_ids] = self._list_length[group_ids] = sizes
        self._list_start[group_ids] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        lengths = self._list_length[group_ids]
        candidates = self._lists[concat_ranges(self._list_start[group_ids], lengths)]
        return candidates[self.name_of[candidates] == np.repeat(group_ids, lengths)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current groups, in ascending order of rank."""
        old_ids = self.name_of[suffixes]
        keys = old_ids << _INDEX_BITS | ranks
        order = np.argsort(keys, kind="stable")
        starts, sizes = runs(keys[order])
        old_ids = old_ids[order[starts]]
        first_subgroups, subgroup_counts = runs(old_ids)
        moved_ends = np.repeat(
            (starts + sizes)[first_subgroups + subgroup_counts - 1], subgroup_counts
        )
        new_ids = old_ids + self._size[old_ids] - (moved_ends - starts)

        shrunk_ids = old_ids[first_subgroups]
        new_ends = new_ids[first_subgroups]
        self._size[shrunk_ids] = new_ends - shrunk_ids
        self.ending_at[new_ends[new_ends > shrunk_ids]] = shrunk_ids[
            new_ends > shrunk_ids
        ]
        self._form(new_ids, suffixes[order], starts, sizes)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Refine the groups until all suffixes in each share their longest Lyndon prefix, and return the prefix end positions.

    Groups are processed in descending order, so a member's prefix is complete by the time it is visited. It is then
    appended to the prefix of its previous smaller suffix, once per consecutive occurrence.
    """
    positions = np.arange(len(groups.name_of) + 1)
    previous = positions - 1
    prefix_end = positions + 1
    current_groups = groups.ending_at[text_ends]
    while (is_active := current_groups > text_starts).any():
        current_groups = current_groups[is_active]
        text_starts = text_starts[is_active]
        members = groups.members(current_groups)
        predecessors = previous[members]
        run_starts, run_lengths = find_runs(
            np.append(True, predecessors[1:] != members[:-1])
        )
        previous_smaller = predecessors[run_starts]
        new_ends = prefix_end[members[run_starts + run_lengths - 1]]
        prefix_end[previous_smaller], previous[new_ends] = new_ends, previous_smaller
        groups.promote(previous_smaller, run_lengths)
        current_groups = groups.ending_at[current_groups]
    return prefix_end[:-1]


def _induce_suffix_order(
    group_by_suffix: np.ndarray,
    next_smaller: np.ndarray,
    slots: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Induce the suffix order by filling each group from left to right.

    Members of a group differ only in their next smaller suffixes, which are always placed first.
    """
    by_next_smaller = _stable_argsort(next_smaller)
    counts = np.bincount(next_smaller, minlength=len(group_by_suffix) + 1)
    offsets = np.cumsum(counts) - counts
    order = np.empty_like(group_by_suffix)
    next_free_slot = np.arange(len(group_by_suffix))
    placed = text_ends
    while len(placed):
        suffixes = by_next_smaller[concat_ranges(offsets[placed], counts[placed])]
        group_ids = group_by_suffix[suffixes]
        target_slots = next_free_slot[group_ids]
        order[target_slots], next_free_slot[group_ids] = suffixes, target_slots + 1
        is_active = slots + 1 < text_ends
        slots = slots[is_active] + 1
        text_ends = text_ends[is_active]
        placed = order[slots]
    return order
