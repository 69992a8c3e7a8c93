"""Linear-time, non-recursive suffix array construction.

Implements the GSACA algorithm from Baier, "Linear-time Suffix Sorting - A New Approach for Suffix
Array Construction" (2016). A group contains the suffixes that share a Lyndon prefix. It covers a
range of ranks and uses the first rank as its ID, so comparing IDs gives the order of the groups.
"""

import numpy as np

from wardlens.llm.batches import lengths_to_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix positions in lexicographic order. Symbols are small non-negative integers."""
    group_ids, previous_smaller = _group_by_lyndon_prefix(symbols)
    return np.array(_order_within_groups(group_ids, previous_smaller), np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by first symbol, then refine until each group shares a Lyndon prefix.

    Groups are processed in descending order and are final by the time they are reached. Each member
    points to its parent, the nearest suffix to its left in a lower group. The parent's prefix is
    extended by the member's, which promotes the parent above the rest of its old group. Parents
    with more children rank higher.
    """
    n = len(symbols)
    counts = np.bincount(symbols)
    group_starts = lengths_to_offsets(counts)[:-1]
    # The trailing entries are sentinels, read at index -1, that terminate every leftward scan.
    group_ids = [*group_starts[symbols].tolist(), -1]
    group_sizes = [0] * (n + 1)
    previous_smaller = [-1] * n
    # Lazy deletion: suffixes that change group stay in their old list and are skipped on read.
    members: list = [()] * n
    by_symbol = np.argsort(symbols, kind="stable").tolist()
    for start, count in zip(
        group_starts[counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        group_sizes[start] = count
        members[start] = by_symbol[start : start + count]

    for current_group in range(n - 1, -1, -1):
        if not group_sizes[current_group]:
            continue
        child_counts: dict[int, int] = {}
        for suffix in members[current_group]:
            if group_ids[suffix] == current_group:
                parent = suffix - 1
                while group_ids[parent] >= current_group:
                    parent = previous_smaller[parent]
                previous_smaller[suffix] = parent
                if group_sizes[group_ids[parent]] > 1:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        # Promote each parent once per child, so those with the most children rank highest.
        while child_counts:
            parents_by_group: dict[int, list[int]] = {}
            for parent in child_counts:
                parents_by_group.setdefault(group_ids[parent], []).append(parent)
            for old_group, parents in parents_by_group.items():
                group_sizes[old_group] -= len(parents)
                new_group = old_group + group_sizes[old_group]
                group_sizes[new_group], members[new_group] = len(parents), parents
                for parent in parents:
                    group_ids[parent] = new_group
            child_counts = {
                parent: count - 1 for parent, count in child_counts.items() if count > 1
            }
    return group_ids, previous_smaller


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Fill the suffix array in ascending rank order, overwriting `group_ids` in place.

    Members of a group are ordered by the suffix that follows their common prefix. The prefixes that
    end just before a suffix are found by following `previous_smaller` from its left neighbour.
    """
    n = len(previous_smaller)
    sorted_suffixes = [n] * (n + 1)
    next_free = list(range(1, n + 1))
    for next_suffix in sorted_suffixes:
        suffix = next_suffix - 1
        while (group_id := group_ids[suffix]) >= 0:
            sorted_suffixes[next_free[group_id]] = suffix
            next_free[group_id] += 1
            group_ids[suffix] = -1
            suffix = previous_smaller[suffix]
    return sorted_suffixes[1:]
