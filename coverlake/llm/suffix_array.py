"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

The *Lyndon prefix* of a suffix extends up to the next smaller suffix. Phase one sorts the suffixes
into groups with equal Lyndon prefixes, and phase two sorts within each group. A group's ID is its
start index in the suffix array, so comparing IDs compares groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import chain, compress

import numpy as np

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# Means "no position" or "no group". As an index, it selects the sentinel at the end of group_ids.
_NONE = -1


def suffix_array(symbols: str) -> list[int]:
    """Return the start positions of all suffixes of ``symbols`` in lexicographic order."""
    return _order_within_groups(*_group_by_lyndon_prefix(symbols))


def _group_by_lyndon_prefix(symbols: str) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and the position of its previous smaller suffix.

    Suffixes are initially grouped by first symbol. Groups are processed in descending order and
    are final once processed. A group's prefix is appended to that of each previous smaller suffix,
    which moves to a new group just above its old one. Suffixes with more incoming pointers move
    to higher groups.
    """
    group_ids, members, sizes = _group_by_first_symbol(symbols)
    previous_smaller = [_NONE] * len(symbols)

    def split_group(suffixes: list[int]) -> None:
        old_group = group_ids[suffixes[0]]
        sizes[old_group] -= len(suffixes)
        new_group = old_group + sizes[old_group]
        members[new_group], sizes[new_group] = suffixes, len(suffixes)
        for suffix in suffixes:
            group_ids[suffix] = new_group

    for current_group in compress(reversed(range(len(symbols))), reversed(members)):
        pointer_targets = []
        for suffix in members[current_group]:
            if group_ids[suffix] == current_group:
                previous = suffix - 1
                while group_ids[previous] >= current_group:
                    previous = previous_smaller[previous]
                if previous != _NONE:
                    previous_smaller[suffix] = previous
                    pointer_targets.append(previous)
        members[current_group] = None

        if len(pointer_targets) == 1:
            split_group(pointer_targets)
        else:
            for suffixes in _group_by_pointer_count(pointer_targets, group_ids):
                split_group(suffixes)
    return group_ids, previous_smaller


def _group_by_pointer_count(
    pointer_targets: list[int], group_ids: list[int]
) -> Iterable[list[int]]:
    """Bucket suffixes by group ID and incoming pointer count, highest count first."""
    buckets: dict = {}
    if len(set(pointer_targets)) == len(pointer_targets):
        for suffix in pointer_targets:
            buckets.setdefault(group_ids[suffix], []).append(suffix)
        return buckets.values()
    for suffix, count in Counter(pointer_targets).items():
        buckets.setdefault((count, group_ids[suffix]), []).append(suffix)
    return map(buckets.get, sorted(buckets, reverse=True))


def _group_by_first_symbol(symbols: str) -> tuple[list[int], list, list[int]]:
    """Return each suffix's group ID (plus a sentinel), and each group's members and size."""
    codes = np.frombuffer(symbols.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.bincount(codes)
    offsets = counts.cumsum() - counts
    order = codes.argsort(kind="stable").tolist()
    members = [None] * len(codes)
    sizes = [0] * len(codes)
    for offset, count in zip(offsets[counts > 0].tolist(), counts[counts > 0].tolist()):
        members[offset], sizes[offset] = order[offset : offset + count], count
    return [*offsets.astype(object)[codes].tolist(), _NONE], members, sizes


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Fill the suffix array left to right by induced sorting, starting from the empty suffix.

    Suffixes with the same Lyndon prefix are ordered by the suffix that follows it. For each
    position scanned, every suffix whose prefix ends just before that position is placed in the
    next free slot of its group.
    """
    length = len(previous_smaller)
    order = [_NONE] * length
    next_free_slot = list(range(length))
    for position in chain([length], order):
        suffix = position - 1
        while (group_id := group_ids[suffix]) != _NONE:
            order[next_free_slot[group_id]] = suffix
            next_free_slot[group_id] += 1
            group_ids[suffix] = _NONE
            suffix = previous_smaller[suffix]
    return order
