"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, encoded to fit in a table row.

A tree is stored as two arrays: the fingerprints, root first, and each node's parent index. A child
is keyed by its Hamming distance to the parent, which is the same for every node in its subtree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

_UINT64_MASK = (1 << 64) - 1


def hamming_distance(left: int, right: int) -> int:
    """Return the number of bits that differ between two signed or unsigned fingerprints."""
    return ((left ^ right) & _UINT64_MASK).bit_count()


def build_tree(nodes: Sequence[int]) -> list[int]:
    """Return the BK-tree parent indexes for distinct fingerprints. The root is its own parent."""
    children: list[dict[int, int]] = [{} for _ in nodes]
    parents = [0] * len(nodes)
    for node in range(1, len(nodes)):
        current = 0
        while current != node:
            parents[node] = parent = current
            current = children[parent].setdefault(
                hamming_distance(nodes[node], nodes[parent]), node
            )
    return parents


def search_tree(
    nodes: Sequence[int], parents: Sequence[int], queries: Iterable[int], radius: int
) -> Iterator[list[int]]:
    """Yield, for each query, the indexes of the nodes within Hamming distance ``radius``.

    By the triangle inequality, matches can only be in subtrees whose edge key is within ``radius``
    of the query's distance to the parent. All other subtrees are pruned.
    """
    children: list[dict[int, int]] = [{} for _ in nodes]
    for node in range(1, len(nodes)):
        children[parents[node]][
            hamming_distance(nodes[node], nodes[parents[node]])
        ] = node
    for query in queries:
        matches, stack = [], [0]
        while stack:
            node = stack.pop()
            distance = hamming_distance(query, nodes[node])
            if distance <= radius:
                matches.append(node)
            stack += (
                child
                for key, child in children[node].items()
                if abs(key - distance) <= radius
            )
        yield matches
