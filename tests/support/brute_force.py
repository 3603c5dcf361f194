"""Naive reference implementations used to validate the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(pairs: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return {frozenset(group) for group in members_by_label.values()}


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]
