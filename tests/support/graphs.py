"""Naive reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
