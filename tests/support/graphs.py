"""Brute-force reference implementations of fuzzy matching and connected components."""

from collections.abc import Iterable


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_connected_components(
    edges: Iterable[tuple[str, str]],
) -> dict[str, tuple[str, int]]:
    """Map each node in ``edges`` to its component's minimum node ID and size."""
    components: dict[str, set[str]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }
