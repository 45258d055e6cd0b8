"""Complementary suppression: which counts of a table to hide so that small ones stay secret.

A table has rows, columns and totals. Hidden counts can be moved against each
other along a closed path of row and column steps without changing what is
published. In a graph whose nodes are the rows and the columns (the totals are
one more of each) and whose edges are the hidden counts, a count can thus take
another value exactly if its edge lies on a cycle, that is, if it is no bridge.
Counts of zero are never hidden, so every hidden count can move both ways.
"""

from __future__ import annotations

Cell = tuple[int, int]


def bridges(edges: set[Cell]) -> set[Cell]:
    """The edges between rows and columns that lie on no cycle."""
    near: dict[tuple[int, int], list[tuple[tuple[int, int], Cell]]] = {}
    for row, column in edges:
        near.setdefault((0, row), []).append(((1, column), (row, column)))
        near.setdefault((1, column), []).append(((0, row), (row, column)))
    seen: dict[tuple[int, int], int] = {}
    low: dict[tuple[int, int], int] = {}
    found = set()
    for root in near:
        if root in seen:
            continue
        seen[root] = low[root] = len(seen)
        path = [(root, None, iter(near[root]))]
        while path:
            node, came_by, ways = path[-1]
            for there, edge in ways:
                if edge == came_by:
                    continue
                if there in seen:
                    low[node] = min(low[node], seen[there])
                else:
                    seen[there] = low[there] = len(seen)
                    path.append((there, edge, iter(near[there])))
                    break
            else:
                path.pop()
                if path:
                    above = path[-1][0]
                    low[above] = min(low[above], low[node])
                    if low[node] > seen[above]:
                        found.add(came_by)
    return found


def hidden_counts(counts: dict[Cell, int], totals: set[Cell], smallest: int) -> set[Cell]:
    """The cells to hide: all counts from 1 to below ``smallest``, and as many others as keep them secret.

    ``counts`` has every cell, totals included. Totals are published first
    where there is a choice, then large counts. Publishing any further hidden
    count would give a small one away.
    """
    small = {cell for cell, n in counts.items() if 0 < n < smallest}
    if not small:
        return set()
    hidden = {cell for cell, n in counts.items() if n > 0}
    for cell in sorted(hidden - small, key=lambda c: (c not in totals, -counts[c], c)):
        if not bridges(hidden - {cell}) & small:
            hidden.remove(cell)
    return hidden
