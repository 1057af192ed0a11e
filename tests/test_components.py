"""Connected components against a plain search, on graphs with dense groups and odd edges."""

import random

import pytest

from slotwise.operators import components


def smallest_by_search(edges):
    """Every node that reaches a smaller one, with the smallest it reaches."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return {node: least for node, least in found.items() if node != least}


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_components_equal_a_plain_search(spark, monkeypatch, block):
    """Paths, a dense group, repeated edges, loops and edges that lack an end."""
    monkeypatch.setattr(components, "BLOCK_EDGES", block)
    draw = random.Random(5)
    path = [(n, n + 1) for n in range(100, 140)]
    dense = [(a, b) for a in range(30) for b in range(a)]
    sparse = [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)]
    whole = path + dense + sparse + path[:5] + [(7, 7), (5000, 5000)]
    draw.shuffle(whole)
    rows = whole + [(None, 3), (4, None), (None, None)]
    result = components.connected_components(spark.createDataFrame(rows, "x long, y long").repartition(3))
    assert {r["node"]: r["component"] for r in result.collect()} == smallest_by_search(whole)


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "x int, y int")).count() == 0
