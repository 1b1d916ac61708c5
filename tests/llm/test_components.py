"""Connected components against a plain search, in one task and in several."""

import random

import pytest

from reelflow.llm import components as module


def smallest_reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo.extend(near[x])
    return {x: low for x, low in found.items() if x != low}


@pytest.mark.parametrize("task_edges", [1_000, 60])
def test_components_equal_a_plain_search(spark, monkeypatch, task_edges):
    monkeypatch.setattr(module, "TASK_EDGES", task_edges)
    draw = random.Random(7)
    edges = [(draw.randrange(150), draw.randrange(150)) for _ in range(70)]
    edges += [(x, x + 1) for x in range(1000, 1040)] + [(5000, x) for x in range(4900, 4930)] + [(7, 7), edges[0]]
    draw.shuffle(edges)
    got = module.components(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == smallest_reachable(edges)


def test_components_without_edges(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).isEmpty()
