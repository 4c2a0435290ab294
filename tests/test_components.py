"""Connected components against a union-find in plain Python, also on long chains and hubs."""

from __future__ import annotations

import random

import pytest

from linkweave.operators.components import connected_components


def plain(pairs):
    root = {node: node for pair in pairs for node in pair}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in root}


def shuffled_chain(n: int) -> list[tuple[int, int]]:
    order = random.Random(3).sample(range(n), n)
    return list(zip(order, order[1:], strict=False))


@pytest.mark.parametrize(
    "pairs",
    [
        [(r.randrange(60), r.randrange(60)) for r in [random.Random(1)] for _ in range(40)],
        shuffled_chain(50),
        [(0, i) for i in range(1, 30)] + [(100, 101)],
    ],
)
def test_components(spark, pairs):
    rows = [*pairs, pairs[0], (7, None), (None, None), (999, 999)]
    found = connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()
    linked = [(a, b) for a, b in pairs if a != b]
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain(linked)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).count() == 0
