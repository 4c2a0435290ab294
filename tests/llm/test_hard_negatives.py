"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkweave.llm.hard_negatives import mine_hard_negatives, scores

SCHEMA = "id bigint, label int, vector array<float>, score string, slot int"


def plain_search(rows, anchors, positives=5, negatives=10):
    """``(anchor, positive, rank, negative, positive score, negative score)`` by comparing every pair."""
    able = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = [(r[0], r[1], [math.floor(256 * float(np.float32(x))) for x in r[2]]) for r in able]
    found = []
    for anchor, label, vector in {r[0]: r for r in whole if r[0] in anchors}.values():
        others = [(-sum(a * b for a, b in zip(vector, v, strict=True)), i, own == label) for i, own, v in whole if i != anchor and len(v) == len(vector)]
        others.sort()
        for score, positive, _ in [o for o in others if o[2]][:positives]:
            window = [o for o in others if not o[2] and 30 * -score <= 100 * -o[0] <= 90 * -score]
            found += [(anchor, positive, k + 1, o[1], -score, -o[0]) for k, o in enumerate(window[:negatives])]
    return sorted(found)


def vectors(n: int, seed: int) -> list[tuple]:
    """Made-up vectors around a few centres, coarse enough for many equal scores."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        rows.append((i, label, [round(rng.gauss(0.3 if j == label else 0.1, 0.15), 1) for j in range(6)], "x", 1))
    return rows


def test_matches_a_plain_search_with_odd_rows(spark):
    rows = vectors(400, 1)
    # Made-up odd rows: nulls, a component that isn't finite, other lengths, a label of its own and no overlap at all.
    rows += [(400, None, [0.1] * 6, None, None), (401, 1, None, None, None), (402, 1, [0.1, None, 0.0, 0.0, 0.0, 0.0], None, None), (None, 1, [0.1] * 6, None, None)]
    rows += [(403, 1, [float("nan")] * 6, None, None), (404, 2, [float("inf")] * 6, None, None), (405, 1, [0.4, 0.2], None, None), (406, 2, [0.3, 0.2], None, None)]
    rows += [(407, 1, [0.5, 0.3], None, None), (408, 77, [0.5] * 6, None, None), (409, 3, [], None, None), (410, 2, [-0.9] * 6, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(table, (F.col("id") % 9 == 0) | (F.col("id") > 400))
    wanted = plain_search(rows, {r[0] for r in rows if r[0] is not None and (r[0] % 9 == 0 or r[0] > 400)})
    assert len(wanted) > 1000
    assert sorted(map(tuple, found.collect())) == wanted


def test_fewer_positives_and_negatives_than_asked_for(spark):
    rows = vectors(12, 2)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert sorted(map(tuple, found)) == plain_search(rows, set(range(12)))


def test_no_rows_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(nothing, F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(vectors(9, 3), SCHEMA), F.lit(None).cast("boolean")).count() == 0


def test_large_scores_stay_exact():
    big = np.array([[2**30 + 1, 3]])
    assert scores(big, big).tolist() == [[(2**30 + 1) ** 2 + 9]]
    with pytest.raises(ValueError, match="64 bits"):
        scores(big * 2**10, big * 2**10)
