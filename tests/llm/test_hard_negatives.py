"""Hard negatives against a plain search over all pairs. All vectors are made up
for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from stayframe.llm import hard_negatives
from stayframe.llm.hard_negatives import Mining

SCHEMA = "id long, label int, vector array<float>, anchor int"


def plain(rows: list, mining: Mining) -> list[tuple]:
    rows = [(i, label, [math.floor(mining.steps * x) for x in v]) for i, label, v, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if anchor % 3:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][: mining.positives]:
            near = [r for r in ranked if r[2] != label and mining.least * -p <= 100 * -r[0] <= mining.most * -p]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(near[: mining.negatives], 1)]
    return sorted(out)


def made(n: int, seed: int) -> list:
    """Few distinct components, so that many scores are equal."""
    pick = random.Random(seed)
    return [(i, pick.randrange(4), [pick.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)], 0) for i in range(n)]


@pytest.mark.parametrize("mining", [Mining(), Mining(positives=2, negatives=3, least=0, most=100, steps=10)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, mining):
    rows = made(400, 1) + [
        (None, 1, [1.0] * 6, 0), (1000, None, [1.0] * 6, 0), (1002, 1, None, 0), (1005, 1, [1.0, None] * 3, 0),
        (1008, 1, [float("nan")] * 6, 0), (1011, 1, [float("inf")] * 6, 0), (1014, 2, [], 0), (1017, 2, [1.0, 1.0], 0), (1020, 9, [1.0] * 6, 0),
    ]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 60)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(vectors, F.col("id") % 3 == 0, mining)
    assert sorted(map(tuple, found.collect())) == plain(rows, mining)


def test_very_large_components_stay_exact(spark):
    rows = [(i, i % 2, [3e6 + 97 * i, 2e5 - i], 0) for i in range(30)]
    rows = [(i, label, [float(x) for x in v], 0) for i, label, v, _ in rows]
    found = hard_negatives.mine(spark.createDataFrame(rows, "id long, label int, vector array<double>, anchor int"), F.col("id") % 3 == 0, Mining(most=100))
    assert sorted(map(tuple, found.collect())) == plain(rows, Mining(most=100))


def test_nothing_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.col("id") % 3 == 0).count() == 0
    rows = [(0, 1, [1.0], 0)] * 2 + [(1, 1, [1.0], 0)] * 2 + [(2, 2, [0.5], 0)] * 2
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(0, 1, 1, 2)] * 2 + [(0, 1, 2, 2)] * 2
