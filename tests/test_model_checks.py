"""Model choice, audits and importance against plain recounts, and the quality
that the classifiers must reach on the larger data folder."""

from __future__ import annotations

import os

import numpy as np
import pytest
from stayframe.operators.importance import shuffled_features
from table_checks import data_root


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def plain_auroc(pairs: list[tuple]) -> float | None:
    pos, neg = ([p for p, y in pairs if y == side] for side in (1, 0))
    if not pos or not neg:
        return None
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)


def test_each_value_is_used_once_in_any_partitioning(spark):
    rows = spark.createDataFrame([(i, float(i), float(-i), 5.0) for i in range(101)], "row_id long, a double, b double, c double")
    first, second = (
        {r["row_id"]: tuple(r["shuffled"]) for r in shuffled_features(rows.repartition(n), ["a", "b", "c"], "row_id", 42).collect()} for n in (1, 6)
    )
    assert first == second
    a, b, c = zip(*first.values())
    assert sorted(a) == sorted(range(101)) and sorted(-x for x in b) == sorted(range(101)) and set(c) == {5.0}
    assert all(a != i for i, (a, _, _) in first.items()) and [-x for x in b] != list(a)
    assert [tuple(r["shuffled"]) for r in shuffled_features(rows.limit(1), ["a"], "row_id", 42).collect()] == [(0.0,)]
