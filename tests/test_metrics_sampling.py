"""Metrics against worked examples and brute force; split and fold sizes and
their independence from row order, repeats and partitioning."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stayframe.operators import metrics, sampling


def brute_auroc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auroc_with_ties(spark):
    pairs = [(0.1, 0), (0.3, 1), (0.4, 0), (0.4, 1), (0.8, 0), (0.8, 1)]
    df = spark.createDataFrame(pairs, "score double, label int")
    row = metrics.auroc(df, "score", "label").first()
    assert math.isclose(row["auroc"], 5 / 9)
    assert (row["n_pos"], row["n_neg"]) == (3, 3)


def test_auroc_of_groups_matches_brute_force(spark):
    """One group holds most rows, null is a group, and one lacks a class."""
    rng = random.Random(8)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), rng.randint(0, 30) / 7, int(rng.random() < 0.3)) for _ in range(2000)] + [("c", 1.0, 0)] * 5
    df = spark.createDataFrame(rows, "kind string, score double, label int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["kind"]: r for r in metrics.auroc(df, "score", "label", ["kind"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(found) == {"a", "b", "c", None} and found["c"]["auroc"] is None and found["c"]["n_neg"] == 5
    for kind in ("a", "b", None):
        assert math.isclose(found[kind]["auroc"], brute_auroc([(s, y) for k, s, y in rows if k == kind]), rel_tol=1e-12)


def test_auroc_and_roc_match_brute_force_across_chunks(spark):
    rng = random.Random(7)
    pairs = [(float(rng.randint(0, 40)), int(rng.random() < 0.3)) for _ in range(500)] + [(None, 1), (3.0, None)]
    df = spark.createDataFrame(pairs, "score double, label int").repartition(5)
    valid = [(s, y) for s, y in pairs if s is not None and y is not None]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert math.isclose(metrics.auroc(df, "score", "label").first()["auroc"], brute_auroc(valid), rel_tol=1e-12)
        points = sorted((r["threshold"], r["tpr"], r["fpr"]) for r in metrics.roc_points(df, "score", "label").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    P = sum(1 for _, y in valid if y == 1)
    N = len(valid) - P
    for t, tpr, fpr in points:
        assert math.isclose(tpr, sum(1 for s, y in valid if y == 1 and s >= t) / P)
        assert math.isclose(fpr, sum(1 for s, y in valid if y == 0 and s >= t) / N)
    curve = [(1.0, 1.0)] + [(fpr, tpr) for _, tpr, fpr in points] + [(0.0, 0.0)]
    area = sum((x0 - x1) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))
    assert math.isclose(area, brute_auroc(valid), rel_tol=1e-9)


def test_auroc_empty_class_is_null(spark):
    df = spark.createDataFrame([(0.2, 1), (0.5, 1)], "score double, label int")
    assert metrics.auroc(df, "score", "label").first()["auroc"] is None


def test_probability_metrics_and_bins(spark):
    rows = [(0.9, 1), (0.2, 0), (0.6, 0), (1.0, 1), (0.0, 0)]
    df = spark.createDataFrame(rows, "p double, label int")
    m = metrics.probability_metrics(df, "p", "label").first()
    assert m["n_rows"] == 5 and m["n_pos"] == 2
    assert math.isclose(m["accuracy"], 4 / 5)
    assert math.isclose(m["brier"], sum((p - y) ** 2 for p, y in rows) / 5)
    eps = 1e-15
    ll = [-math.log(min(max(p, eps), 1 - eps)) if y == 1 else -math.log(1 - min(max(p, eps), 1 - eps)) for p, y in rows]
    assert math.isclose(m["log_loss"], sum(ll) / 5)
    bins = {r["bin"]: r["n_rows"] for r in metrics.reliability_table(df, "p", "label").collect()}
    assert bins == {9: 2, 2: 1, 6: 1, 0: 1}


def test_split_sizes_and_invariance(spark):
    ids = spark.range(2016).select(F.col("id").alias("patientunitstayid"))
    split = {r[0]: r[1] for r in sampling.train_test_split(ids).select("patientunitstayid", "split").collect()}
    assert sum(1 for s in split.values() if s == "train") == 1612
    again = sampling.train_test_split(ids.repartition(7).orderBy(F.rand(3)))
    assert {r[0]: r[1] for r in again.select("patientunitstayid", "split").collect()} == split


def test_folds_keep_class_ratio(spark):
    rows = spark.range(2016).select(
        F.col("id").alias("patientunitstayid"), (F.col("id") % 12 == 0).cast("int").alias("label")
    )
    folds = sampling.stratified_folds(rows).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    shuffled = sampling.stratified_folds(rows.repartition(5).orderBy(F.rand(1)))
    a = {r[0]: r[1] for r in sampling.stratified_folds(rows).select("patientunitstayid", "fold").collect()}
    b = {r[0]: r[1] for r in shuffled.select("patientunitstayid", "fold").collect()}
    assert a == b
