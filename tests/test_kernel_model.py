"""Kernel classifier and calibration properties on made-up radial data: the
kernel model separates classes a linear model cannot, margins do not depend
on the batch, probabilities lie in (0, 1) and rise with the margin."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stayframe.operators import metrics
from stayframe.operators.calibration import fit_platt
from stayframe.operators.kernel import near_squared_distances, nystrom_projection, pick_landmarks, rbf, squared_distances
from stayframe.operators.soft_margin import NARROW, Candidate, fit_all

FEATS = ["x0", "x1", "x2", "x3"]


@pytest.fixture(scope="module")
def radial(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 4))
    y = (np.sum(x * x, axis=1) > 6.5).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(600)]
    df = spark.createDataFrame(rows, "row_id long, label int, x0 double, x1 double, x2 double, x3 double")
    return df.where("row_id < 400"), df.where("row_id >= 400"), x


def test_kernel_beats_linear_on_radial_classes(radial):
    train, test, x = radial
    landmarks = x[:64]
    model = fit_all(train, FEATS, [(Candidate("rbf", 10.0, 0.1), None)], {None: landmarks}, {None: 400})[0]
    kernel_auc = metrics.auroc(model.with_margin(test), "margin", "label").first()["auroc"]
    assembler = VectorAssembler(inputCols=FEATS, outputCol="v")
    lr = LogisticRegression(featuresCol="v", labelCol="y").fit(assembler.transform(train.withColumn("y", F.col("label").cast("double"))))
    scored = lr.transform(assembler.transform(test)).withColumn("p", vector_to_array("probability")[1])
    linear_auc = metrics.auroc(scored, "p", "label").first()["auroc"]
    assert kernel_auc > 0.95
    assert linear_auc < 0.7


def test_margin_does_not_depend_on_batch(radial, spark):
    train, test, x = radial
    model = fit_all(train, FEATS, [(Candidate("rbf", 10.0, 0.1), None)], {None: x[:32]}, {None: 400})[0]
    batch = {r["row_id"]: r["margin"] for r in model.with_margin(test.repartition(3)).collect()}
    alone = model.with_margin(test.where("row_id = 517")).first()["margin"]
    assert alone == batch[517]


def test_nystrom_matches_exact_kernel_on_landmarks():
    rng = np.random.default_rng(1)
    lm = rng.standard_normal((20, 3))
    proj = nystrom_projection(lm, 0.5)
    phi = rbf(lm, lm, 0.5) @ proj
    assert np.allclose(phi @ phi.T, rbf(lm, lm, 0.5), atol=1e-8)
    d = squared_distances(lm[:5], lm)
    assert np.allclose(d, ((lm[:5, None, :] - lm[None]) ** 2).sum(-1))
    assert np.allclose(d, near_squared_distances(lm[:5], lm))


def test_fits_reach_the_least_loss_together(radial):
    """No small change of the weights lowers the loss of any fit, whatever the
    others do, and a left-out fold has no say."""
    train, _, x = radial
    y = np.array([r["label"] for r in train.orderBy("row_id").collect()]) * 2.0 - 1
    fold = np.arange(400) % 2
    wanted = [(Candidate("linear", c), k) for c in (0.01, 100.0) for k in (0, 1, None)]
    folds = train.withColumn("fold", (F.col("row_id") % 2).cast("int")).repartition(3)
    models = fit_all(folds, FEATS, wanted, {}, {0: 200, 1: 200, None: 400}, tol=1e-9)
    alone = fit_all(folds.where("fold = 1"), FEATS, [(wanted[0][0], None)], {}, {None: 200}, tol=1e-9)[0]
    assert np.allclose(alone.alpha, models[0].alpha, atol=1e-4)
    for (candidate, k), model in zip(wanted, models, strict=True):
        own = np.ones(400, bool) if k is None else fold != k

        def loss(w: np.ndarray) -> float:
            short = 1 - y[own] * (x[:400][own] @ w[:-1] + w[-1])
            hinge = np.where(short < NARROW, np.maximum(short, 0) ** 2 / (2 * NARROW), short - NARROW / 2)
            return w[:-1] @ w[:-1] / (2 * candidate.c * own.sum()) + hinge.mean()

        best = np.append(model.alpha, model.intercept)
        for change in np.random.default_rng(3).normal(size=(200, 5)) * 0.01:
            assert loss(best) <= loss(best + change) + 1e-7


def test_many_rows_take_no_more_tasks_than_cores(spark, radial, monkeypatch):
    """Each task sends a matrix for every fit, so their number must not grow with the rows."""
    train, dealt = radial[0], []
    whole = type(train).repartition
    monkeypatch.setattr(type(train), "repartition", lambda df, n, *cols: dealt.append(n) or whole(df, n, *cols))
    monkeypatch.setattr("stayframe.operators.soft_margin.ROWS_PER_TASK", 10)
    fit_all(train, FEATS, [(Candidate("linear", 1.0), None)], {}, {None: 400})
    assert dealt == [spark.sparkContext.defaultParallelism]


def test_fit_without_rows_or_with_one_class(spark, radial):
    train = radial[0]
    for rows, n in ((train.limit(0), 0), (train.where("label = 0"), 300)):
        model = fit_all(rows, FEATS, [(Candidate("linear", 1.0), None)], {}, {None: n})[0]
        assert np.isfinite(model.alpha).all() and model.intercept <= 0


def test_platt_probabilities_are_monotone_and_calibrated(spark):
    rng = np.random.default_rng(2)
    margins = rng.normal(size=2000)
    labels = (rng.random(2000) < 1 / (1 + np.exp(-2 * margins))).astype(int)
    df = spark.createDataFrame([(float(m), int(y)) for m, y in zip(margins, labels)], "margin double, label int")
    platt = fit_platt(df)
    assert platt.a < 0
    probs = df.select("margin", platt.probability(F.col("margin")).alias("p")).orderBy("margin").collect()
    ps = [r["p"] for r in probs]
    assert all(0 < p < 1 for p in ps)
    assert all(a <= b for a, b in zip(ps, ps[1:]))
    assert abs(np.mean(ps) - labels.mean()) < 0.03


def test_landmarks_come_from_one_task(spark, radial):
    context, rows = spark.sparkContext, radial[0].repartition(6).localCheckpoint()
    hashed = rows.selectExpr("*", "conv(substring(md5(concat('7:landmark:', row_id)), 1, 15), 16, 10) + 0L AS h")
    expected = [list(r) for r in hashed.orderBy("h").limit(20).select(*FEATS).toPandas().to_numpy()]
    context.setJobGroup("landmarks", "")
    found = pick_landmarks(rows, FEATS, 20, 7)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert found.tolist() == expected
    tracker = context.statusTracker()
    last = max(s for job in tracker.getJobIdsForGroup("landmarks") for s in tracker.getJobInfo(job).stageIds)
    assert tracker.getStageInfo(last).numTasks == 1
