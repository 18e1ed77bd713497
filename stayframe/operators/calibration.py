"""Platt scaling of classifier margins (Platt, 1999).

The sigmoid p = 1 / (1 + exp(a * m + b)) is fitted by maximum likelihood on
out-of-fold margins against smoothed targets: (P + 1) / (P + 2) for
positives and 1 / (N + 2) for negatives, P and N being the class counts.
Each margin becomes two weighted rows (label 1 with weight t, label 0 with
weight 1 - t), so the fit is Spark ML's logistic regression with one feature
and no penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PlattScaler:
    a: float
    b: float

    def probability(self, margin: Column) -> Column:
        return 1.0 / (1.0 + F.exp(F.lit(self.a) * margin + F.lit(self.b)))


def fit_platt(margins: DataFrame, margin: str = "margin", label: str = "label", max_iter: int = 100) -> PlattScaler:
    counts = margins.agg(F.sum((F.col(label) == 1).cast("long")).alias("p"), F.sum((F.col(label) == 0).cast("long")).alias("n")).first()
    p, n = int(counts["p"] or 0), int(counts["n"] or 0)
    hi, lo = (p + 1.0) / (p + 2.0), 1.0 / (n + 2.0)
    target = F.when(F.col(label) == 1, F.lit(hi)).otherwise(F.lit(lo))
    base = margins.select(F.col(margin).cast("double").alias("m"), target.alias("t"))
    rows = base.select("m", F.lit(1.0).alias("y"), F.col("t").alias("w")).unionByName(
        base.select("m", F.lit(0.0).alias("y"), (1.0 - F.col("t")).alias("w"))
    )
    assembled = VectorAssembler(inputCols=["m"], outputCol="mv").transform(rows)
    lr = LogisticRegression(featuresCol="mv", labelCol="y", weightCol="w", regParam=0.0, maxIter=max_iter,
                            standardization=False, fitIntercept=True, family="binomial")
    model = lr.fit(assembled)
    return PlattScaler(-float(model.coefficients[0]), -float(model.intercept))
