"""Cross-validated choice of a classifier.

For every fold the landmarks are drawn from the rows outside it, so no held-out
row shapes the model that scores it. All candidates and folds are fitted
together, and all held-out margins come from one pass. They are kept, so
calibration and reports use them without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators import metrics
from stayframe.operators.kernel import features_matrix, pick_landmarks
from stayframe.operators.soft_margin import Candidate, fit_all
from stayframe.session import materialize


@dataclass
class CrossValidation:
    """``margins`` has, per training row, its fold, its label and one margin for
    each candidate, from the model fitted without the row's fold."""

    candidates: tuple[Candidate, ...]
    margins: DataFrame

    def __post_init__(self) -> None:
        hit = [F.avg(((F.col("margins")[i] > 0).cast("int") == F.col("label")).cast("double")) for i in range(len(self.candidates))]
        found = self.margins.groupBy("fold").agg(F.array(*hit).alias("accuracy")).orderBy("fold").collect()
        self.accuracies = [[r["accuracy"][i] for r in found] for i in range(len(self.candidates))]

    def aurocs(self) -> list[list[float]]:
        """Exact AUROC per candidate and fold; folds that lack a class are skipped."""
        rows = self.margins.select("fold", "label", F.posexplode("margins").alias("candidate", "margin"))
        found = metrics.auroc(rows, "margin", "label", ["candidate", "fold"]).where(F.col("auroc").isNotNull()).collect()
        return [[r["auroc"] for r in found if r["candidate"] == i] for i in range(len(self.candidates))]

    def means(self, metric: str) -> list[float]:
        """Mean over folds per candidate of ``accuracy`` or ``auroc``."""
        folds = {"accuracy": lambda: self.accuracies, "auroc": self.aurocs}[metric]()
        return [sum(f) / len(f) if f else 0.0 for f in folds]

    def best(self, metric: str = "accuracy") -> Candidate:
        """Greatest mean of the metric; ties to the smaller C, then gamma."""
        ranked = zip(self.means(metric), self.candidates, strict=True)
        return min(ranked, key=lambda r: (-r[0], r[1].c, r[1].gamma))[1]

    def oof_margins(self, candidate: Candidate) -> DataFrame:
        """The training rows with the candidate's ``margin``."""
        i = self.candidates.index(candidate)
        return self.margins.withColumn("margin", F.col("margins")[i]).drop("margins")


def cross_validate(train: DataFrame, feature_cols: Sequence[str], candidates: Sequence[Candidate],
                   n_folds: int = preset.N_FOLDS, m: int = 256, seed: int = preset.SEED, tol: float = 1e-5,
                   keep: Sequence[str] = (preset.ROW_ID, preset.STAY)) -> CrossValidation:
    """Fit every candidate without each fold. ``train`` needs ``label`` and
    ``fold`` columns."""
    counts = {r["fold"]: r["n"] for r in train.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    folds, total = range(n_folds), sum(counts.values())
    with ThreadPoolExecutor(max_workers=n_folds) as pool:
        picked = list(pool.map(lambda k: pick_landmarks(train.where(F.col("fold") != k), feature_cols, m, seed), folds))
    wanted = [(c, k) for c in candidates for k in folds]
    models = dict(zip(wanted, fit_all(
        train, feature_cols, wanted, dict(enumerate(picked)), {k: total - counts.get(k, 0) for k in folds}, tol
    ), strict=True))

    @F.pandas_udf("array<double>")
    def held_out(fold: pd.Series, *cols: pd.Series) -> pd.Series:
        x = features_matrix(cols)
        out = np.empty((len(fold), len(candidates)))
        for k in fold.unique():
            rows = (fold == k).to_numpy()
            out[rows] = np.column_stack([m.margins(x[rows]) for m in (models[c, k] for c in candidates)])
        return pd.Series(list(out))

    margins = held_out("fold", *[F.col(c).cast("double") for c in feature_cols])
    return CrossValidation(tuple(candidates), materialize(train.select(*keep, "label", "fold", margins.alias("margins"))))
