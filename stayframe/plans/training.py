"""Training and evaluation of the calibrated kernel classifier.

One run: build the unscaled features of labelled stays, split stays 80/20 by
a seeded hash, fit the scaler on the training side only, assign stratified
folds on the training side, choose among candidates by a five-fold metric,
refit the winner on the whole training side, calibrate with Platt scaling on the
winner's out-of-fold margins, and score the hold-out side. Hold-out stays
never take part in any fit.

The fitted state (scaler statistics, landmarks, kernel weights, intercept
and sigmoid) is saved with Spark's writers under a model folder, so a later
job, or a restarted one, scores without refitting.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stayframe import preset
from stayframe.operators import metrics
from stayframe.operators.calibration import PlattScaler, fit_platt
from stayframe.operators.features import FeatureState, labelled_stays, unscaled_features
from stayframe.operators.kernel import KernelModel, pick_landmarks
from stayframe.operators.sampling import stratified_folds, train_test_split
from stayframe.operators.scaling import ScalerStats, scaled_expressions
from stayframe.operators.soft_margin import Candidate, fit_all
from stayframe.operators.tuning import CrossValidation, cross_validate
from stayframe.session import fresh_path, materialize

log = logging.getLogger("stayframe.training")


@dataclass(frozen=True)
class TrainingSettings:
    candidates: tuple[Candidate, ...] = tuple(Candidate("rbf", preset.SVM_C, g) for g in preset.GAMMA_GRID)
    metric: str = "accuracy"
    n_folds: int = preset.N_FOLDS
    seed: int = preset.SEED
    train_share: float = preset.TRAIN_SHARE
    landmarks: int = 256
    tol: float = 1e-5


@dataclass
class TrainedModel:
    """Everything needed to score a record log."""

    state: FeatureState
    kernel: KernelModel
    platt: PlattScaler

    def margin_column(self):
        """The margin of unscaled feature rows, scaling inside the expression."""
        scaled = scaled_expressions(self.state.scaler)
        inputs = [scaled.get(c, F.col(c)) for c in self.kernel.feature_cols]
        return self.kernel.margin_column(inputs)

    def score(self, unscaled: DataFrame) -> DataFrame:
        """Add ``margin`` and ``probability`` (of class 1) to unscaled feature
        rows, leaving the feature columns as they are."""
        with_margin = unscaled.withColumn("margin", self.margin_column())
        return with_margin.withColumn("probability", self.platt.probability(F.col("margin")))

    def save(self, spark: SparkSession, path: str) -> None:
        stats = self.state.scaler
        params = spark.createDataFrame(
            [
                Row(
                    kernel=self.kernel.kernel,
                    gamma=self.kernel.gamma,
                    intercept=self.kernel.intercept,
                    platt_a=self.platt.a,
                    platt_b=self.platt.b,
                    feature_cols=list(self.kernel.feature_cols),
                    scaler_cols=list(stats.columns),
                    scaler_means=[float(x) for x in stats.means],
                    scaler_sds=[float(x) for x in stats.sds],
                )
            ]
        )
        params.coalesce(1).write.mode("overwrite").parquet(f"{path}/params")
        schema = T.StructType(
            [
                T.StructField("j", T.IntegerType()),
                T.StructField("landmark", T.ArrayType(T.DoubleType())),
                T.StructField("alpha", T.DoubleType()),
            ]
        )
        rows = [(j, [float(v) for v in self.kernel.landmarks[j]], float(self.kernel.alpha[j])) for j in range(len(self.kernel.alpha))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/landmarks")
        spark.createDataFrame([Row(complete=True)]).coalesce(1).write.mode("overwrite").parquet(f"{path}/complete")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        p = spark.read.parquet(f"{path}/params").first()
        lm_rows = spark.read.parquet(f"{path}/landmarks").orderBy("j").collect()
        landmarks = np.array([r["landmark"] for r in lm_rows], dtype=float)
        alpha = np.array([r["alpha"] for r in lm_rows], dtype=float)
        stats = ScalerStats(tuple(p["scaler_cols"]), tuple(p["scaler_means"]), tuple(p["scaler_sds"]))
        kernel = KernelModel(float(p["gamma"]), landmarks, alpha, float(p["intercept"]), tuple(p["feature_cols"]), p["kernel"])
        return cls(FeatureState(stats), kernel, PlattScaler(float(p["platt_a"]), float(p["platt_b"])))

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        try:
            return bool(spark.read.parquet(f"{path}/complete").first()["complete"])
        except AnalysisException:
            return False


@dataclass
class TrainingRun:
    model: TrainedModel
    chosen: Candidate
    validation: CrossValidation
    train_rows: DataFrame
    holdout: DataFrame
    n_train: int
    n_test: int
    model_dir: str
    settings: TrainingSettings
    extra: dict = field(default_factory=dict)

    def grid_table(self, spark: SparkSession) -> DataFrame:
        """Fold accuracy of each candidate's gamma, and the chosen one."""
        folds = zip(self.validation.candidates, self.validation.accuracies, strict=True)
        rows = [(c.gamma, sum(a) / len(a), min(a), max(a), c == self.chosen) for c, a in folds]
        schema = "gamma double, fold_accuracy_mean double, fold_accuracy_min double, fold_accuracy_max double, chosen boolean"
        return spark.createDataFrame(rows, schema)

    def auroc(self) -> float | None:
        """The hold-out AUROC; null without both classes."""
        if "auroc" not in self.extra:
            self.extra["auroc"] = metrics.auroc(self.holdout, "probability", "label").first()["auroc"]
        return self.extra["auroc"]

    def summary(self, spark: SparkSession) -> DataFrame:
        row = (self.n_train, self.n_test, self.chosen.gamma, self.auroc())
        return spark.createDataFrame([row], "n_train long, n_test long, gamma double, auroc double")


def labelled_feature_rows(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Unscaled feature rows of stays whose outcome is 0 or 1."""
    return with_outcome(unscaled_features(records), outcomes)


def with_outcome(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows of stays whose outcome is 0 or 1, with their ``label``."""
    return rows.join(labelled_stays(outcomes).where(F.col("label").isin(0, 1)), preset.STAY)


def split_and_fold(rows: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add ``split`` (by stay) and, on the training side, ``fold`` (by stay
    and label); all rows of a stay fall on one side and in one fold."""
    stays = rows.select(preset.STAY, "label").distinct()
    split = train_test_split(stays, seed=settings.seed, train_share=settings.train_share)
    folds = stratified_folds(split.where(F.col("split") == "train"), seed=settings.seed, n_folds=settings.n_folds)
    assigned = split.join(folds.select(preset.STAY, "fold"), preset.STAY, "left")
    return rows.join(assigned.select(preset.STAY, "split", "fold"), preset.STAY)


def fit(train_rows: DataFrame, candidate: Candidate, settings: TrainingSettings) -> KernelModel:
    """The candidate fitted on all training rows."""
    landmarks = pick_landmarks(train_rows, preset.FEATURES, settings.landmarks, settings.seed)
    return fit_all(train_rows, preset.FEATURES, [(candidate, None)], {None: landmarks}, {None: train_rows.count()}, settings.tol)[0]


def train(records: DataFrame, outcomes: DataFrame, model_dir: str, settings: TrainingSettings = TrainingSettings()) -> TrainingRun:
    """The full training run on a record log; the model is saved under ``model_dir``."""
    return train_on_features(labelled_feature_rows(records, outcomes), model_dir, settings)


def train_on_features(labelled: DataFrame, model_dir: str, settings: TrainingSettings = TrainingSettings()) -> TrainingRun:
    """The training run on unscaled feature rows with a stay and a ``label`` of 0
    or 1. Columns beside the features are kept in the hold-out rows."""
    spark = labelled.sparkSession
    keys = [c for c in labelled.columns if c not in (*preset.FEATURES, "label")]
    rows = materialize(split_and_fold(materialize(labelled), settings))
    state = FeatureState.fit(rows.where(F.col("split") == "train"))
    scaled = state.transform(rows)
    train_rows = materialize(scaled.where(F.col("split") == "train"))
    test_rows = scaled.where(F.col("split") == "test")
    sides = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.countDistinct(preset.STAY).alias("n")).collect()}

    validation = cross_validate(
        train_rows, preset.FEATURES, settings.candidates, settings.n_folds, settings.landmarks, settings.seed, settings.tol, keys
    )
    chosen = validation.best(settings.metric)
    platt = fit_platt(validation.oof_margins(chosen))
    kernel = fit(train_rows, chosen, settings)
    model = TrainedModel(state, kernel, platt)

    held = kernel.with_margin(test_rows).withColumn("probability", platt.probability(F.col("margin")))
    holdout = materialize(held.select(*keys, "label", *preset.FEATURES, "margin", "probability"))
    run = TrainingRun(
        model, chosen, validation, train_rows, holdout, int(sides.get("train", 0)), int(sides.get("test", 0)), model_dir, settings
    )
    run.summary(spark).coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/summary")
    model.save(spark, model_dir)
    log.info("hold-out AUROC %s (%s, %d train stays, %d hold-out stays)", run.auroc(), chosen, run.n_train, run.n_test)
    return run


_RUNS: dict[tuple, TrainingRun] = {}


def training_run(spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()) -> TrainingRun:
    """The training run of a data folder, fitted once per application."""
    from stayframe.sources import tables

    key = (spark.sparkContext.applicationId, data_dir, settings)
    if key not in _RUNS:
        _RUNS[key] = train(
            tables.train_records(spark, data_dir), tables.stay_outcomes(spark, data_dir),
            fresh_path(spark, "model"), settings,
        )
    return _RUNS[key]
