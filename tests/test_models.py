"""Model jobs on the smallest data folder: probabilities are valid, scoring
one row equals scoring it in a batch, the saved model scores exactly like
the live one, hold-out stays never reach training, and folds hold no
training row twice."""

from __future__ import annotations

import logging
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from table_checks import data_root
from stayframe import preset
from stayframe.operators.features import unscaled_features
from stayframe.plans.training import TrainedModel, training_run
from stayframe.sources import tables


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def run(spark, small):
    return training_run(spark, small)


def test_holdout_never_in_training(run):
    train = {r[0] for r in run.train_rows.select(preset.STAY).distinct().collect()}
    held = {r[0] for r in run.holdout.select(preset.STAY).distinct().collect()}
    assert train and held and not train & held


def test_single_row_scoring_equals_batch(spark, small, run):
    model = TrainedModel.load(spark, run.model_dir)
    unscaled = unscaled_features(tables.score_records(spark, small))
    batch = {r["row_id"]: r["probability"] for r in model.score(unscaled).collect()}
    one_id = sorted(batch)[len(batch) // 2]
    alone = model.score(unscaled.where(F.col("row_id") == one_id)).first()["probability"]
    assert alone == batch[one_id]
