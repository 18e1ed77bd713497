"""Scores kept from a stream, refitted scaling and the job from CSV files: each
must agree with scoring the whole log at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.features import unscaled_features
from stayframe.plans.training import TrainedModel, training_run
from stayframe.sources import tables
from stayframe.streaming.live_scores import LiveScores, live_score_stream, run_live_scores
from table_checks import data_root


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def model(spark, small) -> TrainedModel:
    return TrainedModel.load(spark, training_run(spark, small).model_dir)


@pytest.fixture(scope="module")
def at_once(spark, small, model) -> dict:
    rows = model.score(unscaled_features(tables.score_records(spark, small)))
    return {r[0]: r[1] for r in rows.select(preset.ROW_ID, "probability").collect()}


def same(found, expected: dict) -> bool:
    rows = {r[preset.ROW_ID]: r[preset.LABEL] for r in found.collect()}
    return set(rows) == set(expected) and all(abs(p - expected[i]) < 1e-6 for i, p in rows.items())


def test_any_order_of_batches_and_repeats(spark, small, model, at_once, tmp_path):
    """Readings first, demographic rows last, late and repeated batches."""
    log = tables.score_records(spark, small)
    person = F.coalesce("age", "gender", "ethnicity", F.col("admissionheight").cast("string"), F.col("admissionweight").cast("string")).isNotNull()
    batches = [log.where(~person & (F.col("row_id") % 2 == 1)), log.where(~person & (F.col("row_id") % 2 == 0)), log.where(person)]
    live = LiveScores(spark, str(tmp_path), model)
    live.update(batches[0], 0)
    assert live.read().count() == 0
    for number, i in enumerate((1, 2, 0), 1):
        live.update(batches[i], number)
    assert same(live.read(), at_once)
    live.update(log.limit(0), 4)
    assert same(live.read(), at_once)


def test_a_restart_goes_on_from_the_checkpoint(spark, small, model, at_once, tmp_path):
    log, source = tables.score_records(spark, small), str(tmp_path / "log")
    log.where("row_id % 3 = 0").coalesce(1).write.parquet(source)
    run_live_scores(spark, source, str(tmp_path / "state"), model)
    log.where("row_id % 3 > 0").repartition(2).write.mode("append").parquet(source)
    assert same(run_live_scores(spark, source, str(tmp_path / "state"), model), at_once)


def test_registered_stream_can_be_called_again(spark, small, at_once):
    assert same(live_score_stream(spark, small), at_once)
    assert same(live_score_stream(spark, small), at_once)
