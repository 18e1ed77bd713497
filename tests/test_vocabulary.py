"""Encoding with a vocabulary fitted on the training log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.vocabulary import FIELDS, encode, fit_vocabulary, numbered
from test_as_of import lab, log


def test_values_are_told_apart_by_field_and_exactly(spark):
    person = [("same", "same"), ("Same", ""), ("same ", None), ("\U0001f600", "￿")]
    train = log(spark, [{"row_id": i, preset.STAY: i, "age": "40", "ethnicity": e, "gender": g} for i, (e, g) in enumerate(person)]
                + [lab(10, 0, 1.0, 1.0) | {"labmeasurenamesystem": "old"}, lab(11, 0, 2.0, 1.0) | {"labmeasurenamesystem": "same"}])
    fitted = fit_vocabulary(train)
    entries = [(FIELDS[r["field"]], r["value"]) for r in fitted.orderBy("position").collect()]
    assert entries == [
        ("ethnicity", "Same"), ("ethnicity", "same"), ("ethnicity", "same "), ("ethnicity", "\U0001f600"),
        ("gender", ""), ("gender", "same"), ("gender", "￿"), ("glucose_unit", "same"),
    ]
    score = log(spark, [
        {"row_id": 1, preset.STAY: 7, "ethnicity": "same", "gender": "new"}, {"row_id": 2, preset.STAY: 8, "age": "40"},
        lab(3, 7, 5.0, 1.0) | {"labmeasurenamesystem": "same"}, {"row_id": 4, preset.STAY: None, "gender": "same"},
    ])
    assert {r[0]: (r["positions"], r["width"]) for r in encode(score, fitted).collect()} == {1: ([1, 7], 8), 2: ([], 8)}


def test_numbering_runs_on_over_many_ranges(spark):
    rows = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("value")).repartition(7)
    found = [r["value"] for r in numbered(rows, "value").orderBy("position").collect()]
    assert found == sorted(found) and len(found) == 5000
    assert numbered(rows.limit(0), "value").count() == 0
