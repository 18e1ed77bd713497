"""Features as known at prediction times: agreement with SQL, independence of
later records and of how a timeline is cut into chunks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.as_of import latest_as_of
from stayframe.operators.blocks import all_specs, lab_specs
from stayframe.operators.features import prediction_time_features
from stayframe.sources import tables
from stayframe.sources.tables import RECORD_LOG_SCHEMA

PREDICTIONS = "prediction_id long, patientunitstayid long, prediction_offset double"


def log(spark, rows: list[dict]):
    names = RECORD_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RECORD_LOG_SCHEMA)


def lab(row_id: int, stay: int | None, offset: float | None, value: float | None, name: str = "glucose") -> dict:
    return {"row_id": row_id, preset.STAY: stay, preset.OFFSET: offset, "labname": name, "labresult": value}


def test_ties_nulls_and_moments(spark):
    records = log(spark, [
        lab(5, 1, 10.0, 7.0), lab(3, 1, 10.0, None), lab(9, 1, 20.0, 8.0), lab(1, 1, None, 99.0), lab(2, None, 5.0, 99.0),
        lab(4, 1, 15.0, 7.4, "pH"), lab(6, 2, 1.0, 1.0), lab(7, 1, 10.0, 5.0, "lactate"),
    ])
    moments = spark.createDataFrame(
        [(1, 9.9), (1, 10.0), (1, 15.0), (1, 15.0), (1, 99.0), (3, 5.0), (None, 5.0), (1, None)], "patientunitstayid long, offset double"
    )
    found = {
        (r[0], r[1]): (r[2] and (r[2]["offset"], r[2]["labresult"]), r[3] and r[3]["labresult"])
        for r in latest_as_of(records, moments, lab_specs()).collect()
    }
    assert found == {
        (1, 9.9): (None, None), (1, 10.0): ((10.0, None), None), (1, 15.0): ((10.0, None), 7.4),
        (1, 99.0): ((20.0, 8.0), 7.4), (3, 5.0): (None, None),
    }


def test_a_long_stay_is_carried_over_many_chunks(spark):
    """Readings are rare, so most chunks must take theirs from far earlier ones."""
    records = log(spark, [lab(i, 1, float(i), float(i)) for i in range(0, 3000, 700)])
    moments = spark.range(3000).select(F.lit(1).cast("long").alias(preset.STAY), F.col("id").cast("double").alias("offset"))
    chunks = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = latest_as_of(records, moments, lab_specs()).select("offset", "lab_glucose.labresult").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", chunks)
    assert len(found) == 3000
    assert all(value == offset // 700 * 700 for offset, value in found)


def test_long_and_short_stays_agree(spark, sf001):
    """Ordinary stays, all stays and only some of them carried in chunks."""
    records, times = tables.train_records(spark, sf001), tables.prediction_times(spark, sf001)
    moments = times.select(preset.STAY, F.col("prediction_offset").alias("offset"))
    sizes = [r["count"] for r in records.where("offset is not null").groupBy(preset.STAY).count().orderBy("count").collect()]
    found = [
        sorted(map(str, latest_as_of(records, moments, all_specs(), long_stay=n).collect())) for n in (10**6, sizes[len(sizes) // 2], 1)
    ]
    assert len(found[0]) > 100
    assert found[0] == found[1] == found[2]


def test_records_are_shuffled_once(spark, sf001):
    """The log is far larger than the moments, so each further shuffle or stored copy of it would take as much disk again."""
    records, times = tables.train_records(spark, sf001), tables.prediction_times(spark, sf001)
    moments = times.select(preset.STAY, F.col("prediction_offset").alias("offset"))
    plan = latest_as_of(records, moments, all_specs())._jdf.queryExecution().executedPlan().toString()
    assert "train_records.parquet" in plan  # not a stored copy
    assert plan.count("Exchange hashpartitioning") == 2  # the moments are made distinct


def test_later_records_change_nothing(spark, sf001):
    records = tables.train_records(spark, sf001)
    times = tables.prediction_times(spark, sf001)
    last = times.groupBy(preset.STAY).agg(F.max("prediction_offset").alias("last"))
    known = records.join(last, preset.STAY, "left").where(
        F.col("offset").isNull() | (F.col("offset") <= F.col("last"))
    ).select(*records.columns)
    late = records.count() - known.count()
    assert late > 0
    every, cut = (sorted(map(tuple, prediction_time_features(r, times).collect())) for r in (records, known))
    assert every == cut
