"""A small log worked out by hand: imputation, age parsing, site removal,
tie-breaks, a latest row with a null value, the GCS recode, stays without
demographics, null offsets, duplicate demographic rows and a null stay."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.blocks import chart_latest_discovered, chart_latest_pivot
from stayframe.operators.features import feature_table, unscaled_features
from stayframe.operators.profiling import duplicate_records
from stayframe.sources.tables import RECORD_LOG_SCHEMA

COLS = [f.name for f in RECORD_LOG_SCHEMA.fields]


def rec(row_id, stay, **kw):
    row = dict.fromkeys(COLS)
    row.update(row_id=row_id, patientunitstayid=stay, **kw)
    return tuple(row[c] for c in COLS)


def demo(row_id, stay, h, w, age, eth, gender, visit):
    return rec(row_id, stay, admissionheight=h, admissionweight=w, age=age, ethnicity=eth, gender=gender,
               unitvisitnumber=visit)


HAND_ROWS = [
    demo(0, 1, None, 80.0, "> 89", "Caucasian", "Male", 1.0),
    demo(1, 2, 160.0, None, None, "Asian", "Female", 2.0),
    demo(2, 3, None, None, "55", None, None, 1.0),
    rec(3, 1, cellattributevalue="normal", celllabel="Capillary Refill", offset=10.0),
    rec(4, 1, cellattributevalue="hands", celllabel="Capillary Refill", offset=99.0),
    rec(5, 2, celllabel="Capillary Refill", offset=5.0),
    rec(6, 1, labname="glucose", labmeasurenamesystem="mg/dL", labresult=100.0, offset=30.0),
    rec(7, 1, labname="glucose", labmeasurenamesystem="mg/dL", labresult=140.0, offset=30.0),
    rec(8, 2, labname="pH", labresult=7.4, offset=-20.0),
    rec(9, 2, labname="pH", offset=-5.0),
    rec(10, 3, labname="lactate", labresult=2.0, offset=1.0),
    rec(11, 1, nursingchartcelltypevalname="GCS Total", nursingchartvalue="15", offset=10.0),
    rec(12, 1, nursingchartcelltypevalname="GCS Total", nursingchartvalue="Unable to score due to medication", offset=20.0),
    rec(13, 2, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="88", offset=15.0),
    rec(14, 4, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="70", offset=5.0),
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND_ROWS, RECORD_LOG_SCHEMA)


def by_stay(df):
    return {r["patientunitstayid"]: r.asDict() for r in df.collect()}


def test_unscaled_features_by_hand(hand):
    f = by_stay(unscaled_features(hand))
    assert set(f) == {1, 2, 3}
    s1, s2, s3 = f[1], f[2], f[3]
    assert (s1["admissionheight"], s1["admissionweight"], s1["age"], s1["unitvisitnumber"]) == (175.0, 80.0, 90, 1.0)
    assert (s2["admissionheight"], s2["admissionweight"], s2["age"], s2["unitvisitnumber"]) == (160.0, 56.5, 40, 2.0)
    assert (s3["admissionheight"], s3["admissionweight"], s3["age"]) == (0.0, 0.0, 55)
    assert s1["eth_caucasian"] == 1 and s1["gender_male"] == 1 and s1["eth_asian"] == 0
    assert s2["eth_asian"] == 1 and s2["gender_female"] == 1
    assert sum(s3[c] for c in ("eth_caucasian", "eth_asian", "gender_male", "gender_female")) == 0
    assert (s1["maxcelltime"], s1["cap_normal"], s1["cap_refill_label"]) == (10.0, 1, 1)
    assert (s2["maxcelltime"], s2["cap_normal"], s2["cap_refill_label"]) == (5.0, 0, 1)
    assert (s3["maxcelltime"], s3["cap_refill_label"]) == (0.0, 0)
    assert (s1["glucose_result"], s1["glucose_time"], s1["glucose_flag"], s1["glucose_unit_mgdl"]) == (100.0, 30.0, 1, 1)
    assert (s2["ph_result"], s2["ph_time"], s2["ph_flag"]) == (0.0, -5.0, 1)
    assert (s1["value_gcs_total"], s1["time_gcs_total"], s1["flag_gcs_total"]) == (0.0, 20.0, 1)
    assert (s2["value_heart_rate"], s2["time_heart_rate"], s2["flag_heart_rate"]) == (88.0, 15.0, 1)
    assert (s3["value_heart_rate"], s3["flag_heart_rate"], s3["glucose_flag"]) == (0.0, 0, 0)


def test_scaled_age_by_hand(hand):
    f = by_stay(feature_table(hand, None))
    assert math.isclose(f[1]["age"], 1.3524, abs_tol=1e-4)
    assert math.isclose(f[2]["age"], -1.0342, abs_tol=1e-4)
    assert math.isclose(f[3]["age"], -0.3182, abs_tol=1e-4)
    assert all(f[s]["value_gcs_total"] == 0.0 for s in f)


def test_null_offsets_duplicates_and_null_stay(spark, hand):
    extra = [
        rec(20, 1, cellattributevalue="> 2 seconds", celllabel="Capillary Refill"),
        demo(21, 5, 170.0, 70.0, "60", "Hispanic", "Male", 1.0),
        demo(22, 5, 170.0, 72.0, "60", "Hispanic", "Male", 1.0),
        rec(23, 5, cellattributevalue="< 2 seconds", celllabel="Capillary Refill"),
        rec(24, 5, cellattributevalue="normal", celllabel="Capillary Refill"),
        demo(25, None, 150.0, 50.0, "30", "Asian", "Female", 1.0),
        rec(26, None, labname="glucose", labresult=999.0, offset=1000.0),
    ]
    log = hand.unionByName(spark.createDataFrame(extra, RECORD_LOG_SCHEMA))
    rows = unscaled_features(log).collect()
    stays = [r["patientunitstayid"] for r in rows]
    assert None not in stays and stays.count(5) == 2
    five = [r for r in rows if r["patientunitstayid"] == 5]
    assert {r["admissionweight"] for r in five} == {70.0, 72.0}
    # All capillary offsets of stay 5 are null: the smallest row_id wins.
    assert all(r["cap_lt_2s"] == 1 and r["maxcelltime"] == 0.0 for r in five)
    # Any offset beats a null one: stay 1 keeps its row at offset 10.
    one = [r for r in rows if r["patientunitstayid"] == 1][0]
    assert one["cap_normal"] == 1 and one["cap_gt_2s"] == 0


def test_duplicates_are_counted_after_the_shuffle(spark, hand):
    first = hand.where("row_id = 1")
    copies = first.withColumn("row_id", F.explode(F.array(*[F.lit(n).cast("long") for n in (900, 901)])))
    found = duplicate_records(hand.unionByName(copies))
    assert [tuple(r) for r in found.collect()] == [(1, first.first()["patientunitstayid"], 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    # What is below the last exchange holds no groups in memory.
    assert "Aggregate" in plan and "Aggregate" not in plan.rsplit("Exchange", 1)[1]


def test_latest_of_every_chart_type(spark, hand):
    found, fixed = by_stay(chart_latest_discovered(hand)), by_stay(chart_latest_pivot(hand))
    assert set(found) == set(fixed)
    for stay, row in found.items():
        assert set(row["latest_values"]) <= {"GCS Total", "Heart Rate"}
        for name, column in (("GCS Total", "gcs_total"), ("Heart Rate", "heart_rate")):
            assert (name in row["latest_values"]) == bool(fixed[stay][f"flag_{column}"])
    many = hand.limit(1).select(
        F.lit(9).cast("long").alias("patientunitstayid"), F.explode(F.sequence(F.lit(0), F.lit(1499))).alias("n")
    )
    blank = {f.name: F.lit(None).cast(f.dataType) for f in RECORD_LOG_SCHEMA}
    blank |= {"patientunitstayid": F.col("patientunitstayid"), "row_id": F.col("n").cast("long"), "offset": F.lit(1.0)}
    blank |= {"nursingchartcelltypevalname": F.concat(F.lit("type "), "n"), "nursingchartvalue": F.col("n").cast("string")}
    row = chart_latest_discovered(many.select(*(c.alias(n) for n, c in blank.items()))).first()
    assert len(row["latest_values"]) == 1500 and row["latest_values"]["type 7"] == "7"
