"""Metric jobs on a fixed score, and the split and fold assignments.

The fixed score is the age of each labelled stay's first demographic row; it
needs no model, so the metric operators can be checked exactly and compared
with whatever the classifier achieves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.functions import parse_age
from stayframe.operators import metrics, sampling
from stayframe.operators.families import demographic_rows
from stayframe.operators.features import labelled_stays
from stayframe.operators.latest import top_per_group
from stayframe.sources import tables

AGE_THRESHOLD = 80


def age_scores(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(stay, label, score): labelled stays with a demographic row, scored by
    the parsed age of their smallest-row_id demographic row; stays whose age
    does not parse are left out."""
    first = top_per_group(demographic_rows(records), [preset.STAY], -F.col(preset.ROW_ID), ["age"])
    scored = first.select(preset.STAY, parse_age("age").cast("double").alias("score")).where(F.col("score").isNotNull())
    return scored.join(labelled_stays(outcomes), preset.STAY)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_scores(tables.train_records(spark, data_dir), tables.stay_outcomes(spark, data_dir))


def auroc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of the age score against outcomes."""
    return metrics.auroc(_scores(spark, data_dir), "score", "label")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates of the age score at every threshold."""
    return metrics.roc_points(_scores(spark, data_dir), "score", "label")


def _age_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(spark, data_dir)
    return s.withColumn("prediction", (F.col("score") >= AGE_THRESHOLD).cast("int"))


def accuracy_fixed_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting death at age 80 or more."""
    return metrics.accuracy(_age_rule(spark, data_dir), "prediction", "label")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of predicting death at age 80 or more."""
    return metrics.confusion_counts(_age_rule(spark, data_dir), "prediction", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled stays split 80/20 by a hash seeded with 42."""
    stays = labelled_stays(tables.stay_outcomes(spark, data_dir))
    return sampling.train_test_split(stays).select(preset.STAY, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled stays in five folds that keep the class ratio."""
    stays = labelled_stays(tables.stay_outcomes(spark, data_dir))
    return sampling.stratified_folds(stays).select(preset.STAY, "label", "fold")


# Oracle SQL (DuckDB, tables as views under their names).

LABELLED_STAYS_SQL = """
SELECT patientunitstayid, CAST(min(hospitaldischargestatus) AS INTEGER) AS label FROM stay_outcomes
WHERE patientunitstayid IS NOT NULL GROUP BY patientunitstayid
HAVING count(hospitaldischargestatus) > 0 AND min(hospitaldischargestatus) = max(hospitaldischargestatus)
"""

_AGE = (
    "CASE WHEN age = '> 89' THEN 90 "
    r"WHEN age IS NULL OR regexp_matches(age, '^\s*$') THEN 40 "
    r"WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[0-9]+$') "
    r"THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS INTEGER) END"
)

AGE_SCORES_SQL = f"""
SELECT d.patientunitstayid, l.label, CAST({_AGE} AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid ORDER BY row_id) AS rn FROM train_records
  WHERE patientunitstayid IS NOT NULL AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL
    OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL)) d
JOIN ({LABELLED_STAYS_SQL}) l ON l.patientunitstayid = d.patientunitstayid
WHERE d.rn = 1 AND {_AGE} IS NOT NULL
"""

AUROC_EXACT_SQL = f"""
WITH s AS ({AGE_SCORES_SQL}),
c AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
      FROM s GROUP BY score),
p AS (SELECT *, COALESCE(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auroc,
       CAST(COALESCE(sum(pos), 0) AS BIGINT) AS n_pos, CAST(COALESCE(sum(neg), 0) AS BIGINT) AS n_neg FROM p
"""

ROC_CURVE_POINTS_SQL = f"""
WITH s AS ({AGE_SCORES_SQL}),
t AS (SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS P, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS N FROM s)
SELECT DISTINCT s.score AS threshold,
  CASE WHEN t.P > 0 THEN (SELECT count(*) FROM s s2 WHERE s2.label = 1 AND s2.score >= s.score) / t.P END AS tpr,
  CASE WHEN t.N > 0 THEN (SELECT count(*) FROM s s2 WHERE s2.label = 0 AND s2.score >= s.score) / t.N END AS fpr
FROM s, t
"""

ACCURACY_FIXED_RULE_SQL = f"""
SELECT avg(CASE WHEN (score >= {AGE_THRESHOLD}) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS n_stays, avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END) AS baseline
FROM ({AGE_SCORES_SQL})
"""

CONFUSION_COUNTS_SQL = f"""
SELECT label, CAST(score >= {AGE_THRESHOLD} AS INTEGER) AS prediction, count(*) AS n_stays
FROM ({AGE_SCORES_SQL}) GROUP BY ALL
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT patientunitstayid,
  CASE WHEN row_number() OVER (ORDER BY substr(md5('42:' || CAST(patientunitstayid AS VARCHAR)), 1, 15), patientunitstayid)
       <= floor(count(*) OVER () * 0.8) THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_STAYS_SQL})
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT patientunitstayid, label,
  CAST((row_number() OVER (PARTITION BY label ORDER BY substr(md5('42:fold:' || CAST(patientunitstayid AS VARCHAR)), 1, 15),
       patientunitstayid) - 1) % 5 AS INTEGER) AS fold
FROM ({LABELLED_STAYS_SQL})
"""
