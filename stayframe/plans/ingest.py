"""Ingest and export jobs: typed CSV ingest with quarantine, record
validation with a quarantine table, and the headed score CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.validation import with_failures
from stayframe.session import fresh_path
from stayframe.sources import tables
from stayframe.sources.csv_io import read_outcome_csv, read_record_log_csv, read_scores, write_quarantine, write_scores, write_table


def ingest_record_log_csv(spark: SparkSession, csv_path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Read a headed record-log CSV export into a typed parquet table;
    rows whose numbers do not parse go to the quarantine table."""
    valid, bad = read_record_log_csv(spark, csv_path)
    write_table(valid, out_path)
    write_quarantine(bad, quarantine_path)
    return spark.read.schema(tables.RECORD_LOG_SCHEMA).parquet(out_path)


def ingest_outcome_csv(spark: SparkSession, csv_path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Read the headed outcome CSV (unnamed leading index) into a typed table."""
    valid, bad = read_outcome_csv(spark, csv_path)
    write_table(valid, out_path)
    write_quarantine(bad, quarantine_path)
    return spark.read.schema(tables.OUTCOME_SCHEMA).parquet(out_path)


def validate_records(records: DataFrame, out_path: str) -> DataFrame:
    """Check every record once and write one table partitioned by status:
    ``status=quarantine`` holds the failing rows with the rules they break,
    ``status=clean`` the rows that pass on. Returns one row per (row_id,
    rule) of the quarantine."""
    checked = with_failures(records)
    # One write for each status: a write of both at once would sort the rows of every task.
    for status, rows in (("clean", F.size("failures") == 0), ("quarantine", F.size("failures") > 0)):
        checked.where(rows).write.mode("overwrite").parquet(f"{out_path}/status={status}")
    spark = records.sparkSession
    stored = spark.read.parquet(out_path)
    return stored.where(F.col("status") == "quarantine").select(preset.ROW_ID, F.explode("failures").alias("rule"))


def clean_records(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows of a validated table that broke no rule."""
    return spark.read.parquet(out_path).where(F.col("status") == "clean").drop("failures", "status")


def record_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each training record breaks, written as a quarantine."""
    return validate_records(tables.train_records(spark, data_dir), fresh_path(spark, "validation"))


def score_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submission template written as a headed score CSV and read back."""
    out = fresh_path(spark, "score-csv")
    write_scores(tables.submission_template(spark, data_dir), out)
    return read_scores(spark, out)


# Oracle SQL (DuckDB) for the validation rules.
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_NFAM = (
    "(CASE WHEN admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL "
    "OR gender IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN cellattributevalue IS NOT NULL OR celllabel IS NOT NULL THEN 1 ELSE 0 END"
    " + CASE WHEN labmeasurenamesystem IS NOT NULL OR labname IS NOT NULL OR labresult IS NOT NULL THEN 1 ELSE 0 END"
    " + CASE WHEN nursingchartcelltypevalname IS NOT NULL OR nursingchartvalue IS NOT NULL THEN 1 ELSE 0 END)"
)
_MEASURED = (
    "(cellattributevalue IS NOT NULL OR celllabel IS NOT NULL OR labmeasurenamesystem IS NOT NULL OR labname IS NOT NULL "
    "OR labresult IS NOT NULL OR nursingchartcelltypevalname IS NOT NULL OR nursingchartvalue IS NOT NULL)"
)
RECORD_LOG_VALIDATION_SQL = f"""
SELECT row_id, 'null_stay' AS rule FROM train_records WHERE patientunitstayid IS NULL
UNION ALL SELECT row_id, 'no_family' FROM train_records WHERE {_NFAM} = 0
UNION ALL SELECT row_id, 'multi_family' FROM train_records WHERE {_NFAM} > 1
UNION ALL SELECT row_id, 'null_offset' FROM train_records WHERE {_MEASURED} AND "offset" IS NULL
UNION ALL SELECT row_id, 'bad_age' FROM train_records
  WHERE age IS NOT NULL AND age <> '> 89' AND NOT regexp_matches({_TRIM.format(x='age')}, '^[0-9]+$')
UNION ALL SELECT row_id, 'bad_chart_value' FROM train_records
  WHERE nursingchartvalue IS NOT NULL AND NOT regexp_matches({_TRIM.format(x='nursingchartvalue')}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
    AND NOT COALESCE(nursingchartvalue = 'Unable to score due to medication' AND nursingchartcelltypevalname = 'GCS Total', false)
"""

SCORE_CSV_WRITE_SQL = "SELECT patientunitstayid, hospitaldischargestatus FROM submission_template"
