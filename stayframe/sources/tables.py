"""Declared schemas and readers for the record log and its companion tables.

Tables are parquet, one per name, in a data folder: ``<folder>/<name>.parquet``.
Reading with a declared schema keeps types stable across exports and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("patientunitstayid", T.LongType()),
        T.StructField("admissionheight", T.DoubleType()),
        T.StructField("admissionweight", T.DoubleType()),
        T.StructField("age", T.StringType()),
        T.StructField("ethnicity", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("unitvisitnumber", T.DoubleType()),
        T.StructField("offset", T.DoubleType()),
        T.StructField("cellattributevalue", T.StringType()),
        T.StructField("celllabel", T.StringType()),
        T.StructField("labmeasurenamesystem", T.StringType()),
        T.StructField("labname", T.StringType()),
        T.StructField("labresult", T.DoubleType()),
        T.StructField("nursingchartcelltypevalname", T.StringType()),
        T.StructField("nursingchartvalue", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("label_row", T.LongType()),
        T.StructField("patientunitstayid", T.LongType()),
        T.StructField("hospitaldischargestatus", T.IntegerType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("patientunitstayid", T.LongType()),
        T.StructField("hospitaldischargestatus", T.DoubleType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("patientunitstayid", T.LongType()),
        T.StructField("prediction_offset", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "train_records": RECORD_LOG_SCHEMA,
    "score_records": RECORD_LOG_SCHEMA,
    "stay_outcomes": OUTCOME_SCHEMA,
    "submission_template": SCORE_SCHEMA,
    "prediction_times": PREDICTION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def train_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_records")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_records")


def stay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stay_outcomes")


def submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_template")


def prediction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_times")
