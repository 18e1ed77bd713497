"""Death probabilities kept current while the records of unseen stays stream in.

Three keyed tables hold what is known: the latest readings of each stay, its
demographic rows and their scores. A batch is merged into the first two, then only
the stays that it touches are scored again, with the saved model.

Both merges give the same tables whatever the order and size of batches, and a
batch that comes twice changes nothing. So demographic rows may arrive after
readings, and a run that broke off within a batch repeats it safely.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.blocks import all_specs, block_features, latest_blocks
from stayframe.operators.demographics import clean_demographics
from stayframe.operators.features import layout_features
from stayframe.plans.training import TrainedModel, training_run
from stayframe.session import work_path
from stayframe.sources.keyed_table import KeyedTable, greatest_of_each, keep_latest
from stayframe.sources.tables import RECORD_LOG_SCHEMA, table_path
from stayframe.streaming.source import record_stream, run_available

SCORES = f"{preset.ROW_ID} long, {preset.STAY} long, {preset.LABEL} double, batch long"


class LiveScores:
    """The tables under ``path`` and the model that scores them."""

    def __init__(self, spark: SparkSession, path: str, model: TrainedModel):
        nothing = spark.createDataFrame([], RECORD_LOG_SCHEMA)
        self.model = model
        self.readings = KeyedTable(spark, f"{path}/readings", [preset.STAY], schema=latest_blocks(nothing, all_specs()).schema)
        self.people = KeyedTable(
            spark, f"{path}/people", [preset.STAY, preset.ROW_ID], schema=clean_demographics(nothing).schema, together=[preset.STAY]
        )
        self.scores = KeyedTable(spark, f"{path}/scores", [preset.ROW_ID], schema=SCORES)

    def update(self, records: DataFrame, batch: int) -> None:
        """Merge a batch of log records and score the stays that it touches."""
        records = records.where(F.col(preset.STAY).isNotNull()).persist()
        try:
            self.readings.upsert(latest_blocks(records, all_specs()), greatest_of_each, unique_keys=True)
            self.people.upsert(clean_demographics(records), greatest_of_each)
            stays = records.select(preset.STAY).distinct()
            blocks = self.readings.read_for(stays).select(preset.STAY, *block_features())
            scored = self.model.score(layout_features(self.people.read_for(stays), blocks))
            self.scores.upsert(
                scored.select(preset.ROW_ID, preset.STAY, F.col("probability").alias(preset.LABEL), F.lit(batch).cast("long").alias("batch")),
                keep_latest(["batch"]),
            )
        finally:
            records.unpersist()

    def read(self) -> DataFrame:
        """The present score of each demographic row."""
        return self.scores.read().select(preset.ROW_ID, preset.STAY, preset.LABEL)


def run_live_scores(spark: SparkSession, source_dir: str, path: str, model: TrainedModel,
                    glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has arrived in ``source_dir`` since the last run with the same
    ``path``; returns the scores."""
    live = LiveScores(spark, path, model)
    run_available(record_stream(spark, source_dir, glob, max_files_per_trigger), live.update, f"{path}/checkpoint")
    return live.read()


def live_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring log streamed past the saved training model. Called again, it
    goes on from where it stopped."""
    model_dir = training_run(spark, data_dir).model_dir
    path = work_path(spark, "live-scores-" + hashlib.md5(f"{data_dir} {model_dir}".encode()).hexdigest()[:12])
    return run_live_scores(spark, table_path(data_dir, "score_records"), path, TrainedModel.load(spark, model_dir))
