"""Latest reading per stay and measure, kept up to date from a stream.

Each micro-batch is reduced to its own latest row per group (one
aggregation) and merged into a keyed state table with the latest-row rule.
The rule is associative and idempotent, so the final table equals the batch
computation whatever the batch sizes, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayframe import preset
from stayframe.functions import latest_key
from stayframe.operators.latest import MEASURE_COLUMNS, latest_per_measure, measure_rows
from stayframe.session import fresh_path
from stayframe.sources.tables import table_path
from stayframe.sources.keyed_table import KeyedTable, keep_latest
from stayframe.streaming.source import record_stream, run_available

STATE_KEYS = [preset.STAY, "family", "measure"]


def latest_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATE_KEYS)


def merge_latest(table: KeyedTable, rows: DataFrame) -> int:
    """Merge records (raw log rows) into the latest-reading state table; returns
    the number of groups that changed."""
    return table.upsert(latest_per_measure(measure_rows(rows)), keep_latest(latest_key), unique_keys=True)


def run_latest_measure_stream(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str,
                              glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    table = latest_state_table(spark, state_path)
    stream = record_stream(spark, source_dir, glob, max_files_per_trigger)
    run_available(stream, lambda df, _batch: merge_latest(table, df), checkpoint)
    return table.read().select(*MEASURE_COLUMNS)


def latest_measure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log streamed into the latest-reading state table."""
    base = fresh_path(spark, "latest-stream")
    return run_latest_measure_stream(spark, table_path(data_dir, "train_records"), f"{base}/state", f"{base}/checkpoint")
