"""Running per-stay activity over a streamed log: record counts, late
lab and chart records, and the greatest offset.

Two keyed tables hold the state. ``groups`` keeps, per (stay, family,
measure), the greatest offset seen, the value before the last batch that
changed it, and that batch's id. ``stays`` keeps the running counts and the
id of the last batch applied. A batch is applied to a row only when the row
has not seen that batch yet, and late detection reads the value from before
the batch, so a batch replayed after a failure is neither lost nor counted
twice. Within a batch, late rows are found with the chunked running maximum
of ``profiling.flag_late_rows``, so no window holds more than one chunk of a
group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.latest import measure_rows
from stayframe.operators.profiling import flag_late_rows
from stayframe.session import fresh_path
from stayframe.sources.tables import table_path
from stayframe.sources.keyed_table import KeyedTable, Merge
from stayframe.streaming.source import record_stream, run_available

GROUP_KEYS = [preset.STAY, "family", "measure"]


def _apply_once(combine: Callable[[Column, Column], dict[str, Column]]) -> Merge:
    """Merge rule: an old row already holding the batch stays as it is;
    otherwise the batch's row is combined with the old one."""

    def merge(payload: Sequence[str]) -> Column:
        fields = [c for c in payload if c != "is_update"]
        old = F.max(F.when(~F.col("is_update"), F.struct(*fields)))
        new = F.max(F.when(F.col("is_update"), F.struct(*fields)))
        combined = combine(old, new)
        keep_old = old.isNotNull() & (new.isNull() | (old["last_batch"] >= new["last_batch"]))
        out = [
            F.when(keep_old, old[c]).when(old.isNull(), new[c]).otherwise(combined.get(c, new[c])).alias(c)
            for c in fields
        ]
        return F.struct(*out, F.lit(False).alias("is_update"))

    return merge


GROUP_MERGE = _apply_once(
    lambda old, new: {
        "max_offset": F.greatest(old["max_offset"], new["max_offset"]),
        "prev_max": old["max_offset"],
    }
)
STAY_MERGE = _apply_once(
    lambda old, new: {
        "n_rows": old["n_rows"] + new["n_rows"],
        "n_late": old["n_late"] + new["n_late"],
        "max_offset": F.greatest(old["max_offset"], new["max_offset"]),
    }
)


def apply_batch(groups: KeyedTable, stays: KeyedTable, rows: DataFrame, batch_id: int, chunk: int = 1 << 16) -> None:
    b = F.lit(batch_id).cast("long")
    m = measure_rows(rows, ("lab", "chart")).where(F.col(preset.OFFSET).isNotNull()).persist()
    try:
        prior = None
        if groups.exists():
            g = groups.read()
            prior = g.select(
                *GROUP_KEYS,
                F.when(F.col("last_batch") == b, F.col("prev_max")).otherwise(F.col("max_offset")).alias("prior_max"),
            )
        flagged = flag_late_rows(m, GROUP_KEYS, preset.ROW_ID, preset.OFFSET, chunk, prior)
        late = flagged.where("late").groupBy(preset.STAY).agg(F.countDistinct(preset.ROW_ID).alias("n_late"))
        counts = rows.where(F.col(preset.STAY).isNotNull()).groupBy(preset.STAY).agg(
            F.count(F.lit(1)).alias("n_rows"), F.max(preset.OFFSET).alias("max_offset")
        )
        stay_rows = counts.join(late, preset.STAY, "left").select(
            preset.STAY,
            "n_rows",
            F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
            "max_offset",
            b.alias("last_batch"),
            F.lit(True).alias("is_update"),
        )
        group_rows = m.groupBy(*GROUP_KEYS).agg(F.max(preset.OFFSET).alias("max_offset")).select(
            *GROUP_KEYS, "max_offset", F.lit(None).cast("double").alias("prev_max"), b.alias("last_batch"),
            F.lit(True).alias("is_update"),
        )
        stays.upsert(stay_rows, STAY_MERGE)
        groups.upsert(group_rows, GROUP_MERGE)
    finally:
        m.unpersist()


def run_stay_activity_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                             glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    groups = KeyedTable(spark, f"{state_dir}/groups", GROUP_KEYS)
    stays = KeyedTable(spark, f"{state_dir}/stays", [preset.STAY])
    stream = record_stream(spark, source_dir, glob, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: apply_batch(groups, stays, df, batch_id), checkpoint)
    return stays.read().select(preset.STAY, "n_rows", "n_late", "max_offset")


def stay_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log streamed into running per-stay activity."""
    base = fresh_path(spark, "activity-stream")
    return run_stay_activity_stream(spark, table_path(data_dir, "train_records"), f"{base}/state", f"{base}/checkpoint")


def stay_activity(records: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """The same figures computed in one batch over the whole log."""
    m = measure_rows(records, ("lab", "chart")).where(F.col(preset.OFFSET).isNotNull())
    flagged = flag_late_rows(m, GROUP_KEYS, preset.ROW_ID, preset.OFFSET, chunk)
    late = flagged.where("late").groupBy(preset.STAY).agg(F.countDistinct(preset.ROW_ID).alias("n_late"))
    counts = records.where(F.col(preset.STAY).isNotNull()).groupBy(preset.STAY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(preset.OFFSET).alias("max_offset")
    )
    return counts.join(late, preset.STAY, "left").select(
        preset.STAY, "n_rows", F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"), "max_offset"
    )
