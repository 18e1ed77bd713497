"""The 54-feature layout: demographic spine, joined blocks, labels, scaling.

Shuffles: one aggregation for all capillary, lab and chart blocks (keyed by
stay), one for the labels (keyed by stay), and the joins of both onto the
demographic spine on the same key. Adaptive execution broadcasts a side only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.as_of import latest_as_of
from stayframe.operators.blocks import (
    CAPILLARY_COLUMNS,
    LAB_COLUMNS,
    all_blocks,
    all_specs,
    block_features,
    chart_columns,
)
from stayframe.operators.demographics import DEMOGRAPHIC_NUMBERS, INDICATOR_COLUMNS, clean_demographics, zero_filled_numbers
from stayframe.operators.scaling import ScalerStats, apply_scaler, fit_scaler
from stayframe.session import materialize

BLOCK_COLUMNS = CAPILLARY_COLUMNS + LAB_COLUMNS + chart_columns()


def _zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in cols}
    )


def stay_labels(outcomes: DataFrame) -> DataFrame:
    """One row per stay id of the outcome table with its resolved label.

    ``label`` is the status when all non-null statuses agree, else null;
    ``conflicting`` marks two differing non-null statuses.
    """
    s = F.col(preset.LABEL)
    return (
        outcomes.where(F.col(preset.STAY).isNotNull())
        .groupBy(preset.STAY)
        .agg(
            F.count(F.lit(1)).alias("n_labels"),
            F.count(F.when(s.isNull(), 1)).alias("n_null_labels"),
            F.min(s).alias("_lo"),
            F.max(s).alias("_hi"),
        )
        .select(
            preset.STAY,
            "n_labels",
            "n_null_labels",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).cast("int").alias("label"),
            F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("conflicting"),
        )
    )


def labelled_stays(outcomes: DataFrame) -> DataFrame:
    """Stays with a non-null, non-conflicting status: (stay, label)."""
    return stay_labels(outcomes).where(F.col("label").isNotNull()).select(preset.STAY, "label")


def spine_with_blocks(records: DataFrame, blocks: DataFrame, block_cols: list[str]) -> DataFrame:
    """Demographic rows left-joined to per-stay blocks; absent blocks are 0."""
    spine = zero_filled_numbers(clean_demographics(records))
    return _zero_fill(spine.join(blocks, preset.STAY, "left"), block_cols)


def demographic_spine_join(records: DataFrame) -> DataFrame:
    """Demographic rows with the capillary and lab blocks, absent ones 0."""
    blocks = all_blocks(records, charts=False)
    out = spine_with_blocks(records, blocks, CAPILLARY_COLUMNS + LAB_COLUMNS)
    return out.select(preset.ROW_ID, preset.STAY, *CAPILLARY_COLUMNS, *LAB_COLUMNS)


def unscaled_features(records: DataFrame) -> DataFrame:
    """row_id, stay and the 54 layout features before scaling."""
    return layout_features(clean_demographics(records), all_blocks(records))


def layout_features(demographics: DataFrame, blocks: DataFrame) -> DataFrame:
    """The same from cleaned demographic rows and the blocks of their stays."""
    out = _zero_fill(zero_filled_numbers(demographics).join(blocks, preset.STAY, "left"), BLOCK_COLUMNS)
    casts = {c: F.col(c).cast("int") for c in preset.UNSCALED_FEATURES}
    casts.update({c: F.col(c).cast("double") for c in preset.SCALED_FEATURES})
    return out.withColumns(casts).select(preset.ROW_ID, preset.STAY, *preset.FEATURES)


def prediction_time_features(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """The 54 unscaled features of each prediction and demographic row of its
    stay, from readings up to the prediction's offset only.

    ``predictions`` has ``prediction_id``, the stay and ``prediction_offset``.
    Predictions without an offset or without a demographic row give no row.
    """
    due = predictions.where(F.col("prediction_offset").isNotNull()).select("prediction_id", preset.STAY, "prediction_offset")
    moments = due.select(preset.STAY, F.col("prediction_offset").alias(preset.OFFSET))
    known = latest_as_of(records, moments, all_specs()).select(
        preset.STAY, F.col(preset.OFFSET).alias("prediction_offset"), *block_features()
    )
    spine = zero_filled_numbers(clean_demographics(records)).withColumn("age", F.col("age").cast("int"))
    return due.join(known, [preset.STAY, "prediction_offset"]).join(spine, preset.STAY).select(
        "prediction_id", preset.ROW_ID, preset.STAY, "prediction_offset", *DEMOGRAPHIC_NUMBERS, *INDICATOR_COLUMNS, *BLOCK_COLUMNS
    )


@dataclass(frozen=True)
class FeatureState:
    """What the features learn from training data: the scaler statistics.

    The vocabularies are the preset's, so the column set never depends on the
    categories a batch happens to contain.
    """

    scaler: ScalerStats

    @classmethod
    def fit(cls, unscaled: DataFrame) -> "FeatureState":
        return cls(fit_scaler(unscaled, preset.SCALED_FEATURES))

    def transform(self, unscaled: DataFrame) -> DataFrame:
        return apply_scaler(unscaled, self.scaler)


def with_labels(features: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Attach the resolved label of each row's stay (null when unknown)."""
    if outcomes is None:
        return features.withColumn("label", F.lit(None).cast("int"))
    return features.join(labelled_stays(outcomes), preset.STAY, "left")


def feature_table(records: DataFrame, outcomes: DataFrame | None, state: FeatureState | None = None) -> DataFrame:
    """One 54-feature row per demographic row, with the stay's label.

    Without a given state the scaler is fitted on these same rows; pass the
    training state to prepare a scoring log.
    """
    unscaled = unscaled_features(records)
    if state is None:
        unscaled = materialize(unscaled)
        state = FeatureState.fit(unscaled)
    scaled = state.transform(unscaled)
    return with_labels(scaled, outcomes).select(preset.ROW_ID, preset.STAY, "label", *preset.FEATURES)
