"""What a fitted classifier loses when the values of a feature are shuffled.

Rows are ranked once in a random order. For each feature, every row takes the
value of the row a random distance further on in that order, the last ones going
on from the first: each value is used exactly once, and neither the order of rows
nor their partitions matter. All features are measured in one pass.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators import metrics
from stayframe.operators.calibration import PlattScaler
from stayframe.operators.kernel import KernelModel, features_matrix
from stayframe.operators.sampling import global_hash_rank


def shuffled_features(rows: DataFrame, names: list[str], key: str, seed: int) -> DataFrame:
    """``rows`` with ``shuffled``: for each named feature, another row's value.
    ``key`` must be distinct."""
    ranked = global_hash_rank(rows, key, seed, "shuffle:")
    moves = []
    for i, name in enumerate(names):
        ahead = int(hashlib.md5(f"{seed}:{name}".encode()).hexdigest()[:12], 16)
        ahead = 1 + F.lit(ahead) % F.greatest(F.col("_n") - 1, F.lit(1))
        moves.append(F.struct(F.pmod(F.col("_rank") - 1 - ahead, F.col("_n")).alias("to"), F.lit(i).alias("i"), F.col(name).cast("double").alias("value")))
    handed = ranked.select(F.inline(F.array(*moves))).groupBy("to").agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("new"))
    return ranked.join(handed, F.col("_rank") - 1 == F.col("to")).select(*rows.columns, F.col("new.value").alias("shuffled"))


def shuffle_losses(rows: DataFrame, model: KernelModel, platt: PlattScaler, label: str = "label",
                   key: str = preset.ROW_ID, seed: int = preset.SEED) -> DataFrame:
    """``feature`` and ``auroc_shuffled``, the exact AUROC of the calibrated model
    on scaled feature rows when only this feature is shuffled; null if the rows
    lack a class."""
    names = list(model.feature_cols)

    @F.pandas_udf("array<double>")
    def margins(new: pd.Series, *cols: pd.Series) -> pd.Series:
        return pd.Series(list(model.margins_replacing(features_matrix(cols), np.stack(new))) if len(new) else [])

    moved = shuffled_features(rows.select(key, label, *names), names, key, seed)
    each = moved.select(label, F.posexplode(margins("shuffled", *[F.col(c).cast("double") for c in names])).alias("i", "margin"))
    found = metrics.auroc(each.withColumn("probability", platt.probability(F.col("margin"))), "probability", label, ["i"])
    listed = rows.sparkSession.createDataFrame(list(enumerate(names)), "i int, feature string")
    return listed.join(found, "i", "left").select("feature", F.col("auroc").alias("auroc_shuffled"))
