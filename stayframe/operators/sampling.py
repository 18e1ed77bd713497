"""Reproducible, exact splits and folds keyed by a seeded hash.

Membership depends only on the seed and the key: never on row order,
repeats or partitioning. Exact sizes need a global rank in hash order; a
single global window would put every row in one task, so the rank is built
in two levels: rows are bucketed by the leading hex digits of the hash
(which keeps hash order), a tiny table of bucket counts gives each bucket's
starting rank, and ranks inside a bucket come from a window over that
bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stayframe import preset

BUCKET_HEX_DIGITS = 3  # 4096 buckets


def hash_hex(seed: int, key: str, salt: str = "") -> Column:
    """md5 of '<seed>:<salt><key>' as hex text."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}"), F.col(key).cast("string")))


def hash_order(seed: int, key: str, salt: str = "") -> Column:
    """A 60-bit integer from the seeded hash, for ordering."""
    return F.conv(F.substring(hash_hex(seed, key, salt), 1, 15), 16, 10).cast("long")


def global_hash_rank(
    df: DataFrame, key: str, seed: int, salt: str = "", partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``_rank`` (1-based rank in hash order, ties by key) and ``_n``
    (group size) within ``partition_cols``. Keys must be distinct."""
    parts = list(partition_cols)
    hx = hash_hex(seed, key, salt)
    rows = df.withColumns(
        {
            "_h": F.conv(F.substring(hx, 1, 15), 16, 10).cast("long"),
            "_bucket": F.conv(F.substring(hx, 1, BUCKET_HEX_DIGITS), 16, 10).cast("int"),
        }
    )
    counts = rows.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_all = Window.partitionBy(*parts) if parts else Window.partitionBy()
    before = w_all.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *parts,
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_start"),
        F.sum("_bn").over(w_all).alias("_n"),
    )
    inner = Window.partitionBy(*parts, "_bucket").orderBy("_h", key)
    ranked = rows.withColumn("_in", F.row_number().over(inner))
    # The bucket table has at most 4096 rows per partition value.
    joined = ranked.join(F.broadcast(starts), [*parts, "_bucket"])
    return joined.withColumn("_rank", F.col("_start") + F.col("_in")).drop("_h", "_bucket", "_in", "_start")


def train_test_split(stays: DataFrame, key: str = preset.STAY, seed: int = preset.SEED,
                     train_share: float = preset.TRAIN_SHARE) -> DataFrame:
    """Add ``split``: 'train' for exactly floor(share * n) keys, else 'test'."""
    ranked = global_hash_rank(stays, key, seed)
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, "train").otherwise("test")).drop("_rank", "_n")


def stratified_folds(stays: DataFrame, key: str = preset.STAY, label: str = "label", seed: int = preset.SEED,
                     n_folds: int = preset.N_FOLDS) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1: within each label, the hash rank modulo
    the fold count, so fold sizes per label differ by at most one."""
    ranked = global_hash_rank(stays, key, seed, salt="fold:", partition_cols=[label])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % n_folds).cast("int")).drop("_rank", "_n")
