"""Exact evaluation metrics as aggregations.

AUROC and ROC points need, for every distinct score, the count of negatives
(and positives) scored below it. Scores are first reduced to one row per
distinct value and group. Those rows are dealt out in score order into chunks of
about equal size; sums run inside each chunk and start from the totals of the
chunks before it. So a large group is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stayframe.session import materialize


def prefix_sums(df: DataFrame, order: str, cols: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over rows of the same group with a
    smaller ``order`` value, which must be distinct within a group. Null is a
    group of its own."""
    # Written out, because chunk limits are drawn from a sample: both uses must see the same.
    rows = materialize(df.repartitionByRange(*groups, order).withColumn("_chunk", F.spark_partition_id()))
    prior = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*groups, "_chunk").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    starts = totals.select(
        F.col("_chunk").alias("_k"), *[F.col(g).alias(f"_g_{g}") for g in groups],
        *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_s_{c}") for c in cols],
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups], F.col("_chunk") == F.col("_k"))
    inner = Window.partitionBy(*groups, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, same).select(
        *df.columns,
        *[(F.col(f"_s_{c}") + F.coalesce(F.sum(c).over(inner), F.lit(0))).alias(f"{c}_before") for c in cols],
    )


def score_counts(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score: positives and negatives at it."""
    known = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return known.groupBy(*groups, F.col(score).alias("score")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"), F.sum((F.col(label) == 0).cast("long")).alias("neg")
    )


def auroc(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUROC with ties counting half, n_pos and n_neg: one row for each
    group, or one row for all.

    AUROC = sum over scores of pos * (negatives below + neg / 2) / (P * N);
    null when a class is empty.
    """
    counts = prefix_sums(score_counts(df, score, label, groups), "score", ["neg"], groups)
    agg = counts.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    return agg.select(
        *groups,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / F.col("n_pos") / F.col("n_neg")).alias("auroc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
    )


def roc_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score t: tpr and fpr of the rule 'score >= t'."""
    counts = prefix_sums(score_counts(df, score, label), "score", ["pos", "neg"])
    totals = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("P"), F.sum((F.col(label) == 0).cast("long")).alias("N")
    )
    p = totals.select("P").scalar()
    n = totals.select("N").scalar()
    return counts.select(
        F.col("score").cast("double").alias("threshold"),
        F.when(p > 0, (p - F.col("pos_before")) / p).alias("tpr"),
        F.when(n > 0, (n - F.col("neg_before")) / n).alias("fpr"),
    )


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: accuracy, n_stays and the always-0 baseline."""
    valid = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return valid.agg(
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_stays"),
        F.avg((F.col(label) == 0).cast("double")).alias("baseline"),
    )


def confusion_counts(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """(label, prediction, n_stays) for every pair that occurs."""
    valid = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return valid.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n_stays")
    )


def probability_metrics(df: DataFrame, prob: str, label: str, eps: float = 1e-15) -> DataFrame:
    """One row: n_rows, n_pos, accuracy at 0.5, Brier score and log loss."""
    p = F.col(prob)
    y = F.col(label)
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    loss = F.when(y == 1, -F.log(clipped)).otherwise(-F.log(1 - clipped))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((y == 1).cast("long")).alias("n_pos"),
        F.avg(((p >= 0.5).cast("int") == y).cast("double")).alias("accuracy"),
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(loss).alias("log_loss"),
    )


def reliability_table(df: DataFrame, prob: str, label: str, n_bins: int = 10) -> DataFrame:
    """Per non-empty probability bin: rows, mean probability, observed rate."""
    b = F.least(F.floor(F.col(prob) * n_bins), F.lit(n_bins - 1)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(prob).alias("mean_p"),
        F.avg((F.col(label) == 1).cast("double")).alias("observed"),
    )
