"""Hard negatives for contrastive training by a secondary sort.

A hard negative of an anchor is a row of another label that scores close to one
of the anchor's positives. Rows are sorted by anchor and falling score; a reader
that streams over them meets each positive before the negatives that it bounds,
opens a window there and hands out negatives until the window is full. It holds
a few windows, never an anchor's rows.

Anchors meet all rows block by block. So that the sort needn't move every pair,
a block passes on only its best positives of an anchor, then only the negatives
that could be among the first of a window. No row that belongs in the result is
lost: what is among the first of all rows is among the first of its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayframe.session import materialize

#: Rows of a block, anchors that meet it at once, and anchors of a partition.
BLOCK_ROWS, BLOCK_ANCHORS, PART_ANCHORS = 8192, 1024, 16_384
#: Doubles hold whole numbers up to here exactly.
EXACT = 2.0**53
LONG = 2**63 - 1

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """The first ``positives`` of each anchor, and for each of them the first
    ``negatives`` that reach ``least`` and don't exceed ``most`` per cent of its
    score. Vectors are compared in whole ``steps`` of one, rounded down, so that
    scores are exact and equal on any cluster."""

    positives: int = 5
    negatives: int = 10
    least: int = 30
    most: int = 90
    steps: int = 256

    def window(self, score: int) -> tuple[int, int]:
        """Smallest and greatest score of a negative beside a positive's."""
        return -(-self.least * score // 100), self.most * score // 100


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """One row for each ``size`` rows of a partition; columns become arrays."""
    schema = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in rows.schema)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), c) for c in part.columns]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(lists, arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(pack, schema)


def matrix(vectors: list[list[float]], steps: int) -> np.ndarray:
    """Vectors as rows, in whole steps; shorter ones end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return np.floor(steps * out)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits count as the nearest that fits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    unsure = np.outer(np.abs(a).max(axis=1, initial=0), np.abs(b).max(axis=1, initial=0)) * width >= EXACT
    with np.errstate(all="ignore"):
        found = np.where(unsure, 0, a @ b.T).astype(np.int64)
    for i, j in np.argwhere(unsure).tolist():
        exact = sum(int(x) * int(y) for x, y in zip(a[i].tolist(), b[j].tolist()))
        found[i, j] = min(max(exact, -LONG), LONG)
    return found


#: Chooses rows of a block for one anchor, given by its values in ``anchors``:
#: from whether each row has its label, and their scores, falling.
Pick = Callable[[dict, np.ndarray, np.ndarray], np.ndarray]


def best_pairs(rows: DataFrame, anchors: DataFrame, steps: int, pick: Pick) -> DataFrame:
    """``anchor``, ``score`` and ``id`` of the rows that ``pick`` chooses for each
    anchor in each block. An anchor never meets rows with its own id."""
    schema = "anchor long, score long, id long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def meet(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        order = np.argsort(block["id"], kind="stable")
        ids, labels = np.array(block["id"])[order], np.array(block["label"])[order]
        anchors = [dict(zip(block["anchors"], values)) for values in zip(*block["anchors"].values(), strict=True)]
        every = scores(matrix([a["vector"] for a in anchors], steps), matrix(block["vector"], steps)[order])
        for anchor, score in zip(anchors, every, strict=True):
            fall = np.argsort(-score, kind="stable")
            fall = fall[ids[fall] != anchor["id"]]
            chosen = fall[pick(anchor, labels[fall] == anchor["label"], score[fall])]
            yield np.full(len(chosen), anchor["id"]), score[chosen], ids[chosen]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                columns = map(np.concatenate, zip(*meet(batch.slice(at, 1).to_pylist()[0]), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    queries = in_blocks(anchors, BLOCK_ANCHORS).select(F.struct("*").alias("anchors"))
    return in_blocks(rows, BLOCK_ROWS).hint("shuffle_replicate_nl").crossJoin(queries).mapInArrow(run, schema)


def negatives_by_window(pairs: DataFrame, mining: Mining) -> DataFrame:
    """Reads ``pairs`` (``anchor``, ``score``, ``id``, ``negative``) in the order
    of their keys and gives each positive its first negatives."""
    arrow = to_arrow_schema(StructType.fromDDL(MINED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for key, score, id_, negative in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != anchor:
                    anchor, windows = key, []
                if not negative:
                    windows.append([id_, score, *mining.window(score), 0])
                    continue
                for window in windows:
                    positive, bound, least, most, rank = window
                    if least <= score <= most and rank < mining.negatives:
                        window[-1] += 1
                        found.append((anchor, positive, rank + 1, id_, bound, score))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    # Positives come before negatives of the same score, which may lie in a window of zeros.
    keys = ["anchor", F.desc("score"), "negative", "id"]
    return pairs.repartition("anchor").sortWithinPartitions(*keys).select("anchor", "score", "id", "negative").mapInArrow(run, MINED)


def mine(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """The hard negatives of all rows of ``vectors`` (``id``, ``label``,
    ``vector``) for which ``is_anchor`` holds: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows rank by inner product with the anchor, ties by smaller id. Rows with a
    null id, label or vector and those with a null or non-finite component take
    no part. A shorter vector counts as ending in zeros. Rows that repeat an id
    all count as candidates; as an anchor, an id stands for its row with the
    smallest label and vector. Anchors without positives or negatives give no row.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    first = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = materialize(first.select("id", "row.label", "row.vector"))
    parts = -(-anchors.count() // PART_ANCHORS) or 1
    rows = rows.drop("asks")

    def positives(anchor: dict, same: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.flatnonzero(same)[: mining.positives]

    def negatives(anchor: dict, same: np.ndarray, score: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(~same)
        fall, chosen = -score[others], [others[:0]]
        for bound in anchor["bounds"]:
            least, most = mining.window(bound)
            start, end = np.searchsorted(fall, -most), np.searchsorted(fall, -least, "right")
            chosen.append(others[start : min(end, start + mining.negatives)])
        return np.unique(np.concatenate(chosen))

    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    best = best_pairs(rows, anchors.repartition(parts), mining.steps, positives).withColumn("rank", rank)
    best = materialize(best.filter(F.col("rank") <= mining.positives).drop("rank"))
    bounds = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("bounds"))
    near = best_pairs(rows, anchors.join(bounds, "id").repartition(parts), mining.steps, negatives)
    return negatives_by_window(best.withColumn("negative", F.lit(False)).union(near.withColumn("negative", F.lit(True))), mining)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``. A seventh of the
    rows change to the next of the ten labels first, since those given follow
    from the vectors too well to leave any negative close by."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")
    )
    return mine(vectors, F.col("id") % 100 == 0)
