"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit for each bit of the shingles' hashes, set where most of
them have it. To find all fingerprints within ``r`` differing bits, every bit
position gets a vector of r + 1 bits, and each of the 2^(r+1) - 1 non-zero
vectors v makes a mask of the positions whose vector has an odd overlap with v.
The vectors of r differing positions never span the whole space, so some mask
leaves all of them out: there the pair agrees. No pair is missed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayframe.llm.batches import Rows, documents, map_texts
from stayframe.llm.columns import quoted
from stayframe.llm.components import connected
from stayframe.session import materialize

SEED = 42
#: From this many fingerprints in a bucket on, links form a tree.
LARGE = 32


def fingerprint(text: str, shingle: int) -> int:
    """64 bits of the text's word shingles as a signed integer. A-Z are
    lowered; a shorter text is one shingle; one without words gives zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def masks(radius: int) -> list[int]:
    """One mask for each non-zero vector, as signed 64-bit integers."""
    size = 1 << (radius + 1)
    found = (sum(1 << i for i in range(64) if (i % size & v).bit_count() % 2) for v in range(1, size))
    return [m - (m >> 63 << 64) for m in found]


def tree(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join what lies within ``radius`` of each other, directly or
    by way of others, without listing every pair."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            new = left[near].tolist()
            a += [at] * len(new)
            b += new
            reached += new
            left = left[~near]
    return a, b


def links_in(key: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of linked fingerprints among rows sorted by bucket ``key``."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(key)]]))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, size in zip(starts[sizes > LARGE].tolist(), sizes[sizes > LARGE].tolist()):
        for side, rows in zip((a, b), tree(prints[start : start + size], radius)):
            side.append(np.array(rows, np.int64) + start)
    ends = np.repeat(np.where(sizes > LARGE, 0, starts + sizes), sizes)
    rows = np.arange(len(key))
    for shift in range(1, LARGE):
        rows = rows[rows + shift < ends[rows]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + shift]) <= radius]
        a.append(near)
        b.append(near + shift)
    return np.concatenate(a), np.concatenate(b)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of different fingerprints
    (``fingerprint``, ``node``) that differ in at most ``radius`` bits. A
    fingerprint meets only those that agree with it on a mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), np.int64)
        for batch in batches:
            kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = (kept[:2] == kept[:2, -1:]).all(axis=0)
            yield linked(kept[:, ~last])
            kept = kept[:, last]
        yield linked(kept)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        bucket = np.cumsum(np.concatenate([[0], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])) if rows.size else rows[0]
        a, b = links_in(bucket, rows[2].view(np.uint64), radius) if rows.size else (bucket, bucket)
        return pa.RecordBatch.from_arrays([pa.array(rows[3][a]), pa.array(rows[3][b])], names=["a", "b"])

    buckets = F.array(*(
        F.struct(F.lit(i).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks(radius))
    ))
    return (
        prints.select(F.inline(buckets), "fingerprint", "node")
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the
    smallest id reachable over fingerprints within ``radius`` bits.

    A null text is empty. Rows with one id count as one document. Documents
    without an id join the class of their exact fingerprint, if it has one.
    """

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        for rows in chunks:
            yield [(doc, fingerprint(text, shingle)) for doc, text in rows]

    prints = materialize(map_texts(docs, ["doc_id", "text"], work, "doc_id long, fingerprint long"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    repeated = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("a <> b")
    same_id = prints.join(repeated.select("doc_id"), "doc_id").join(nodes, "fingerprint").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    classes = connected(near_links(nodes.filter("node is not null"), radius).union(same_id))
    named = nodes.join(classes, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``docs`` with one row for each class of near-duplicates: the one with
    the smallest id, and of rows that share it the one with the smallest text.
    Rows without an id stay."""
    first = near_duplicates(docs.filter("doc_id is not null"), shingle, radius).filter("doc_id = component_id")
    kept = docs.join(first.select("doc_id"), "doc_id", "left_semi").select(F.struct(*quoted(docs)).alias("row"))
    rank = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.text"))
    kept = kept.withColumn("rank", rank).filter("rank = 1").select("row.*")
    return kept.union(docs.filter("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents by near-equal sets of three-word shingles."""
    return near_duplicates(documents(spark, data_dir), shingle=3, radius=3)
