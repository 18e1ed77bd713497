"""Alignment of two tokenizers over a corpus by inverted bitmaps of token pairs.

Two tokenizers cut the same bytes differently. A token of the first is linked to
a token of the second where they share a byte. How many documents hold a pair
linked tells how well the two tokens match.

Documents are taken in blocks. For each pair, a block has a compressed bitmap of
the documents that hold it, and bit planes of how often they hold it beyond
once. Blocks share no documents, so a pair's bitmaps are merged side by side and
their bits add up. The bitmaps are also the postings by which a pair's counts
return to its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from stayframe.llm.batches import documents, in_chunks
from stayframe.llm.piece_ids import PieceIds, byte_symbols
from stayframe.llm.pre_tokens import pre_tokens
from stayframe.session import fresh_path

#: Runs of spaces with what follows them, and line breaks: no piece of a
#: vocabulary with word starts reaches across.
FRAGMENTS = re.compile(r" *[^ \n]+| +|\n")
#: A document's place in its block is stored in 16 bits.
BLOCK_ROWS = 1 << 16
#: Texts that lie in pieces at the same time.
SLICE = 50
#: Distinct pieces that a worker remembers for each tokenizer.
MEMORY = 150_000

BLOCKS = (
    "block long, a int, b int, plane int, dense boolean, docs binary,"
    " place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)


@dataclass
class Vocabulary:
    """One of the two tokenizers: ids of texts, and each token's length in bytes."""

    pieces: PieceIds
    cut: callable
    lengths: np.ndarray

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        slices = (texts[at : at + SLICE] for at in range(0, len(texts), SLICE))
        found = (ids for part in slices for ids in self.pieces.encode([self.cut(t) for t in part]))
        return [np.frombuffer(ids, "<u4").astype(np.int32) for ids in found]


def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE file; added tokens written out in a text are plain text."""
    tokenizer, symbols = Tokenizer.from_file(path), byte_symbols()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int32)
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token.encode()) if token in added else sum(c in symbols for c in token)

    def encode(new: list[str]) -> Iterable[list[int]]:
        return (e.ids for e in tokenizer.encode_batch(new, add_special_tokens=False))

    return Vocabulary(PieceIds(encode, MEMORY), pre_tokens, lengths)


def word_start_pieces(path: str) -> Vocabulary:
    """A sentencepiece BPE model whose pieces mark a word's start by U+2581.
    What doesn't come back byte by byte is encoded as the unknown token, 0."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    if any(re.search("[^▁]▁|.\n|\n.", p.piece) for p in proto.pieces):
        raise ValueError(f"{path}: a piece reaches across a space or line break")
    proto.normalizer_spec.add_dummy_prefix = False  # texts come with their first space
    model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    raw = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in proto.pieces]

    # All pieces are turned back at once, with a byte between them that no text holds.
    between, codes = b"\xff", [*raw, b"\xff"]

    def encode(new: list[str]) -> Iterable[list[int]]:
        found = model.encode(new, num_threads=1)
        back = b"".join(map(codes.__getitem__, chain.from_iterable(chain(ids, (len(raw),)) for ids in found)))
        return (ids if own == piece.encode() else [0] for piece, ids, own in zip(new, found, back.split(between)))

    return Vocabulary(PieceIds(encode, MEMORY), FRAGMENTS.findall, np.array([len(r) for r in raw], np.int32))


@lru_cache(maxsize=1)
def vocabularies(first: str, second: str) -> tuple[Vocabulary, Vocabulary]:
    """Both tokenizers, built once per worker. A task has one core, where more
    threads only cost time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return byte_level(first), word_start_pieces(second)


def joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *parts])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


def before(flags: np.ndarray) -> np.ndarray:
    """How many of the flags before each one are set."""
    return np.cumsum(flags, dtype=np.int32) - flags


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in order, each once, and how often each occurs."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


@lru_cache(maxsize=1)
def written(ids: int) -> list[str]:
    """Each id below ``ids`` as text before a comma, a bar and a semicolon."""
    return [f"{i}{mark}" for i in range(ids) for mark in ",|;"]


def digests(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, until: np.ndarray, words: list[str]) -> list[str]:
    """SHA-256 of each document's groups as text: ids of the first tokenizer,
    a bar, ids of the second, and a semicolon between groups. ``until`` holds the
    number of groups up to each document's end."""
    stream = np.empty(len(a) + len(b), np.int32)
    last_a, last_b = (np.append(g[1:] != g[:-1], np.ones(min(len(g), 1), bool)) for g in (group_a, group_b))
    upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    stream[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = 3 * a + last_a
    stream[np.arange(len(b)) + upto_a[group_b]] = 3 * b + 2 * last_b
    ends = (np.searchsorted(group_a, until) + np.searchsorted(group_b, until)).tolist()
    texts = ("".join(map(words.__getitem__, stream[s:e].tolist())) for s, e in zip([0, *ends], ends))
    return [hashlib.sha256(t[:-1].encode()).hexdigest() if t else "" for t in texts]


def bitmaps(pair: np.ndarray, place: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, bool, pa.Array]]:
    """Compressed bitmaps of documents (``place``, ascending in each pair) for
    sorted pairs: the places themselves, or all of the block's bits if shorter."""
    if not len(pair):
        return
    starts = run_starts(pair)
    sizes, width = np.diff(starts, append=len(pair)), -(-rows // 8)
    dense = 2 * sizes > width
    for flag in (False, True):
        chosen = dense == flag
        inside = np.repeat(chosen, sizes)
        if flag:
            bits = np.zeros((chosen.sum(), 8 * width), bool)
            bits[np.repeat(np.arange(len(bits)), sizes[chosen]), place[inside]] = True
            data, lengths = np.packbits(bits, axis=1), np.full(len(bits), width)
        else:
            data, lengths = place[inside].astype("<u2"), 2 * sizes[chosen]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
        yield pair[starts[chosen]], flag, column


def aligned_block(ids: list, texts: list[str], first: Vocabulary, second: Vocabulary) -> Iterator[dict]:
    """Columns of one block: a row for each document, then the pairs' bitmaps."""
    whole = [" " + t if t else "" for t in texts]
    tokens_a, tokens_b = first.encode(whole), second.encode(whole)
    for i, found in enumerate(tokens_b):
        if (found == 0).any():
            tokens_a[i] = tokens_b[i] = found[:0]
    a, b = joined(tokens_a), joined(tokens_b)
    ends_a, ends_b = np.cumsum(first.lengths[a], dtype=np.int32), np.cumsum(second.lengths[b], dtype=np.int32)
    n_a, n_b = np.array([len(t) for t in tokens_a]), np.array([len(t) for t in tokens_b])
    doc_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
    # Between two neighbouring cuts lies one token of each side: a link.
    cut_a, cut_b = np.zeros((2, 1 + doc_ends.max(initial=0)), bool)
    cut_a[ends_a], cut_b[ends_b] = True, True
    cuts = np.flatnonzero(cut_a | cut_b)
    at_a, at_b = before(cut_a[cuts]), before(cut_b[cuts])
    shared = np.flatnonzero(cut_a & cut_b)
    group_a, group_b = before(cut_b[ends_a]), before(cut_a[ends_b])
    until = np.searchsorted(shared, doc_ends, "right")
    n_links = np.diff(np.searchsorted(cuts, doc_ends, "right"), prepend=0)
    place = np.repeat(np.arange(len(texts)), n_links)
    yield {
        "place": np.arange(len(texts)), "doc_id": ids, "n_a": n_a, "n_b": n_b,
        "n_groups": np.diff(until, prepend=0), "n_links": n_links,
        "groups_sha256": digests(a, b, group_a, group_b, until, written(max(len(first.lengths), len(second.lengths)))),
    }
    pair = a[at_a].astype(np.int64) * len(second.lengths) + b[at_b]
    del cuts, at_a, at_b, shared, ends_a, ends_b, cut_a, cut_b, group_a, group_b
    held, times = distinct(pair * len(texts) + place)
    pair, place, beyond = held // len(texts), held % len(texts), times - 1
    for plane in range(1 + int(beyond.max(initial=0)).bit_length()):
        chosen = beyond >> (plane - 1) & 1 == 1 if plane else np.ones(len(pair), bool)
        for found, dense, column in bitmaps(pair[chosen], place[chosen], len(texts)):
            yield {
                "a": found // len(second.lengths), "b": found % len(second.lengths), "docs": column,
                "plane": np.full(len(found), plane), "dense": np.full(len(found), dense),
            }


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Writes the documents' rows and the pairs' bitmaps to the shared folder, so
    that both come from one pass, and returns them as one table; rows of
    documents have no ``plane``."""
    arrow = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows in in_chunks(batches):
            for at in range(0, len(rows), BLOCK_ROWS):
                ids, texts = zip(*rows[at : at + BLOCK_ROWS])
                for columns in aligned_block(ids, texts, *vocabularies(first, second)):
                    n = len(next(iter(columns.values())))
                    columns["block"] = np.full(n, block)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow
                    )
                block += 1

    path = fresh_path(docs.sparkSession, "alignment")
    docs.select("doc_id", "text").mapInArrow(run, BLOCKS).write.parquet(path)
    return docs.sparkSession.read.schema(BLOCKS).parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair ``a``, ``b``: ``documents`` that hold it, and its
    ``links`` in all of them."""
    bits = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    return blocks.filter("plane is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, bits)).alias("documents"), F.sum(bits * weight).alias("links")
    )


def returned(postings: DataFrame) -> DataFrame:
    """Sums of the pairs' scores for each document, by ``block`` and ``place``."""
    schema = "block long, place int, n_best long, count_sum long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            starts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(blocks)]):
                if blocks[start] != block:
                    if block is not None:
                        yield summed(block, sums)
                    block, sums = blocks[start], np.zeros((2, BLOCK_ROWS), np.int64)
                add(sums, batch.slice(start, end - start))
        if block is not None:
            yield summed(block, sums)

    def add(sums: np.ndarray, rows: pa.RecordBatch) -> None:
        weight = np.maximum(1, 1 << np.maximum(0, rows["plane"].to_numpy().astype(np.int64) - 1))
        scores = np.stack([weight * rows["best"].to_numpy(zero_copy_only=False), weight * rows["documents"].to_numpy()])
        dense = rows["dense"].to_numpy(zero_copy_only=False)
        for flag in (False, True):
            docs = rows["docs"].filter(pa.array(dense == flag)).to_pylist()
            places = np.frombuffer(b"".join(docs), np.uint8 if flag else "<u2")
            sizes = np.fromiter(map(len, docs), np.int64, len(docs)) // (1 if flag else 2)
            each = np.repeat(scores[:, dense == flag], sizes, axis=1)
            if flag:
                first = 8 * (np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
                held = np.flatnonzero(np.unpackbits(places))
                places, each = first[held // 8] + held % 8, each[:, held // 8]
            for row, values in zip(sums, each):
                np.add.at(row, places, values)

    def summed(block: int, sums: np.ndarray) -> pa.RecordBatch:
        places = np.flatnonzero(sums[1])
        columns = [np.full(len(places), block), places, *sums[:, places]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return postings.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def document_alignment(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of ``first`` (a byte-level BPE file) and ``second`` (a
    sentencepiece model) match in each document, read with a space before it.

    ``n_a``, ``n_b``: tokens of each; ``n_groups``: the parts between bytes where
    tokens of both end; ``n_links``: linked occurrences; ``n_best``: links whose
    pair is in as many documents as any pair of its first token; ``count_sum``:
    documents of the linked pairs, added over links; ``groups_sha256``: digest of
    the groups.

    Null and empty texts, and texts that the tokens don't give back, have no
    tokens: zeros and an empty digest. Each row counts as a document, repeated
    rows and ids too.
    """
    blocks = align(docs, first, second)
    counts = pair_counts(blocks)
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    scores = counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))
    postings = blocks.filter("plane is not null").select("block", "a", "b", "plane", "dense", "docs").join(scores, ["a", "b"])
    sums = returned(postings.select("block", "plane", "dense", "docs", "documents", "best"))
    own = blocks.filter("plane is null").join(sums, ["block", "place"], "left")
    zero = F.lit(0).cast("long")
    return own.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligns the byte-level and the piece vocabulary in the folder that
    TOKENIZER_DIR names over all documents, to carry knowledge between models."""
    folder = os.environ["TOKENIZER_DIR"]
    return document_alignment(
        documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
