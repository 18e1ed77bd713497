"""Packing of training examples into sequences of a fixed length.

Vector bin packing: every sequence has limits on tokens, on segments and on
tokens that bear loss, and every waiting example has demands in the same three
dimensions. The example whose demands have the largest dot product with what
the sequence has left goes in next, so that a dimension that runs short weighs
against the examples that need much of it. Once no waiting example fits whole,
the best one is cut to fill the sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import Rows, documents, map_texts
from stayframe.llm.word_pieces import codec

#: Examples that wait for a place at a time.
WAITING = 256
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Example:
    """What is left to place of one example: its ``ids`` as bytes from ``start``
    to ``end``, of which the first ``silent`` tokens bear no loss."""

    def __init__(self, key, ids: bytes, silent: int = 0, start: int = 0, end: int | None = None):
        self.key, self.ids, self.silent, self.start = key, ids, silent, start
        self.end = len(ids) // 4 if end is None else end

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length``."""
        return min(length, max(0, self.start + length - self.silent))

    def demands(self) -> tuple[int, int, int]:
        left = self.end - self.start
        return left, 1, self.loss(left)

    def take(self, length: int) -> Example:
        """The next ``length`` tokens as an example of their own."""
        start, self.start = self.start, self.start + length
        return Example(self.key, self.ids, self.silent, start, self.start)

    def piece(self) -> tuple:
        crc = zlib.crc32(self.ids[4 * self.start : 4 * self.end])
        return self.key, self.start, self.end - self.start, crc, len(self.ids) // 4


def place(examples: Iterable[Example], limits: Limits) -> Iterator[list[Example]]:
    """Sequences of examples or parts of them. At most ``WAITING`` examples are
    held, and what one sequence gave back.

    An example that needs more than a whole sequence counts as one that fills
    it, so it opens sequences rather than being spread over gaps. A sequence that
    can't be filled, because another limit is reached or nothing is left, ends at
    a power of two, which needs no padding; the rest waits for the next one.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    source, waiting, returned = iter(examples), [], []
    demands = np.zeros((WAITING, 3))
    while True:
        room, sequence = most.copy(), []
        while room.min() >= 1:
            while len(waiting) < WAITING and (example := returned.pop() if returned else next(source, None)):
                demands[len(waiting)] = np.minimum(example.demands(), most)
                waiting.append(example)
            if not waiting:
                break
            need = demands[: len(waiting)]
            value = (need / most) @ (room / most)
            fits = (need <= room).all(axis=1)
            best = int(np.argmax(np.where(fits, value, -1) if fits.any() else value))
            example = waiting[best]
            silent = max(0, example.silent - example.start)
            length = int(min(room[0], example.end - example.start, silent + room[2]))
            room -= length, 1, example.loss(length)
            sequence.append(example.take(length))
            if example.start < example.end:
                demands[best] = np.minimum(example.demands(), most)
            else:
                waiting[best], demands[best] = waiting[-1], demands[len(waiting) - 1]
                waiting.pop()
        if not sequence:
            return
        if room[0] >= 1:
            returned += cut_to_power_of_two(sequence)
        yield sequence


def cut_to_power_of_two(sequence: list[Example]) -> list[Example]:
    """Shortens ``sequence`` to the greatest power of two; returns what it loses."""
    total = sum(part.end - part.start for part in sequence)
    over, rest = total - (1 << total.bit_length() >> 1), []
    while over:
        part = sequence.pop()
        if (length := part.end - part.start) > over:
            sequence.append(part.take(length - over))
        over -= min(over, length)
        rest.append(part)
    return rest


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    prompt_column: str | None = None,
) -> DataFrame:
    """Places all of ``docs`` (``doc_id``, ``text``) in sequences, a row for
    each piece: which tokens of which document, and where they lie.

    A document is the ids of its text and ``end_id``; a null text is empty.
    With ``prompt_column``, the prompt's ids come first and bear no loss.
    Repeated rows are packed each. Every task packs the rows it reads, without
    a shuffle, and numbers its sequences in a range of its own, so that a task
    that runs again gives the same rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    named = docs.select(F.col("doc_id"), F.coalesce(prompt, F.lit("")).alias("prompt"), F.col("text"))

    def examples(chunks: Iterator[Rows]) -> Iterator[Example]:
        own = codec(tokenizer)
        for rows in chunks:
            prompts = own.encode([r[1] for r in rows]) if prompt_column else [b""] * len(rows)
            for (key, *_), before, ids in zip(rows, prompts, own.encode([r[-1] for r in rows]), strict=True):
                yield Example(key, before + ids + end, len(before) // 4)

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        number, out = TaskContext.get().partitionId() << 40, []
        for sequence in place(examples(chunks), limits):
            at = 0
            for part in sequence:
                out.append((*part.piece(), number, at))
                at += part.end - part.start
            number += 1
            if len(out) > 20_000:
                yield out
                out = []
        yield out

    return map_texts(named, ["doc_id", "prompt", "text"], work, PIECES)


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` in sequences of 2048 tokens of the word-end vocabulary in the
    folder that TOKENIZER_DIR names, each document closed by id 1."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents for pre-training: where each token of each document
    lies, with nearly no padding."""
    return pack_texts(documents(spark, data_dir))
