"""Scoring of texts by a hashed maximum-entropy language model.

A word's chance is that of its class times its share of the class. The class
follows a softmax over features of the words before: the last one, the last two
together, and each of the two before it with what lies between skipped. Feature
names are hashed to rows of a weight table of fixed size. Frequent words are
classes of their own, others share one with the words that end alike, so that
every word has a class, seen or not.

Weights start from how frequent each class is. They are trained in rounds, each
on another part of the training texts: every task takes gradient steps on its
own copy, and the copies are averaged row by row, weighted by how often a task
met the row. Together the rounds use every training text once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import Rows, documents, map_texts
from stayframe.session import materialize

#: Words whose counts each task holds; those of all others are joined.
HEAD = 1 << 17
CLASSES, OWN_CLASS = 64, 24
FEATURE_ROWS, BLOCKS = 1 << 14, 256
#: Upper ends of the parts of the training texts that the rounds use.
ROUNDS = (0.06, 0.3, 1.0)
RATE, STEP_TOKENS = 0.25, 4096
#: Stands for the end of a text, and for what lies before its start.
END = b""


def words_of(text: str) -> list[bytes]:
    """Words between white space, A-Z lowered, then the end."""
    return [*text.encode().lower().split(), END]


@dataclass(frozen=True)
class Model:
    """Counts of the most frequent words, their classes, and the weights."""

    tokens: int
    words: int
    index: dict[bytes, int]
    log_counts: np.ndarray
    head_class: np.ndarray
    endings: dict[bytes, int]
    prior: np.ndarray
    log_sizes: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all words of the texts in turn: the place among the most frequent
        words (or -1), the class, and the rows of the four features."""
        lengths = np.array([len(t) for t in texts])
        at = np.fromiter((i for t in texts for i in map(self.index.get, t, repeat(-1))), np.int64, lengths.sum())
        kind = self.head_class[at]
        rare = np.flatnonzero(at < 0)
        if len(rare):
            flat = [w for t in texts for w in t]
            kind[rare] = [self.endings.get(flat[i][-2:], CLASSES - 1) for i in rare.tolist()]
        name = np.where(at < 0, HEAD + kind, at).astype(np.uint64)
        into = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        end = np.uint64(max(self.index.get(END, 0), 0))
        before = []
        for back in (1, 2, 3):
            moved = np.concatenate([np.full(min(back, len(name)), end), name[:-back]])
            before.append(np.where(into < back, end, moved))
        last, second, third = before
        pair = last * np.uint64(1 << 20) + second + np.uint64(1 << 50)
        features = np.stack([last, pair, second + np.uint64(1 << 51), third + np.uint64(1 << 52)])
        features *= np.uint64(0x9E3779B97F4A7C15)
        return at, kind, (features >> np.uint64(50)).astype(np.int16)

    def chances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each class's weight in the softmax, and their sum, by position."""
        sums = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            sums += self.weights.take(row, axis=0)
        np.clip(sums, -30, 30, out=sums)
        sums += self.prior
        np.exp(sums, out=sums)
        return sums, sums @ np.ones(CLASSES, np.float32)

    def log_chances(self, kind: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chance of each position's own class."""
        parts = []
        for a in range(0, len(kind), STEP_TOKENS):
            sums, total = self.chances(rows[:, a : a + STEP_TOKENS])
            parts.append(np.log(sums[np.arange(len(sums)), kind[a : a + STEP_TOKENS]] / total))
        return np.concatenate(parts).astype(float)

    def learn(self, kind: np.ndarray, rows: np.ndarray) -> None:
        """Gradient steps on positions of known class, in place."""
        for a in range(0, len(kind), STEP_TOKENS):
            part = rows[:, a : a + STEP_TOKENS]
            slope, total = self.chances(part)
            slope /= total[:, None]
            slope[np.arange(len(slope)), kind[a : a + STEP_TOKENS]] -= 1
            for row in part:
                order = np.argsort(row, kind="stable")
                in_turn = row[order]
                first = np.flatnonzero(np.concatenate([[True], in_turn[1:] != in_turn[:-1]]))
                met, times = in_turn[first], np.diff(first, append=len(row))
                self.visits[met] += times
                change = slope.take(order[first], axis=0)
                if (again := times > 1).any():  # sums take far longer than copies
                    starts = np.cumsum(times[again]) - times[again]
                    change[again] = np.add.reduceat(slope.take(order[np.repeat(again, times)], axis=0), starts)
                change *= (RATE / np.sqrt(self.visits[met]))[:, None]
                self.weights[met] -= change


def count_words(training: DataFrame) -> DataFrame:
    """``word`` (as bytes; the end is empty) and its occurrences ``n``."""

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        counts: Counter = Counter()
        for rows in chunks:
            for (text,) in rows:
                counts.update(words_of(text))
            if len(counts) > 400_000:
                yield list(counts.items())
                counts.clear()
        yield list(counts.items())

    return map_texts(training, ["text"], work, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def untrained(counts: DataFrame) -> Model:
    """A model that knows how frequent words and classes are."""
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The steps of the counts show how frequent a word must be, so that no more
    # than HEAD words leave the executors, however many tasks there are.
    step = F.floor(F.log2("n") * 8)
    room, least = HEAD, 0
    for at, different in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= different
        if room < 0:
            least = at + 1
            break
    head = sorted(((bytes(w), n) for w, n in counts.filter(step >= least).collect()), key=lambda x: (-x[1], x[0]))
    own = [(w, n) for w, n in head if w != END][: OWN_CLASS - 1]
    own = [(END, dict(head).get(END, 0)), *own]
    others = counts.filter(~F.col("word").isin([bytearray(w) for w, _ in own]))
    ends = others.groupBy(F.expr("substring(word, -2, 2)").alias("ending")).agg(F.sum("n"), F.count("*")).collect()
    ends = sorted(((bytes(e), n, v) for e, n, v in ends), key=lambda x: (-x[1], x[0]))
    endings = {e: OWN_CLASS + i for i, (e, _, _) in enumerate(ends[: CLASSES - OWN_CLASS - 1])}
    seen, sizes = np.ones(CLASSES), np.ones(CLASSES)
    for i in range(OWN_CLASS):
        seen[i] += own[i][1] if i < len(own) else 0
        sizes[i] = seen[i]
    for ending, n, different in ends:
        seen[endings.get(ending, CLASSES - 1)] += n
        sizes[endings.get(ending, CLASSES - 1)] += n + different
    single = {w: i for i, (w, _) in enumerate(own)}
    return Model(
        tokens, words, {w: i for i, (w, _) in enumerate(head)}, np.log10([*(n + 1 for _, n in head), 1]),
        np.array([*(single.get(w, endings.get(w[-2:], CLASSES - 1)) for w, _ in head), CLASSES - 1]), endings,
        np.log(seen / seen.sum()).astype(np.float32), np.log10(sizes),
        np.zeros((FEATURE_ROWS, CLASSES), np.float32), np.full(FEATURE_ROWS, 4.0, np.float32),
    )


def next_round(training: DataFrame, model: Model) -> Model:
    """``model`` after one pass over ``training``. There are as many copies of
    the weights as the cluster runs tasks at once, whatever the input's size;
    they are added up in blocks of rows."""
    context = training.sparkSession.sparkContext
    shared, size = context.broadcast(model), FEATURE_ROWS // BLOCKS

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        start = shared.value
        own = replace(start, weights=start.weights.copy(), visits=start.visits.copy())
        for rows in chunks:
            own.learn(*own.read([words_of(text) for (text,) in rows])[1:])
        met = own.visits - start.visits
        change = np.column_stack([(own.weights - start.weights) * met[:, None], met]).astype("<f4")
        yield [(i, change[i * size : (i + 1) * size].tobytes()) for i in range(BLOCKS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, change in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(change, "<f4")
        if sums:
            yield pa.RecordBatch.from_pydict({"block": list(sums), "change": [s.tobytes() for s in sums.values()]})

    copies = map_texts(training.coalesce(context.defaultParallelism), ["text"], work, "block int, change binary")
    blocks = copies.repartition("block").mapInArrow(add, "block long, change binary").collect()
    weights, visits = model.weights.copy(), model.visits.copy()
    for block, change in blocks:
        change = np.frombuffer(bytes(change), "<f4").reshape(size, -1)
        rows = slice(block * size, (block + 1) * size)
        weights[rows] += change[:, :-1] / np.maximum(change[:, -1:], 1)
        visits[rows] += change[:, -1]
    return replace(model, weights=weights, visits=visits)


def train(training: DataFrame, counts: DataFrame) -> Model:
    """The model of ``training`` (``text``), whose words ``counts`` holds."""
    model, low = untrained(counts), 0.0
    part = F.pmod(F.xxhash64("text"), F.lit(1000)) / 1000
    for high in ROUNDS:
        model = next_round(training.filter((part >= low) & (part < high)), model)
        low = high
    return model


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Adds to each document's ``doc_id`` and ``held_out`` the base score and
    the model's, both as logarithms to base 10."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        own = shared.value
        for rows in chunks:
            texts = [words_of(text) for *_, text in rows]
            at, kind, features = own.read(texts)
            values = own.log_chances(kind, features) / np.log(10) - own.log_sizes[kind]
            starts = np.cumsum([0, *map(len, texts)])
            known, context = np.add.reduceat(own.log_counts[at], starts[:-1]), np.add.reduceat(values, starts[:-1])
            frequent = np.add.reduceat((at >= 0).astype(int), starts[:-1])
            out = []
            for i, ((doc, held, _), words) in enumerate(zip(rows, texts, strict=True)):
                rare = [xxhash.xxh64_intdigest(words[j], 42) for j in np.flatnonzero(at[starts[i] : starts[i + 1]] < 0).tolist()]
                rare = np.array(rare, np.uint64).view(np.int64)
                out.append((doc, held, len(words), int(frequent[i]), float(known[i]), float(context[i]), rare))
            yield out

    schema = "doc_id long, held_out boolean, n_tokens long, frequent long, log_known double, log_context double, rare array<long>"
    rows = map_texts(docs, ["doc_id", "held_out", "text"], work, schema).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows)
    table = counts.select(F.xxhash64("word").alias("word"), F.log10(F.col("n") + 1).alias("log_count"))
    rare = (
        rows.select("row", F.explode("rare").alias("word")).join(table, "word")
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum("log_count").alias("rare_log"))
    )
    log_known = F.col("log_known") + F.coalesce("rare_log", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log_known - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (log_known + F.col("log_context")).alias("score"),
    )


def score_by_rest(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all ``docs`` (``doc_id``, ``text``) by a model of those that are
    not ``held_out``. A null text is empty, and its end is its only token;
    repeated rows are learnt from and scored each."""
    docs = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    training = docs.filter("not coalesce(held_out, false)").select("text")
    counts = materialize(count_words(training))
    return score(docs, train(training, counts), counts)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents by a model of six sevenths of them, to see how usual
    each text is and how well the model does on texts that it never saw."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_by_rest(documents(spark, data_dir), held_out)
