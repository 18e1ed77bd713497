"""Document fingerprints that tell how much of two versions is the same.

An invertible Bloom lookup table holds the digests of a text's paragraphs. Each
digest is added to a few cells, which keep a count, the digests' exclusive or
and that of a checksum. Subtracting the tables of two versions cancels what
they share; peeling cells that hold a single digest then recovers those that
differ.

A table has room for about as many differences as its text has paragraphs, which
half an edit makes. Sizes are powers of two, so the larger of two tables folds
onto the smaller. When cells stay knotted, both are built anew at a larger size.

A paragraph ends at a line's end, and within longer lines after a word whose
last letters hash to a fixed value, so that an edit changes only the paragraphs
that it touches, also in texts of one line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import Rows, documents, map_texts

#: Each digest is in one cell of each of so many equal parts of a table.
PLACES = 3
CELL = np.dtype([("keys", "<u8"), ("checks", "<u4"), ("count", "<i4")])
#: One word in so many ends a paragraph within a line.
WORDS = 7
COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def digests(text: str) -> np.ndarray:
    """Different digests of the text's paragraphs, ascending."""
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    ends = data == 10
    blank = np.flatnonzero(data[6:] == 32) + 6
    tail = sum(data[blank - i] * np.uint32(i * i + 1) for i in range(1, 7))
    ends[blank[tail % WORDS == 0]] = True
    cuts = [0, *(np.flatnonzero(ends) + 1).tolist(), len(raw)]
    return np.unique(np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b], np.uint64))


def mix(x: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def part_sizes(digests: np.ndarray) -> np.ndarray:
    """Cells in each part of tables with room for so many differing digests: the
    power of two above half of them, and a few more."""
    return 1 << np.frexp(digests // 2 + 5)[1].astype(np.int64)


def starts(parts: np.ndarray) -> np.ndarray:
    """Where the tables begin that lie one after the other, and where the last ends."""
    return np.concatenate([[0], np.cumsum(PLACES * parts)])


def add(cells: np.ndarray, keys: np.ndarray, of: np.ndarray, parts: np.ndarray, sign: np.ndarray | int) -> None:
    """Adds each digest to its table ``of`` those in ``cells``, or takes it away."""
    checks, part, first = mix(keys, 0).astype(np.uint32), parts[of], starts(parts)[of]
    for place in range(PLACES):
        at = first + place * part + (mix(keys, place + 1) & (part - 1).astype(np.uint64)).astype(np.int64)
        merge(cells, at, keys, checks, sign)


def merge(cells: np.ndarray, at: np.ndarray, keys: np.ndarray, checks: np.ndarray, count: np.ndarray | int) -> None:
    np.bitwise_xor.at(cells["keys"], at, keys)
    np.bitwise_xor.at(cells["checks"], at, checks)
    np.add.at(cells["count"], at, count)


def sketches(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The table of each set of digests."""
    sizes = np.array([len(s) for s in sets], np.int64)
    parts = part_sizes(sizes)
    ends = starts(parts)
    cells = np.zeros(ends[-1], CELL)
    if len(sets):
        add(cells, np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), parts, 1)
    return [cells[a:b] for a, b in zip(ends, ends[1:])]


def as_text(table: np.ndarray) -> str:
    """A table in hexadecimal: per cell the digests' exclusive or, their
    checksums' and the count."""
    return table.tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), CELL)


def subtracted(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The first table of each pair less the second, the larger folded onto the
    smaller: all cells, and the size of each result's parts."""
    sizes = np.array([[len(a), len(b)] for a, b in pairs], np.int64).reshape(-1, 2) // PLACES
    parts = sizes.min(axis=1)
    first = starts(parts)
    cells = np.zeros(first[-1], CELL)
    for side, sign in ((0, 1), (1, -1)):
        own = np.concatenate([pair[side] for pair in pairs])
        of = np.repeat(np.arange(len(pairs)), PLACES * sizes[:, side])
        place, at = np.divmod(np.arange(len(own)) - starts(sizes[:, side])[of], sizes[of, side])
        merge(cells, first[of] + place * parts[of] + (at & (parts[of] - 1)), own["keys"], own["checks"], sign * own["count"])
    return cells, parts


def peeled(cells: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """How many digests each subtracted table holds; -1 where cells stay knotted."""
    first, found = starts(parts), np.zeros(len(parts), np.int64)
    look = np.arange(len(cells))
    while len(look):
        single = look[np.abs(cells["count"][look]) == 1]
        single = single[mix(cells["keys"][single], 0).astype(np.uint32) == cells["checks"][single]]
        of = np.searchsorted(first, single, "right") - 1
        _, once = np.unique(mix(cells["keys"][single] + of.astype(np.uint64), 9), return_index=True)
        single, of = single[once], of[once]
        np.add.at(found, of, 1)
        add(cells, cells["keys"][single], of, parts, -cells["count"][single])
        look = np.flatnonzero(cells["count"]) if len(single) else single
    found[np.add.reduceat((cells["count"] != 0) | (cells["keys"] != 0), first[:-1]) > 0] = -1
    return found


def differences(
    pairs: list[tuple[np.ndarray, np.ndarray]], tables: list[tuple[np.ndarray, np.ndarray]] | None = None
) -> np.ndarray:
    """How many digests only one side of each pair has, from the pair's
    ``tables``; those that can't be peeled are built anew from the digests, with
    room for all of them, and then ever larger."""
    if not pairs:
        return np.zeros(0, np.int64)
    if tables is None:
        made = sketches([side for pair in pairs for side in pair])
        tables = list(zip(made[::2], made[1::2]))
    found = peeled(*subtracted(tables))
    room = np.array([len(a) + len(b) for a, b in pairs], np.int64)
    while len(todo := np.flatnonzero(found < 0)):
        parts = part_sizes(room[todo])
        cells = np.zeros(starts(parts)[-1], CELL)
        for side, sign in ((0, 1), (1, -1)):
            own = [pairs[i][side] for i in todo]
            add(cells, np.concatenate(own), np.repeat(np.arange(len(todo)), [len(k) for k in own]), parts, sign)
        found[todo] = peeled(cells, parts)
        room[todo] = 2 * room[todo] + 2
    return found


def likeness(pairs: list[tuple[np.ndarray, np.ndarray]], tables: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
    """Shared digests of each pair, given its ``tables``, as a share of all its
    digests; two texts without any are alike."""
    total = np.array([len(a) + len(b) for a, b in pairs])
    apart = differences(pairs, tables)
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0).tolist()


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt into ranges of ids, descending
    within each. Every range ends with a guest row: the first document after
    it, or of all after the last. Rows without an id come last of all.

    Only a row for each range goes through the driver; there are four ranges
    to a shuffle partition.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    keyed = docs.select("doc_id", "text", key.alias("key"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.select(F.col("key").cast("double")).approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    cuts = sorted(set(cuts))
    keyed = keyed.withColumn("range", range_of(F.col("key").cast("double"), cuts))
    heads = sorted(keyed.groupBy("range").agg(F.max("key")).collect(), reverse=True)
    guests = [(head[1], before[0]) for before, head in zip(heads, heads[1:] + heads[:1])]
    if not guests:
        return keyed.select("range", F.lit(False).alias("guest"), "doc_id", "text")
    hosts = F.broadcast(spark.createDataFrame(guests, "key long, host int"))
    places = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))
    own = F.slice(places, 1, F.when(F.col("host").isNull(), 1).otherwise(2))
    return (
        keyed.join(hosts, "key", "left")
        .select("key", "doc_id", "text", F.inline(own))
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("key"), "text")
        .select("range", "guest", "doc_id", "text")
    )


def range_of(value, cuts: list[float]):
    """How many of the ascending ``cuts`` lie at or below ``value``, by halving."""
    if not cuts:
        return F.lit(0)

    def within(low: int, high: int):
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < cuts[middle], within(low, middle)).otherwise(within(middle + 1, high))

    return within(0, len(cuts))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited version, whose second half
    comes from the next document in descending order of ids, and how like the
    document is to either.

    A null text is empty. Of rows with one id, that with the smaller text comes
    first.
    """

    def finish(seen: list[tuple]) -> Rows:
        """``seen``: range, whether a guest, id, text, digests. All but guests and
        the last are compared with what comes next."""
        at = [i for i, row in enumerate(seen[:-1]) if not row[1]]
        edited = [text[: len(text) - len(text) // 2] + seen[i + 1][3][: len(text) // 2] for i in at for text in [seen[i][3]]]
        sets = [row[4] for row in seen] + [digests(e) for e in edited]
        tables = sketches(sets)
        pairs = [(i, len(seen) + k) for k, i in enumerate(at)] + [(i, i + 1) for i in at]
        near = likeness([(sets[a], sets[b]) for a, b in pairs], [(tables[a], tables[b]) for a, b in pairs])
        return [
            (seen[i][2], len(seen[i][3]), hashlib.sha256(e.encode()).hexdigest(), as_text(tables[i]), as_text(t), a, b)
            for i, e, t, a, b in zip(at, edited, tables[len(seen) :], near[: len(at)], near[len(at) :], strict=True)
        ]

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        last: list[tuple] = []
        for rows in chunks:
            seen = last + [(*row, digests(row[-1])) for row in rows]
            yield finish(seen)
            last = seen[-1:]

    return map_texts(with_next(docs), ["range", "guest", "doc_id", "text"], work, COLUMNS)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints all documents and measures how they tell half an edit from
    another document."""
    return compare_with_edits(documents(spark, data_dir))
