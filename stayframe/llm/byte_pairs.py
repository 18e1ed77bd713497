"""Byte-level BPE encoding and decoding by forced boundaries.

No merge can join two neighbouring bytes that occur side by side in no token
of the vocabulary. Such pairs are certain cuts: the fragments between them are
encoded on their own and their ids put together. Fragments repeat far more
often than texts do, so nearly all of them are looked up.

The tokenizer splits a text by a pattern before it merges. A cut is used only
where it can't change that split: never after white space, whose grouping
depends on what follows, and never before an apostrophe, which begins a
contraction only where a match starts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from stayframe.llm.batches import Rows, documents, map_texts
from stayframe.llm.piece_ids import PieceIds, byte_symbols, load


#: How a byte-level tokenizer splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes from which on a fragment, such as a page of spaces, is left to the
#: tokenizer itself: the merger's pattern matching has a limit.
LONG = 100_000


class ByteCodec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        tokenizer, vocabulary, added = load(path)
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items()}
        merger = tiktoken.Encoding("fragments", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = {token.encode(): tokenizer.token_to_id(token) for token in added}

        def ids(piece: bytes) -> list[int]:
            if piece in self.added:
                return [self.added[piece]]
            if len(piece) > LONG:
                return tokenizer.encode(piece.decode(), add_special_tokens=False).ids
            return merger.encode_ordinary(piece.decode())

        self.pieces = PieceIds(lambda new: map(ids, new))
        self.token_bytes = {i: raw for raw, i in (ranks | self.added).items()}
        inside = np.zeros((256, 256), bool)
        for raw in ranks:
            pairs = np.frombuffer(raw, np.uint8)
            inside[pairs[:-1], pairs[1:]] = True
        self.cuttable = ~inside
        self.cuttable[:, 0x80:0xC0] = False  # within a character
        self.cuttable[:, ord("'")] = False
        self.cuttable[[*range(9, 14), *range(28, 33)], :] = False  # after white space
        # Of longer characters only those led by 0xC3 to 0xDF are surely not white space.
        self.surely_dark = np.array([0xC3 <= b <= 0xDF for b in range(256)])
        self.whole = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

    def fragments(self, text: str) -> list[bytes]:
        """The text's bytes, cut wherever no token can reach across."""
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        if len(data) < 2:
            return [raw] if raw else []
        cut = self.cuttable[data[:-1], data[1:]]
        before = np.concatenate([[True], self.surely_dark[data[:-2]]])
        cut &= (data[:-1] < 0x80) | before
        ends = [0, *(np.flatnonzero(cut) + 1).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(ends, ends[1:])]

    def split(self, text: str) -> list[bytes]:
        """Fragments; added tokens written out in the text stay whole."""
        pieces, at = [], 0
        for m in self.whole.finditer(text):
            pieces += [*self.fragments(text[at : m.start()]), m[0].encode()]
            at = m.end()
        return pieces + self.fragments(text[at:] if at else text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.pieces.encode([self.split(t) for t in texts])

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> ByteCodec:
    """The codec of a file, built once per worker."""
    return ByteCodec(path)


def encode_documents(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids: ``id_column``, ``ids`` (array of int).

    A null text has no ids, like an empty one. Repeated rows are encoded each.
    """

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        for rows in chunks:
            found = codec(path).encode([r[-1] for r in rows])
            yield [(r[0], np.frombuffer(i, "<u4").astype(np.int32)) for r, i in zip(rows, found, strict=True)]

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, [id_column, text_column], work, f"`{id_column}` {kind}, ids array<int>")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        own = codec(path)
        for rows in chunks:
            found = own.encode([text for _, text in rows])
            yield [
                (doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest())
                for (doc, _), ids in zip(rows, found, strict=True)
            ]

    return map_texts(docs, ["doc_id", "text"], work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all documents with the byte-level vocabulary in the
    folder that TOKENIZER_DIR names, to compare tokenizations by digest."""
    return round_trip(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
