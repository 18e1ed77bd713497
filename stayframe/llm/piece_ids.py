"""Token ids of texts that fall into independent pieces, each piece encoded
once per worker and then looked up.

Merging is done by tiktoken, which applies the vocabulary's lowest id first.
That is the merge order of every vocabulary whose ids were given out merge by
merge; ``load`` refuses other files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import accumulate, batched, chain

import numpy as np
from tokenizers import Tokenizer

#: Distinct pieces a worker remembers before it forgets those not in use.
MEMORY = 400_000
#: Pieces whose ids are packed at once.
PACKED = 10_000


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 stands for itself, other bytes follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load(path: str) -> tuple[Tokenizer, dict[str, int], list[str]]:
    """A tokenizer file without the truncation and padding it may ask for, its
    vocabulary without added tokens, and the added tokens."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = dict(model["vocab"])
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    for token in added:
        vocabulary.pop(token, None)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [vocabulary[a + b] for a, b in pairs]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: ids do not follow the merge order")
    return tokenizer, vocabulary, added


class PieceIds:
    """Ids of pieces as little-endian unsigned 32-bit integers; ``encode_new``
    gives the ids of pieces not seen lately."""

    def __init__(self, encode_new: Callable[[list[bytes]], Iterable[list[int]]], memory: int = MEMORY):
        self.encode_new, self.memory, self.known = encode_new, memory, {}

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of each text, given as its pieces."""
        pieces = set().union(*texts)
        new = list(pieces.difference(self.known))
        if len(self.known) + len(new) > self.memory:
            self.known = {p: self.known[p] for p in pieces.difference(new)}
        for part in batched(zip(new, self.encode_new(new), strict=True), PACKED):
            names, ids = zip(*part)
            packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = [0, *accumulate(4 * len(i) for i in ids)]
            self.known.update(zip(names, (packed[s:e] for s, e in zip(ends, ends[1:]))))
        return [b"".join(map(self.known.__getitem__, t)) for t in texts]
