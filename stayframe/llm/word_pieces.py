"""Token ids of a vocabulary with word ends, which lower-cases a text and drops
its white space, so that each word is encoded on its own."""

from __future__ import annotations

import json
from functools import lru_cache

import regex
import tiktoken

from stayframe.llm.piece_ids import PieceIds, byte_symbols, load

END = "</w>"


class WordCodec:
    """Encoder of one tokenizer file.

    The end of a word becomes a zero byte. Its merges with the last byte have
    the lowest ids, as in the file, where a last byte carries the end from the
    start. Words beyond the Latin letters, whose normal form may differ, and
    words with a zero byte or an added token go to the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer, vocabulary, _ = load(path)
        with open(path, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        self.plain = regex.compile(r"(?!.*<\|)[\x21-\x7E\xA1-\xAC\xAE-\u024F]+")
        symbols = byte_symbols()
        ranks = {}
        for token, i in vocabulary.items():
            raw = bytes(symbols[c] for c in token.removesuffix(END)) if token != END else END.encode()
            if 0 not in raw or raw == b"\0" == bytes(symbols[c] for c in token[:1]) and not token.endswith(END):
                ranks[raw + b"\0" * token.endswith(END)] = i
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.pieces = PieceIds(lambda new: map(self.word, new))

    def word(self, raw: bytes) -> list[int]:
        text = raw.decode()
        if not self.plain.fullmatch(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.merger.encode_ordinary("".join(part + "\0" for part in self.split.findall(text.lower())))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. A-Z are
        lowered first, so that fewer different words are met; not where an
        added token may be written out, as those heed the case."""
        return self.pieces.encode([(t if b"<|" in t else t.lower()).split() for t in map(str.encode, texts)])


@lru_cache(maxsize=1)
def codec(path: str) -> WordCodec:
    """The codec of a file, built once per worker."""
    return WordCodec(path)
