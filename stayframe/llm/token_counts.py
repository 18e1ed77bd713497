"""Token counts by looking up pre-tokens in two tiers.

Frequent pre-tokens make up most of a corpus. Their lengths in tokens are found
once and broadcast as one small table. A worker encodes what the table lacks
and remembers it. Texts are read where they lie, and no pre-token is shuffled.

Both tiers only save work: no count depends on what they hold.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stayframe.llm.batches import Rows, documents, map_texts
from stayframe.llm.pre_tokens import pre_tokens

#: A word is frequent if it makes up at least this share of a corpus, so there
#: are at most as many of them as the share goes into one.
FREQUENT = 1 / 20_000
#: Entries that a worker remembers, and distinct words that it counts at once.
MEMORY = 400_000
#: Characters of the longest pre-token that a worker remembers.
LONGEST = 200


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """A tokenizer file without the truncation and padding it may ask for."""
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def plain_count(path: str, text: str) -> int:
    """Tokens of a text as the tokenizer itself finds them."""
    return len(tokenizer(path).encode(text, add_special_tokens=False).ids)


class Lengths(dict):
    """Tokens of each pre-token: the frequent ones, and those met lately."""

    def __init__(self, frequent: dict[str, int], count: Callable[[str], int]):
        super().__init__(frequent)
        self.frequent, self.count = frequent, count

    def __missing__(self, piece: str) -> int:
        found = self.count(piece)
        if len(piece) <= LONGEST:
            if len(self) >= MEMORY + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = found
        return found

    def total(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


Summary = tuple[dict[str, int], int]


def frequent_only(counts: dict[str, int], total: int) -> Summary:
    return {w: n for w, n in counts.items() if n >= total * FREQUENT}, total


def merged(a: Summary, b: Summary) -> Summary:
    return frequent_only(Counter(a[0]) + Counter(b[0]), a[1] + b[1])


def frequent_words(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Words between spaces that make up at least the frequent share of all
    texts. Tasks count on their own and hand on their frequent words only,
    merged step by step, so neither a task nor the driver gets more of them
    from a larger corpus. A word close to the limit may be missed."""

    def count(chunks: Iterator[Rows]) -> Iterator[Rows]:
        counts, total = Counter(), 0
        for rows in chunks:
            for (text,) in rows:
                words = text.split(" ")
                counts.update(words)
                total += len(words)
                if len(counts) > 2 * MEMORY:
                    counts = Counter(dict(counts.most_common(MEMORY)))
        yield [frequent_only(counts, total)]

    found = map_texts(docs, [text_column], count, "words map<string, long>, total long")
    return sorted(found.rdd.map(tuple).treeAggregate(({}, 0), merged, merged)[0])


def token_counts(docs: DataFrame, path: str, frequent: list[str], limit: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of each document, as the byte-level tokenizer file at
    ``path`` counts them. Added tokens written out in a text count as such.

    A null text is empty and has no tokens. Repeated rows are counted each.
    ``frequent`` holds words worth looking up first; see ``frequent_words``.
    """
    words = {piece for word in frequent for piece in pre_tokens(" " + word) if len(piece) <= LONGEST}
    table = docs.sparkSession.sparkContext.broadcast({w: plain_count(path, w) for w in sorted(words)})

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        added = [t.content for t in tokenizer(path).get_added_tokens_decoder().values()]
        lengths = Lengths(table.value, lambda piece: plain_count(path, piece))
        for rows in chunks:
            yield [(doc, len(text.encode()), n, n > limit) for doc, text in rows
                   for n in [plain_count(path, text) if any(a in text for a in added) else lengths.total(text)]]

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, [id_column, text_column], work,
                     f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the tokens of all documents with the byte-level vocabulary in the
    folder that TOKENIZER_DIR names, and marks those over a context of 1024."""
    docs = documents(spark, data_dir)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(docs, path, frequent_words(docs), limit=1024)
