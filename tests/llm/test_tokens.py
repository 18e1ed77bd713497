"""Token counts and token alignment against plain restatements on small rows.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stayframe.llm import alignment, token_counts
from stayframe.llm.piece_ids import PieceIds

SCHEMA = "doc_id long, text string, n_tokens int, block int"
PROSE = "The reed bends, and it's the river that moves on past 12 old mills.\nNothing else stirs; even the heron waits. "
TEXTS = [
    None, "", " ", " \n\t ", "one", " a  b\r\n", PROSE, PROSE, PROSE * 30, "Ünïcode    x <|endoftext|> <s> \U0001f600 'S''re\n\n  end ",
    "the same words " * 300, "x" * 3000, "a ▁ b", "new letter Ᲊ and \U000323b0", "0 1 22  333   4444 ½ Ⅷ", " " * 50_000 + "\n" * 50_000,
    "<|endoftext|><|endoftext|>", "日本語のテキスト、です。",
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_token_counts_equal_the_tokenizer(spark, docs):
    for frequent in (token_counts.frequent_words(docs), []):
        found = {r["doc_id"]: r for r in token_counts.token_counts(docs, path("byte_bpe_50k.json"), frequent, limit=600).collect()}
        for i, text in enumerate(TEXTS):
            n = len(library().encode(text or "", add_special_tokens=False).ids)
            assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 600)


def test_frequent_words_and_a_full_memory(spark, docs, monkeypatch):
    assert {"the", "same", "words"} <= set(token_counts.frequent_words(docs))
    assert token_counts.frequent_words(docs.limit(0)) == []
    assert token_counts.token_counts(docs.limit(0), path("byte_bpe_50k.json"), [], 1).count() == 0
    monkeypatch.setattr(token_counts, "MEMORY", 2)
    lengths = token_counts.Lengths({"a": 7}, len)
    assert [lengths[p] for p in ("a", "bb", "ccc", "dddd", "a", "bb", "x" * 900)] == [7, 2, 3, 4, 7, 2, 900]
    assert len(lengths) <= 3


def plain_alignment(texts: list) -> list[tuple]:
    """The counts and the groups of each text, pair by pair."""
    first, second = library(), sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    linked, parts = [], []
    for text in texts:
        whole = f" {text}".encode()
        ids_b = second.encode(text) if text else []
        raw_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [second.id_to_piece(i)]]
        if not text or b"".join(raw_b) != whole:
            linked.append([])
            parts.append(([], [], ""))
            continue
        encoded = first.encode(f" {text}", add_special_tokens=False)
        symbols = alignment.byte_symbols()
        ids_a = encoded.ids
        raw_a = [bytes(symbols[c] for c in t) for t in encoded.tokens]
        assert b"".join(raw_a) == whole
        pairs, groups, i, j, at_a, at_b, start = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(raw_a):
            pairs.append((ids_a[i], ids_b[j]))
            end_a, end_b = at_a + len(raw_a[i]), at_b + len(raw_b[j])
            if end_a <= end_b:
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, x)) for x in (ids_a[start[0] : i], ids_b[start[1] : j])))
                start = i, j
        linked.append(pairs)
        parts.append((ids_a, ids_b, ";".join(groups)))
    counts = Counter(p for pairs in linked for p in set(pairs))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (len(a), len(b), groups.count(";") + 1 if groups else 0, len(pairs), sum(counts[p] == best[p[0]] for p in pairs),
         sum(counts[p] for p in pairs), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for pairs, (a, b, groups) in zip(linked, parts, strict=True)
    ]


def test_alignment_equals_a_plain_count(spark, docs):
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.document_alignment(docs, *files).collect()}
    assert found == dict(enumerate(plain_alignment(TEXTS)))
    assert found[12] == found[0] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.document_alignment(docs.limit(0), *files).count() == 0


def test_pair_counts_come_from_bitmaps_of_both_kinds(spark):
    texts = ["the mill"] * 90 + ["the the the the the mill"] * 9 + [f"word{i} the heron" for i in range(60)] + ["rare reed reed"]
    made = spark.createDataFrame([(7, t, 0, 0) for t in texts], SCHEMA).coalesce(1)
    blocks = alignment.align(made, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).cache()
    assert {r[0] for r in blocks.filter("plane = 0").select("dense").distinct().collect()} == {True, False}
    most = alignment.pair_counts(blocks).orderBy("documents", ascending=False).first()
    assert (most["documents"], most["links"]) == (159, 90 + 45 + 60)
    found = alignment.document_alignment(made, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    assert Counter(tuple(r)[1:] for r in found.collect()) == Counter(plain_alignment(texts))


def test_pieces_in_use_are_not_forgotten():
    asked = []

    def encode(new):
        asked.extend(new)
        return [[len(p), 7] for p in new]

    pieces = PieceIds(encode, memory=3)
    for texts in ([["a", "bb"]], [["a", "ccc", "dddd", "a"], []]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in pieces.encode(texts)]
        assert found == [[i for p in t for i in (len(p), 7)] for t in texts]
    assert sorted(asked) == ["a", "bb", "ccc", "dddd"]
