"""Secrets in texts: known forms of credentials, and strings that look random.

A string that fits no known form is judged by a battery of randomness tests in
the encoding inferred from its characters: chi-squared uniformity over the
alphabet, the number of runs of one kind of character, and the serial
correlation of neighbours. A random key passes all three. Short strings of
ordinary writing may pass by chance, so each candidate also gets the chance
that ordinary writing of its length would look as even and as mixed, and the
false discoveries among a document's candidates are held down with it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import Rows, documents, map_texts
from stayframe.llm.columns import quoted

Span = tuple[int, int, str]

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings long enough to be judged by their characters alone.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Encodings from the narrowest: characters and how many there are.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    (re.compile(r"[A-Z2-7]+=*"), 32),
    (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 36),
    (re.compile(r"[A-Za-z0-9]+"), 62),
    (re.compile(r".+"), 64),
)
#: Chance that two letters of ordinary writing are the same, and that a
#: character is of another kind (lower, upper, digit, sign) than the one before.
SAME_LETTER, KIND_CHANGE = 0.065, 0.08
#: A random string fails one test of the battery in so many cases.
LEVEL = 0.005
#: Share of false discoveries that is accepted.
FALSE_SHARE = 0.0001


def kind_of(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def normal_tail(z: float) -> float:
    """Chance of a standard normal value of at least ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def looks_random(s: str, size: int) -> bool:
    """Whether the three tests accept ``s`` as drawn evenly from ``size`` characters."""
    n, counts = len(s), Counter(s)
    chi = size / n * sum(c * c for c in counts.values()) - n
    even = normal_tail((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n)))
    kinds = [kind_of(c) for c in s]
    share = [k / n for k in Counter(kinds).values()]
    change = 1 - sum(p * p for p in share)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    spread = math.sqrt(max((n - 1) * change * (1 - change), 1e-9))
    mixed = 2 * normal_tail(abs(changes - (n - 1) * change) / spread) if change else 1.0
    codes = [ord(c) for c in s]
    mean = sum(codes) / n
    around = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / around if around else 1.0
    apart = 2 * normal_tail(abs(serial + 1 / n) * math.sqrt(n))
    return min(even, mixed, apart) >= LEVEL


def chance_of_writing(s: str) -> float:
    """Chance that ordinary writing as long as ``s`` repeats as few letters and
    changes as often between kinds of characters: two Poisson tails, combined
    by Fisher's method."""
    n = len(s)
    repeats = sum(c * (c - 1) // 2 for c in Counter(s.lower()).values())
    changes = sum(a != b for a, b in zip(map(kind_of, s), map(kind_of, s[1:])))
    few = poisson_up_to(repeats, n * (n - 1) / 2 * SAME_LETTER)
    many = 1 - poisson_up_to(changes - 1, (n - 1) * KIND_CHANGE)
    both = max(few * many, 1e-300)
    return both * (1 - math.log(both))


def poisson_up_to(k: int, mean: float) -> float:
    term = total = math.exp(-mean)
    for i in range(1, k + 1):
        term *= mean / i
        total += term
    return min(total, 1.0) if k >= 0 else 0.0


def random_strings(text: str, taken: list[Span]) -> list[Span]:
    """Spans that pass the battery, by the step-up rule for false discoveries;
    each candidate's share of the error grows with its length."""
    found, taken, reached = [], sorted(taken, reverse=True), 0
    for m in CANDIDATE.finditer(text):
        while taken and taken[-1][0] < m.end():
            reached = max(reached, taken.pop()[1])
        s = m[0].rstrip("=")
        if reached > m.start() or len({*map(kind_of, s)} - {3}) < 2:
            continue
        size = next(size for form, size in ENCODINGS if form.fullmatch(s))
        if looks_random(s, size):
            found.append((chance_of_writing(s) / len(s), m.start(), m.end()))
    found.sort()
    total = sum(b - a for _, a, b in found)
    last = max((i for i, (p, _, _) in enumerate(found, 1) if p <= FALSE_SHARE * i / total), default=0)
    return [(a, b, "random") for _, a, b in found[:last]]


def secrets(text: str) -> list[Span]:
    """Start, end and kind of each secret, by start, then kind."""
    lower, found = text.lower(), []
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += random_strings(text, found)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Counts and spans of secrets in each document (``doc_id``, ``text``).
    A null text holds none; repeated rows are scanned each."""

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        for rows in chunks:
            out = []
            for doc, text in rows:
                spans = secrets(text)
                n = Counter(kind for *_, kind in spans)
                known = listed([s for s in spans if s[2] != "random"])
                digest = hashlib.sha256(known.encode()).hexdigest()
                out.append((doc, n["assign"], n["access"], n["hex"], digest, listed(spans)))
            yield out

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, ["doc_id", "text"], work, schema)


def masked(text: str, mask: str = "[secret]") -> str:
    """``text`` with each secret, or overlapping ones together, replaced."""
    parts, at = [], 0
    for start, end, _ in secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``, and ``n_chars``, where there is
    such a column, counted anew for texts that changed. All else stays."""
    columns = [c for c in docs.columns if c != "text"]
    size = columns.index("n_chars") if "n_chars" in columns else None

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        for rows in chunks:
            out = []
            for *others, missing, text in rows:
                new = masked(text)
                if new != text and size is not None:
                    others[size] = len(new)
                out.append((*others, None if missing else new))
            yield out

    types = ", ".join(f"{q} {docs.schema[c].dataType.simpleString()}" for q, c in zip(quoted(docs.drop("text")), columns))
    found = map_texts(docs, [*quoted(docs.drop("text")), F.col("text").isNull(), "text"], work, f"{types}, text string")
    return found.select(quoted(docs))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds secrets in all documents."""
    return scan(documents(spark, data_dir))
