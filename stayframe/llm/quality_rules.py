"""Quality filtering by learned decision lists.

Sequential covering learns from labelled documents: a rule grows condition by
condition (a statistic above or below a threshold) while it gains on two thirds
of the documents, loses conditions that don't help on the other third, and is
kept if it is precise there. Then the next rule is learnt from what no rule
covers yet, until none is precise. The list becomes one ordered conditional expression, so that it
filters any number of documents as they are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import documents
from stayframe.llm.columns import once, quoted
from stayframe.session import materialize

#: What parts words, apart from the blank.
SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: Labelled documents that the rules are learnt from, at most.
LEARN_FROM = 20_000
BINS = 24
MOST_CONDITIONS = 3
#: Share of low-quality documents among those that a rule rejects, at least.
PRECISION = 0.97

#: What rules look at, by name, from the columns of ``text_statistics``.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` lies above or at most at a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]
#: Counts of low- and high-quality documents.
OUTCOMES = ("count_if(quality = 0)", "count_if(quality = 1)")


def text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with counts of ``text``: words, their code points, symbols,
    lines with a word that equal an earlier one, and words in windows of three that
    occur again in the text. A null text counts as empty."""
    df = once(rows, text=F.coalesce(text, F.lit("")))
    blanks = reduce(lambda column, c: F.replace(column, F.lit(c), F.lit(" ")), SPACES, F.col("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = once(df, words=F.array_remove(F.split(blanks, " "), ""), lines=lines)
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    df = once(
        df,
        windows=windows,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    ).drop("text", "words", "lines")
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.when(some, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    df = once(df, by_hash=by_hash).drop("windows")

    def again(window: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("by_hash", j)["hash"] == window["hash"], F.lit(False)) for j in (i - 1, i + 1)]
        return same[0] | same[1]

    covered = F.transform(F.filter("by_hash", again), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
    n_repeat = F.coalesce(F.size(F.array_distinct(F.flatten(covered))).cast("long"), F.lit(0).cast("long"))
    return once(df, n_repeat_words=F.when(F.col("by_hash").isNull(), F.lit(0).cast("long")).otherwise(n_repeat)).drop("by_hash")


def too_poor() -> Column:
    """Fewer than 50 words, or most of them in repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that reject documents like those labelled of quality 0.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``;
    null or other qualities don't count. At most ``LEARN_FROM`` labelled
    documents are used, chosen by a hash of their ids. Without labels there are
    no rules.
    """
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(LEARN_FROM)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = text_statistics(known.select("doc_id", "quality", F.col("text").alias("body")), F.col("body"))
    sample = materialize(known.filter(~too_poor()).drop("body").repartition(8, "doc_id"))
    features = sample.select("quality", *(F.expr(e).alias(f) for f, e in FEATURES.items()))
    steps = [i / BINS for i in range(BINS + 1)]
    every, poor = (f.approxQuantile([*FEATURES], steps, 0.001) for f in (features, features.filter("quality = 0")))
    cuts = [between(a + b) for a, b in zip(every, poor or every, strict=True)]
    if not any(cuts):
        return []
    learner = Learner(sample, dict(zip(FEATURES, cuts, strict=True)))
    rules: list[Rule] = []
    while rule := learner.next_rule(rules):
        rules.append(rule)
    return rules


def between(values: list[float]) -> list[float]:
    """Thresholds half-way between neighbours of ``values``, so that what is
    learnt doesn't hinge on the last digit of one document."""
    values = sorted({*values})
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


class Learner:
    """Grows and prunes rules on labelled statistics. Only counts by feature and
    threshold leave Spark."""

    def __init__(self, sample: DataFrame, cuts: dict[str, list[float]]):
        self.sample, self.cuts = sample.withColumn("grow", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0), cuts

    def counts(self, rules: list[Rule], rule: Rule) -> list[tuple[Condition, int, int]]:
        """For each condition, the low- and high-quality documents that it
        leaves of those under ``rule`` and no earlier one."""
        rows = self.sample.filter("grow").filter(verdict(rules).isNull())
        for condition in rule:
            rows = rows.filter(condition.column())
        steps = F.array(*(
            F.struct(F.lit(f).alias("feature"), sum((F.expr(FEATURES[f]) > c).cast("int") for c in cuts).alias("bin"))
            for f, cuts in self.cuts.items() if cuts
        ))
        bins = rows.select("quality", F.inline(steps)).groupBy("feature", "bin").agg(*map(F.expr, OUTCOMES))
        found, table = [], {(f, b): (low, high) for f, b, low, high in bins.collect()}
        for f, cuts in self.cuts.items():
            for i, cut in enumerate(cuts):
                for above in (True, False):
                    own = [table.get((f, b), (0, 0)) for b in range(len(cuts) + 1) if (b > i) == above]
                    found.append((Condition(f, above, cut), sum(x for x, _ in own), sum(y for _, y in own)))
        return found

    def tested(self, rules: list[Rule], rule: Rule) -> tuple[int, int]:
        """Low- and high-quality documents that ``rule`` rejects in the other third."""
        rows = self.sample.filter("not grow").filter(verdict(rules).isNull()).filter(verdict([rule]).isNotNull())
        return tuple(rows.agg(*map(F.expr, OUTCOMES)).first())

    def next_rule(self, rules: list[Rule]) -> Rule | None:
        rule: Rule = ()
        low = high = None
        while len(rule) < MOST_CONDITIONS and high != 0:
            options = self.counts(rules, rule)
            if low is None:
                low, high = (sum(x) for x in zip(*(o[1:] for o in options[:2])))
            if not low:
                break
            before = math.log2(low / (low + high))
            gain, best = max(
                ((a * (math.log2(a / (a + b)) - before), o) for o in options for a, b in [o[1:]] if a), key=lambda x: x[0], default=(0, None)
            )
            if gain <= 1e-9:
                break
            rule, low, high = (*rule, best[0]), best[1], best[2]
        scored = [(self.tested(rules, rule[:n]), rule[:n]) for n in range(1, len(rule) + 1)]
        good = [(low - high, -len(r), r) for (low, high), r in scored if low and low >= PRECISION * (low + high)]
        return max(good)[2] if good else None


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    chosen = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        chosen = chosen.when(holds, F.lit(number))
    return chosen


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``row`` (a struct of the document's columns) with its statistics,
    ``base_failed`` (too short or repetitive), ``rule`` (the number of the rule
    that rejects it) and ``kept``. Repeated rows are judged each."""
    df = text_statistics(docs.select(F.struct(*quoted(docs)).alias("row")), F.col("row.text"))
    df = once(df, base_failed=too_poor(), rule=verdict(rules))
    return df.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns. Null and
    empty texts are too short and go; repeated rows stay or go together."""
    return judge(docs, learn_rules(docs, labels)).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges all documents by rules learnt from the folder's ``labels``."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    rules = learn_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
