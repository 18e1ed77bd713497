"""Personal data in texts: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have forms of
their own. They are the seeds for what has none, such as customer numbers:
the words next to seeds are patterns, and a pattern is trusted when known
identifiers far outnumber the ordinary words beside it in the corpus. Words that
look like identifiers but aren't known yet count for neither side. Next to a
trusted pattern they become known, which lends trust to further patterns, until
a round finds nothing new. Words of ordinary writing stand next to ordinary words
far more often, so they never gain trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import documents
from stayframe.llm.columns import once, running
from stayframe.session import materialize

#: Forms that can begin only where a run of their characters does, or right
#: after the match before, so that a long run is tried once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[\x20-]?[0-9]){15})[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without these characters holds no such form.
NEEDS = {"email": "@", "phone": "+"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: A word of five characters or more with a digit or an at sign.
IDENTIFIER = r"(?<!\S)(?=\S*[0-9@])\S{5,}"
#: Characters beside an identifier in which its neighbour is looked for.
REACH = 80

#: Share of known identifiers among them and the ordinary words beside a pattern
#: from which it is trusted, and how many different ones it takes.
TRUST, SUPPORT = 0.8, 3
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def matches(found: Column, parts: Column) -> Column:
    """Spans of ``found``, the matches of a form, given the ``parts`` of the
    text between them, with the text on either side up to the next match."""

    def step(at: Column, k: Column) -> tuple[Column, Column]:
        value, before = F.get(found, k), F.get(parts, k)
        start = at + F.length(before)
        end = start + F.length(value)
        return end, F.struct(
            start.alias("start"), end.alias("end"), value.alias("value"),
            F.right(before, F.lit(REACH)).alias("before"), F.left(F.get(parts, k + 1), F.lit(REACH)).alias("after"),
        )

    return running(F.size(found), step, SPAN)


def by_place(words: Column, seeds: Column) -> Column:
    """Ends of ``words`` and starts of ``seeds`` in text order, each with the
    other end of its span; none if there are no seeds."""

    def ends(spans: Column, at: str, other: str, seed: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s[at].alias("at"), F.lit(seed).alias("seed"), s[other].alias("other")))

    places = F.array_sort(F.concat(ends(words, "end", "start", False), ends(seeds, "start", "end", True)))
    return F.when(F.size(seeds) > 0, places).otherwise(F.array().cast("array<struct<at:int,seed:boolean,other:int>>"))


def overlaps(places: Column) -> Column:
    """Whether each word overlaps a seed: one that starts before the word's end
    reaches beyond its start."""

    def step(reached: Column, k: Column) -> tuple[Column, Column]:
        place = F.get(places, k)
        return F.when(place["seed"], F.greatest(reached, place["other"])).otherwise(reached), F.when(~place["seed"], reached > place["other"])

    return F.filter(running(F.size(places), step, "boolean"), lambda flag: flag.isNotNull())


def valid(kind: str, spans: Column) -> Column:
    """The matches of a form that are one: octets up to 255, 16 to 19 digits
    with a right check digit, 8 to 15 digits."""

    def holds(span: Column) -> Column:
        digits = F.translate(span["value"], " ().+-", "")
        if kind == "ip":
            return span["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
        if kind == "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(8, 15)

    return spans if kind == "email" else F.filter(spans, holds)


def listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat(F.lit(f"{kind}:"), s["start"], F.lit(":"), s["end"]))


def neighbour(text: Column, last: bool) -> Column:
    """Hash of the last or first word of ``text``; null if there is none or it
    may reach beyond ``REACH``."""
    words = F.split(text, r"\s+")
    word = F.element_at(words, -2 if last else 2)
    return F.when((F.size(words) > 2) | ((F.size(words) == 2) & (F.length(text) < REACH)), F.xxhash64(F.lower(F.nullif(word, F.lit("")))))


def known_forms(docs: DataFrame) -> DataFrame:
    """A row for each document: ``row_id``, ``doc_id``, the spans of each form,
    and ``identifiers``, the other words that may identify someone or are part
    of a known form (``seed``), with the hashes of their neighbours."""
    df = once(docs.select("doc_id", F.col("text").alias("body")), text=F.coalesce("body", F.lit(""))).drop("body")
    patterns = {**FORMS, "identifiers": IDENTIFIER}
    found = {k: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()}
    for kind, sign in NEEDS.items():
        found[kind] = F.when(F.contains("text", F.lit(sign)), found[kind]).otherwise(F.array().cast("array<string>"))
    df = once(df, **{f"{k}_found": column for k, column in found.items()})
    df = once(df, **{f"{k}_parts": F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)) for k, p in patterns.items()})
    df = once(df.drop("text"), **{k: matches(F.col(f"{k}_found"), F.col(f"{k}_parts")) for k in patterns})
    df = once(
        df.select("doc_id", F.col("identifiers").alias("words"), *(F.col(k).alias(f"{k}_all") for k in FORMS)),
        **{k: valid(k, F.col(f"{k}_all")) for k in FORMS},
    )
    df = once(df, places=by_place(F.col("words"), F.concat(*FORMS)))
    df = once(df, seeds=overlaps(F.col("places")))

    def identifier(word: Column, k: Column) -> Column:
        seed = F.coalesce(F.get("seeds", k), F.lit(False))
        return F.struct(
            word["start"].alias("start"),
            (word["start"] + F.length(F.regexp_replace(word["value"], r"[.,;:!?)\]]+$", ""))).alias("end"),
            F.xxhash64(F.lower(F.regexp_replace(word["value"], r"[.,;:!?)\]]+$", ""))).alias("identifier"),
            seed.alias("seed"),
            neighbour(word["before"], last=True).alias("before"),
            neighbour(word["after"], last=False).alias("after"),
        )

    df = once(df, identifiers=F.transform("words", identifier))
    return df.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", *FORMS, "identifiers")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, the hash of a lower-cased word, and its occurrences ``total``."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter("word <> ''")
    return words.select(F.xxhash64("word").alias("word")).groupBy("word").agg(F.count("*").alias("total"))


def discovered(identifiers: DataFrame, counts: DataFrame) -> DataFrame:
    """``identifier`` of what becomes known next to trusted patterns.

    ``identifiers`` has ``identifier``, ``seed``, ``before`` and ``after``."""
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("word")) for s in ("before", "after")))
    edges = (
        identifiers.select("identifier", "seed", F.inline(sides)).filter("word is not null")
        .groupBy("side", "word", "identifier").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    )
    # A pattern is never trusted without enough different identifiers beside it,
    # or if it would not be even with all of them known.
    often = edges.groupBy("side", "word").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).filter(F.col("kinds") >= SUPPORT)
    hopeful = often.join(counts, "word").filter(F.col("n") >= TRUST * F.col("total")).select("side", "word", (F.col("total") - F.col("n")).alias("ordinary"))
    edges = materialize(edges.join(hopeful, ["side", "word"]))
    known, reached = edges.withColumn("known", F.col("seed")), 0
    while (now := known.filter("known").count()) > reached:
        reached = now
        trusted = (
            known.filter("known").groupBy("side", "word")
            .agg(F.count("*").alias("kinds"), (F.sum("n") / (F.sum("n") + F.first("ordinary"))).alias("trust"))
            .filter((F.col("kinds") >= SUPPORT) & (F.col("trust") >= TRUST))
        )
        met = edges.join(trusted, ["side", "word"]).groupBy("identifier").agg(F.lit(True).alias("met"))
        known = materialize(edges.join(met, "identifier", "left").withColumn("known", F.col("seed") | F.col("met").isNotNull()).drop("met"))
    return known.filter("known and not seed").select("identifier").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data in each document (``doc_id``,
    ``text``). A null text holds none; repeated rows are searched each."""
    rows = materialize(known_forms(docs))
    words = rows.select("row_id", F.inline("identifiers")).drop("row_id")
    new = discovered(words, word_counts(docs))
    places = rows.select("row_id", F.inline("identifiers")).filter("not seed").join(new, "identifier")
    context = places.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("context"))
    base = F.concat(*(listed(k, F.col(k)) for k in FORMS))
    extra = F.coalesce(listed("context", F.col("context")), F.array().cast("array<string>"))
    return rows.join(context, "row_id", "left").select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, extra), ",").alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds personal data in all documents."""
    return find_personal_data(documents(spark, data_dir))
