"""Chat logs as training texts, without snapshots of conversations that went on.

Logs often hold a conversation anew after every turn. A hash names each prefix of
a conversation: the exclusive or of its turns' hashes, which include their places.
It has 128 bits, so that no two prefixes of a large log share one by chance.
A conversation that is a shorter prefix of another is an earlier snapshot and goes.
What remains is rendered.

Turns are dealt into ranges, so that a conversation of any length is numbered,
hashed and rendered in pieces, and no task or row has to hold it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayframe.session import materialize

#: Turns rendered into one row.
PART_TURNS = 1000
#: Characters of a text by which turns of one number are dealt into ranges.
DEALT_BY = 1000


def numbered(turns: DataFrame) -> DataFrame:
    """Each different turn with its ``chat``, its place ``n`` there from 1, the
    chat's ``n_turns``, and the ``piece`` of the chat that it was dealt to."""
    missing = F.col("conv_id").isNull()
    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    alone = F.when(missing, F.xxhash64("role", "text"))
    chat = F.struct(missing.alias("missing"), "conv_id", alone.alias("alone"))
    said = said.select(chat.alias("chat"), F.when(~missing, F.col("turn")).alias("turn"), "role", "text").distinct()
    dealt = said.repartitionByRange("chat", "turn", "role", F.left("text", F.lit(DEALT_BY)))
    dealt = materialize(dealt.withColumn("piece", F.spark_partition_id()))
    every = Window.partitionBy("chat")
    pieces = dealt.groupBy("chat", "piece").agg(F.count("*").alias("size")).select(
        "chat", "piece", F.sum("size").over(every).alias("n_turns"),
        (F.sum("size").over(every.orderBy("piece")) - F.col("size")).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("chat", "piece").orderBy("turn", "role", "text"))
    rows = dealt.withColumn("place", place).join(pieces, ["chat", "piece"])
    return rows.select("chat", "piece", (F.col("before") + F.col("place")).alias("n"), "n_turns", "role", "text")


def prefixes(turns: DataFrame) -> DataFrame:
    """``chat``, ``n``, ``n_turns`` and the ``prefix`` hash of the first ``n`` turns."""
    hashes = {"a": F.xxhash64("n", "role", "text"), "b": F.xxhash64("text", "role", "n")}
    hashed = turns.select("chat", "piece", "n", "n_turns", *(h.alias(c) for c, h in hashes.items()))
    pieces = hashed.groupBy("chat", "piece").agg(*(F.bit_xor(c).alias(c) for c in hashes))
    upto = Window.partitionBy("chat").orderBy("piece")
    pieces = pieces.select("chat", "piece", *(F.bit_xor(c).over(upto).bitwiseXOR(F.col(c)).alias(f"{c}_before") for c in hashes))
    within = Window.partitionBy("chat", "piece").orderBy("n")
    rows = hashed.withColumns({c: F.bit_xor(c).over(within) for c in hashes}).join(pieces, ["chat", "piece"])
    prefix = F.struct(*(F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in hashes))
    return rows.select("chat", "n", "n_turns", prefix.alias("prefix"))


def maximal_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of each conversation
    that no longer one begins with; of equal ones that with the smallest id. Long
    ones have a row for every ``PART_TURNS`` turns, numbered by ``part`` from 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated rows
    count once, null roles and texts are empty, and a turn without a ``conv_id``
    is a conversation of its own.
    """
    rows = materialize(numbered(turns))
    hashes = materialize(prefixes(rows))
    shorter = hashes.filter("n < n_turns").select("n", "prefix").distinct()
    # Equal conversations are merged first, so that the join meets each key once.
    last = hashes.filter("n = n_turns").groupBy("n", "prefix").agg(F.min("chat").alias("chat"))
    kept = last.join(shorter, ["n", "prefix"], "left_anti").select("chat")
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    part = F.floor((F.col("n") - 1) / PART_TURNS).cast("int")
    parts = rows.join(kept, "chat").groupBy("chat", "n_turns", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("n", line.alias("line")))).alias("lines")
    )
    return parts.select("chat.conv_id", "n_turns", F.array_join("lines.line", "").alias("text"), "part")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renders all logged conversations that are no snapshot of a longer one."""
    return maximal_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
