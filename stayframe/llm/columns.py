"""Helpers for long chains of column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Outputs that are appended to one array before it is set aside.
BLOCK = 256


def quoted(df: DataFrame) -> list[str]:
    """The column names of ``df`` as Spark takes them whatever they hold, dots included."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once for each row, however often they are
    used later; the optimizer would copy plain ones to each use."""
    return df.select("*", F.inline_outer(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def running(count: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """An array of what ``step`` gives for each index below ``count``, in order.

    ``step`` takes the integer that the step before it left (0 at first) and the
    index; it returns the next integer and an output of type ``kind``. Appending
    copies an array, so outputs are gathered in blocks: the time grows with
    ``count``, not with its square."""
    none = F.array().cast(f"array<{kind}>")

    def one(state: Column, index: Column) -> Column:
        left, out = step(state["left"], index)
        return F.struct(left.alias("left"), F.concat(state["out"], F.array(out)).alias("out"))

    def block(done: Column, first: Column) -> Column:
        left = F.coalesce(F.get(done, F.size(done) - 1)["left"], F.lit(0))
        indexes = F.sequence(first, F.least(first + BLOCK, count) - 1)
        return F.concat(done, F.array(F.aggregate(indexes, F.struct(left.alias("left"), none.alias("out")), one)))

    firsts = F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(BLOCK))
    start = F.array().cast(f"array<struct<left:int,out:array<{kind}>>>")
    outputs = F.aggregate(firsts, start, block, lambda done: F.flatten(F.transform(done, lambda b: b["out"])))
    return F.when(count > 0, outputs).otherwise(none)
