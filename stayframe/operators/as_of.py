"""The latest reading of each measure as known at given moments.

Records and moments of a stay are merged into one timeline. Along it the last
reading of each measure is carried forward to the moments asked for. Records are
shuffled once, by stay, and only with the columns that the measures need.

A very long stay isn't carried in one piece. Such timelines are dealt out by stay
and offset into chunks of about equal size. Each chunk is carried forward on its own
and starts from what the stay's earlier chunks end with.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.blocks import MeasureSpec
from stayframe.session import materialize

ASKED = "_asked"
CHUNK = "_chunk"
#: Records and moments from which a stay is carried forward in chunks.
LONG_STAY = 1_000_000
#: Groups in which stays are counted before single ones are.
GROUPS = 4096


def reading(spec: MeasureSpec) -> Column:
    """The spec's struct of a record, null if the record isn't a reading of it."""
    return F.when(spec.condition, F.struct((-F.col(preset.ROW_ID)).alias("_order"), *spec.payload))


def long_stays(rows: DataFrame, stay: str, least: int) -> list:
    """Stays with at least so many rows. Only those in groups of that size are
    counted one by one."""
    group = F.pmod(F.xxhash64(stay), F.lit(GROUPS))
    large = [r[0] for r in rows.groupBy(group.alias("group")).count().where(F.col("count") >= least).collect()]
    if not large:
        return []
    return [r[0] for r in rows.where(group.isin(large)).groupBy(stay).count().where(F.col("count") >= least).collect()]


def carried_by_stay(readings: DataFrame, asked: DataFrame, specs: Sequence[MeasureSpec], stay: str, offset: str) -> DataFrame:
    """``asked`` with the latest reading of each spec, each stay in one task."""
    both = readings.withColumn(ASKED, F.lit(False)).unionByName(asked.distinct().withColumn(ASKED, F.lit(True)), allowMissingColumns=True)
    payload = dict.fromkeys(c for s in specs for c in s.payload if c != offset)
    # What counts at an offset comes last: the smallest row id, then the moment itself.
    order = [F.col(offset), F.col(ASKED), F.col(preset.ROW_ID).desc_nulls_first(), *[F.col(c) for c in payload]]
    # Sorted before the structs are made, which take far more memory.
    rows = both.repartition(stay).sortWithinPartitions(stay, *order)
    until = Window.partitionBy(stay).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = [F.last(reading(s), ignorenulls=True).over(until).alias(s.name) for s in specs]
    return rows.select(stay, offset, ASKED, *carried).where(ASKED).drop(ASKED)


def timeline(readings: DataFrame, asked: DataFrame, specs: Sequence[MeasureSpec], stay: str, offset: str) -> DataFrame:
    """One row for each stay and offset that has a reading or is a moment: a
    struct for each spec (null without a reading) and whether it is asked for.
    Of readings at the same offset the one with the smallest row id counts."""
    found = readings.select(stay, offset, F.lit(False).alias(ASKED), *[reading(s).alias(s.name) for s in specs])
    both = found.unionByName(asked.withColumn(ASKED, F.lit(True)), allowMissingColumns=True)
    return both.groupBy(stay, offset).agg(F.max(ASKED).alias(ASKED), *[F.max(s.name).alias(s.name) for s in specs])


def carried_forward(chunks: DataFrame, names: Sequence[str], stay: str, offset: str) -> DataFrame:
    """``chunks`` with the last value that is not null of each named column up to
    each row of its stay. ``chunks`` has a column of chunk numbers that rise
    with the offset within a stay."""
    inside = Window.partitionBy(stay, CHUNK).orderBy(offset).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(stay).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    ends = chunks.groupBy(stay, CHUNK).agg(*[F.max_by(n, F.when(F.col(n).isNotNull(), F.col(offset))).alias(n) for n in names])
    starts = ends.select(stay, CHUNK, *[F.last(n, ignorenulls=True).over(before).alias(f"_before_{n}") for n in names])
    own = chunks.withColumns({n: F.last(n, ignorenulls=True).over(inside) for n in names})
    return own.join(starts, [stay, CHUNK]).select(
        stay, offset, ASKED, *[F.coalesce(n, f"_before_{n}").alias(n) for n in names]
    )


def latest_as_of(records: DataFrame, moments: DataFrame, specs: Sequence[MeasureSpec],
                 stay: str = preset.STAY, offset: str = preset.OFFSET, long_stay: int = LONG_STAY) -> DataFrame:
    """One row for each distinct stay and offset of ``moments``, with a struct for
    each spec: its latest record with an offset at or before the moment.

    Of records with the same offset the smallest row id wins, even with a null
    value. A spec without such a record is null. Records and moments without a
    stay or offset take no part. Stays with ``long_stay`` records and moments or
    more are spread over many tasks.
    """
    placed = F.col(stay).isNotNull() & F.col(offset).isNotNull()
    readings = records.where(placed & reduce(lambda a, b: a | b, [s.condition for s in specs]))
    asked = moments.where(placed).select(stay, offset)
    long = long_stays(readings.select(stay).union(asked.select(stay)), stay, long_stay)
    if not long:
        return carried_by_stay(readings, asked, specs, stay, offset)
    is_long = F.col(stay).isin(long)
    rows = timeline(readings.where(is_long), asked.where(is_long), specs, stay, offset)
    # Written out, because chunk limits are drawn from a sample: both uses must see the same.
    chunks = materialize(rows.repartitionByRange(stay, offset).withColumn(CHUNK, F.spark_partition_id()))
    spread = carried_forward(chunks, [s.name for s in specs], stay, offset).where(ASKED).drop(ASKED)
    return carried_by_stay(readings.where(~is_long), asked.where(~is_long), specs, stay, offset).unionByName(spread)
