"""Categorical features encoded with whatever values the training log holds.

The fitted vocabulary is a table, so it can be saved, and a field of free text
with millions of values neither passes the driver nor one task. Encoding a row
lists the entries that it holds instead of a column for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.operators.blocks import capillary_spec, lab_specs, latest_blocks
from stayframe.operators.families import demographic_rows
from stayframe.session import materialize

#: Fields of a demographic row, and fields of its stay's latest readings.
ROW_FIELDS = ("ethnicity", "gender")
STAY_FIELDS = ("cellattributevalue", "celllabel", "glucose_unit", "ph_unit")
FIELDS = ROW_FIELDS + STAY_FIELDS


def latest_categories(records: DataFrame) -> DataFrame:
    """Per stay, the categories of its latest capillary, glucose and pH rows."""
    units = [F.col(f"lab_{prefix}")["labmeasurenamesystem"].alias(f"{prefix}_unit") for _, prefix in preset.LABS]
    return latest_blocks(records, [capillary_spec(), *lab_specs()]).select(
        preset.STAY, "cap.cellattributevalue", "cap.celllabel", *units
    )


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` (distinct in ``order``) with ``position``, their place in that
    order from 0. Each task numbers its own range, which starts where the ranges
    before it end."""
    place = F.monotonically_increasing_id()  # task number in the upper bits, row in the lower 33
    placed = materialize(rows.orderBy(*order).withColumn("_place", place))
    ranged = placed.withColumns({"_range": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND(F.lit(2**33 - 1))})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return ranged.join(starts, "_range").select(*rows.columns, (F.col("_start") + F.col("_row")).cast("int").alias("position"))


def fit_vocabulary(records: DataFrame) -> DataFrame:
    """``field`` (index in ``FIELDS``), ``value`` and ``position`` of each distinct
    value that a field has in any row or stay with an id.

    Values are told apart exactly, an empty text is one, null is none. Positions
    run by field, then by value in code point order.
    """

    def values(rows: DataFrame, fields: tuple[str, ...]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(FIELDS.index(f)).alias("field"), F.col(f).alias("value")) for f in fields])
        return rows.select(F.inline(pairs)).where(F.col("value").isNotNull())

    found = values(demographic_rows(records), ROW_FIELDS).unionByName(values(latest_categories(records), STAY_FIELDS))
    return numbered(found.distinct(), "field", "value")


def encode(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per demographic row: ``positions``, the ascending entries that its fields
    hold, and ``width``, the number of entries. Nulls and values that the
    vocabulary lacks add nothing."""
    vocabulary = materialize(vocabulary)
    rows = demographic_rows(records).select(preset.ROW_ID, preset.STAY, *ROW_FIELDS).join(latest_categories(records), preset.STAY, "left")
    for i, field in enumerate(FIELDS):
        entries = vocabulary.where(F.col("field") == i).select(F.col("value").alias(field), F.col("position").alias(f"_{i}"))
        rows = rows.join(entries, field, "left")
    held = F.array_compact(F.array(*[f"_{i}" for i in range(len(FIELDS))]))
    return rows.select(preset.ROW_ID, preset.STAY, held.alias("positions"), F.lit(vocabulary.count()).cast("int").alias("width"))
