"""Latest (or earliest) row per group.

The winner of a group is the maximum of an ordering struct (see
``functions.latest_key``) carried together with the row's payload. As an
aggregate, ``max(struct(...))`` is computed partially on every map task
before the shuffle, so a group that holds a large share of all rows (one long
stay) is reduced to one row per task before it moves; no task ever sorts or
holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.functions import earliest_key, latest_key
from stayframe.operators.families import in_family

MEASURE_COLUMNS = [
    preset.STAY, "family", "measure", preset.ROW_ID, preset.OFFSET, "value_num", "value_text",
]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    payload: Sequence[str],
) -> DataFrame:
    """The payload of the row with the greatest ``order`` in each group."""
    packed = F.struct(order.alias("_order"), *[F.col(c) for c in payload])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_top"))
        .select(*keys, *[F.col("_top")[c].alias(c) for c in payload])
    )


def measure_rows(df: DataFrame, families: Sequence[str] = ("lab", "chart", "capillary"), null_stays: bool = False) -> DataFrame:
    """The log as (stay, family, measure, row_id, offset, value_num, value_text).

    Lab rows are measured by lab name with the numeric result; chart rows by
    chart type with the value text; capillary rows by the constant capillary
    measure with the result text, after removing site-only results. A row
    with markers of two families yields one row for each. Rows with a null
    measure are left out, and unless ``null_stays`` those with a null stay.
    One scan, exploded.
    """
    parts = {
        "lab": F.when(
            in_family("lab"),
            F.struct(
                F.lit("lab").alias("family"),
                F.col("labname").alias("measure"),
                F.col("labresult").cast("double").alias("value_num"),
                F.lit(None).cast("string").alias("value_text"),
            ),
        ),
        "chart": F.when(
            in_family("chart"),
            F.struct(
                F.lit("chart").alias("family"),
                F.col("nursingchartcelltypevalname").alias("measure"),
                F.lit(None).cast("double").alias("value_num"),
                F.col("nursingchartvalue").alias("value_text"),
            ),
        ),
        "capillary": F.when(
            in_family("capillary")
            & (
                F.col("cellattributevalue").isNull()
                | ~F.col("cellattributevalue").isin(*preset.CAPILLARY_SITES)
            ),
            F.struct(
                F.lit("capillary").alias("family"),
                F.lit(preset.CAPILLARY_MEASURE).alias("measure"),
                F.lit(None).cast("double").alias("value_num"),
                F.col("cellattributevalue").alias("value_text"),
            ),
        ),
    }
    # Explode the plain array and drop the nulls afterwards: a lambda filter
    # on the array would run outside whole-stage code generation.
    return (
        df.where(F.col(preset.STAY).isNotNull() | F.lit(null_stays))
        .select(preset.STAY, preset.ROW_ID, preset.OFFSET, F.explode(F.array(*[parts[f] for f in families])).alias("m"))
        .where(F.col("m").isNotNull() & F.col("m")["measure"].isNotNull())
        .select(
            preset.STAY, "m.family", "m.measure", preset.ROW_ID, preset.OFFSET,
            "m.value_num", "m.value_text",
        )
    )


def latest_per_measure(measures: DataFrame) -> DataFrame:
    """Latest row per (stay, family, measure) of a ``measure_rows`` table."""
    return top_per_group(
        measures,
        [preset.STAY, "family", "measure"],
        latest_key(),
        [preset.ROW_ID, preset.OFFSET, "value_num", "value_text"],
    ).select(*MEASURE_COLUMNS)


def earliest_per_measure(measures: DataFrame) -> DataFrame:
    """Earliest row per (stay, family, measure) of a ``measure_rows`` table."""
    return top_per_group(
        measures,
        [preset.STAY, "family", "measure"],
        earliest_key(),
        [preset.ROW_ID, preset.OFFSET, "value_num", "value_text"],
    ).select(*MEASURE_COLUMNS)


def latest_before_horizon(measures: DataFrame, horizon: float) -> DataFrame:
    """Latest row per group among rows with an offset at or before ``horizon``.

    Rows after the horizon never reach the aggregate, so they cannot change
    the result; raising the horizon only adds candidates.
    """
    kept = measures.where(F.col(preset.OFFSET).isNotNull() & (F.col(preset.OFFSET) <= F.lit(horizon)))
    return latest_per_measure(kept)


def latest_value_pivot(
    records: DataFrame,
    entity: str,
    type_col: str,
    types: Sequence[tuple[str, str]],
    time_col: str,
    tie_col: str,
    value_col: str,
) -> DataFrame:
    """Per entity, the value of the latest record of each listed type.

    ``types`` pairs each type value with its output column. The latest
    record has the greatest time, ties to the smallest ``tie_col``, any time
    beating a null one. One conditional aggregate per type, in one shuffle.
    A type the entity lacks is null.
    """
    order = latest_key(time_col, tie_col)
    aggs = [
        F.max(F.when(F.col(type_col) == F.lit(t), F.struct(order.alias("_order"), F.col(value_col).alias("v"))))["v"].alias(name)
        for t, name in types
    ]
    return (
        records.where(F.col(entity).isNotNull() & F.col(type_col).isin(*[t for t, _ in types]))
        .groupBy(entity)
        .agg(*aggs)
    )
