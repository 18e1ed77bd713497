"""Per-stay feature blocks: latest capillary result, latest labs, latest charts.

All blocks come out of one ``groupBy(stay)`` aggregation: for each measure a
conditional ``max(struct(order, payload))`` picks the latest row of that
measure within the stay. This is the pivot and the latest-row search in a
single shuffle, with partial aggregation before the exchange, so the cost
does not depend on how the rows of a stay are spread or how large one stay is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.functions import indicator, latest_key, text_to_number
from stayframe.operators.families import in_family
from stayframe.operators.latest import latest_per_measure, measure_rows


@dataclass(frozen=True)
class MeasureSpec:
    """One pivoted measure: a name, the rows it covers and what to keep."""

    name: str
    condition: Column
    payload: tuple[str, ...]


def capillary_spec() -> MeasureSpec:
    cond = in_family("capillary") & (
        F.col("cellattributevalue").isNull()
        | ~F.col("cellattributevalue").isin(*preset.CAPILLARY_SITES)
    )
    return MeasureSpec("cap", cond, (preset.OFFSET, "cellattributevalue", "celllabel"))


def lab_specs(labs: Sequence[tuple[str, str]] = preset.LABS) -> list[MeasureSpec]:
    return [
        MeasureSpec(
            f"lab_{prefix}",
            F.col("labname") == F.lit(name),
            (preset.OFFSET, "labresult", "labmeasurenamesystem"),
        )
        for name, prefix in labs
    ]


def chart_specs(chart_types: Sequence[tuple[str, str]] = preset.CHART_TYPES) -> list[MeasureSpec]:
    return [
        MeasureSpec(
            f"chart_{slug}",
            F.col("nursingchartcelltypevalname") == F.lit(name),
            (preset.OFFSET, "nursingchartvalue"),
        )
        for name, slug in chart_types
    ]


def latest_blocks(records: DataFrame, specs: Sequence[MeasureSpec], stay: str = preset.STAY) -> DataFrame:
    """One row per stay with at least one row of any spec; one struct column
    per spec holding its latest row, null when the stay has none."""
    order = latest_key()
    relevant = reduce(lambda a, b: a | b, [s.condition for s in specs])
    aggs = [
        F.max(F.when(s.condition, F.struct(order.alias("_order"), *[F.col(c) for c in s.payload]))).alias(s.name)
        for s in specs
    ]
    return records.where(F.col(stay).isNotNull() & relevant).groupBy(stay).agg(*aggs)


def capillary_features(cap: str = "cap") -> list[Column]:
    c = F.col(cap)
    return [
        F.coalesce(c[preset.OFFSET], F.lit(0.0)).alias("maxcelltime"),
        *[indicator(c["cellattributevalue"], v).alias(name) for v, name in preset.CAPILLARY_RESULTS],
        indicator(c["celllabel"], preset.CAPILLARY_MEASURE).alias("cap_refill_label"),
    ]


CAPILLARY_COLUMNS = ["maxcelltime"] + [n for _, n in preset.CAPILLARY_RESULTS] + ["cap_refill_label"]


def lab_features(labs: Sequence[tuple[str, str]] = preset.LABS) -> list[Column]:
    out: list[Column] = []
    for name, prefix in labs:
        c = F.col(f"lab_{prefix}")
        out += [
            F.coalesce(c["labresult"], F.lit(0.0)).alias(f"{prefix}_result"),
            F.coalesce(c[preset.OFFSET], F.lit(0.0)).alias(f"{prefix}_time"),
            c.isNotNull().cast("int").alias(f"{prefix}_flag"),
        ]
        if name == "glucose":
            out.append(indicator(c["labmeasurenamesystem"], preset.GLUCOSE_UNIT).alias("glucose_unit_mgdl"))
    return out


LAB_COLUMNS = [
    "glucose_result", "glucose_time", "glucose_flag", "glucose_unit_mgdl",
    "ph_result", "ph_time", "ph_flag",
]


def chart_value(value: Column, chart_type: str) -> Column:
    """Chart text to a number: the GCS sentinel is 0, non-numbers are 0."""
    num = text_to_number(value)
    if chart_type == preset.GCS_TYPE:
        num = F.when(value == F.lit(preset.GCS_SENTINEL), F.lit(0.0)).otherwise(num)
    return F.coalesce(num, F.lit(0.0))


def chart_features(chart_types: Sequence[tuple[str, str]] = preset.CHART_TYPES) -> list[Column]:
    out: list[Column] = []
    for name, slug in chart_types:
        c = F.col(f"chart_{slug}")
        out += [
            chart_value(c["nursingchartvalue"], name).alias(f"value_{slug}"),
            F.coalesce(c[preset.OFFSET], F.lit(0.0)).alias(f"time_{slug}"),
            c.isNotNull().cast("int").alias(f"flag_{slug}"),
        ]
    return out


def chart_columns(chart_types: Sequence[tuple[str, str]] = preset.CHART_TYPES) -> list[str]:
    return [f"{k}_{s}" for _, s in chart_types for k in ("value", "time", "flag")]


def capillary_latest(records: DataFrame) -> DataFrame:
    """Per stay, the latest capillary result (sites removed) as indicators."""
    return latest_blocks(records, [capillary_spec()]).select(preset.STAY, *capillary_features())


def lab_latest_pivot(records: DataFrame) -> DataFrame:
    """Per stay, latest glucose and pH with times, flags and the glucose unit."""
    return latest_blocks(records, lab_specs()).select(preset.STAY, *lab_features())


def chart_latest_pivot(records: DataFrame) -> DataFrame:
    """Per stay, latest value and time of each preset chart type, with flags."""
    return latest_blocks(records, chart_specs()).select(preset.STAY, *chart_features())


def all_specs() -> list[MeasureSpec]:
    """Every measure of the preset layout."""
    return [capillary_spec(), *lab_specs(), *chart_specs()]


def block_features() -> list[Column]:
    """The columns of all blocks, from one struct for each of ``all_specs``."""
    return [*capillary_features(), *lab_features(), *chart_features()]


def all_blocks(records: DataFrame, capillary: bool = True, labs: bool = True, charts: bool = True) -> DataFrame:
    """The chosen blocks of every stay with any row of them, from one
    aggregation."""
    specs: list[MeasureSpec] = []
    cols: list[Column] = []
    if capillary:
        specs.append(capillary_spec())
        cols += capillary_features()
    if labs:
        specs += lab_specs()
        cols += lab_features()
    if charts:
        specs += chart_specs()
        cols += chart_features()
    return latest_blocks(records, specs).select(preset.STAY, *cols)


def chart_latest_discovered(records: DataFrame) -> DataFrame:
    """Per stay, maps from each chart type it has to the type's latest value
    and time. The columns are the same for any number of types, and no type
    passes through the driver."""
    latest = latest_per_measure(measure_rows(records, ("chart",)))
    entry = F.struct("measure", "value_text", preset.OFFSET)
    entries = latest.groupBy(preset.STAY).agg(F.array_sort(F.collect_list(entry)).alias("types"))
    return entries.select(
        preset.STAY,
        F.map_from_arrays("types.measure", "types.value_text").alias("latest_values"),
        F.map_from_arrays("types.measure", f"types.{preset.OFFSET}").alias("latest_times"),
    )
