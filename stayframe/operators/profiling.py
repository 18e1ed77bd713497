"""Profiling and data-quality operators over the record log.

All of them are aggregations with partial (map-side) combining, so one stay
or one group of copies holding a large share of the rows is collapsed on
every map task before the shuffle. Where a per-row comparison with earlier
rows is needed (late arrivals), rows are cut into fixed row-id chunks so no
window ever holds more than one chunk of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stayframe import preset
from stayframe.functions import is_decimal_text, latest_key, parse_age, text_to_number
from stayframe.operators.families import FAMILIES, demographic_rows, in_family
from stayframe.operators.latest import measure_rows, top_per_group

CATEGORY_FIELDS = (
    "ethnicity", "gender", "cellattributevalue", "celllabel",
    "labmeasurenamesystem", "labname", "nursingchartcelltypevalname",
)
DEMOGRAPHIC_FIELDS = ("admissionheight", "admissionweight", "age", "ethnicity", "gender", "unitvisitnumber")


def _share(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def category_vocabulary(records: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS) -> DataFrame:
    """(field, value) with row and distinct-stay counts, null as a value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    long = records.select(preset.STAY, pairs.alias("p")).select("p.field", "p.value", preset.STAY)
    return long.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(preset.STAY).alias("n_stays")
    )


def age_parsing(records: DataFrame) -> DataFrame:
    """Each distinct raw age text of demographic rows with its parsed age."""
    demo = records.where(in_family("demographic"))
    return demo.groupBy(F.col("age").alias("raw_age")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw_age", parse_age("raw_age").alias("age"), "n_rows"
    )


def demographic_duplicates(records: DataFrame) -> DataFrame:
    """Stays with two or more demographic rows and whether the copies agree."""
    combo = F.struct(*[F.col(c) for c in DEMOGRAPHIC_FIELDS])
    return (
        demographic_rows(records)
        .groupBy(preset.STAY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(combo).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
        .withColumn("identical", F.col("n_distinct") == 1)
    )


def stays_without_demographics(records: DataFrame) -> DataFrame:
    """Stays that have records but no demographic row."""
    return (
        records.where(F.col(preset.STAY).isNotNull())
        .groupBy(preset.STAY)
        .agg(F.count(F.lit(1)).alias("n_records"), F.max(in_family("demographic").cast("int")).alias("_demo"))
        .where(F.col("_demo") == 0)
        .select(preset.STAY, "n_records")
    )


def stay_time_span(records: DataFrame) -> DataFrame:
    """Per stay: rows per family, all rows, and the span of offsets."""
    return (
        records.where(F.col(preset.STAY).isNotNull())
        .groupBy(preset.STAY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count(F.when(in_family(f), 1)).alias(f"n_{f}") for f in FAMILIES],
            F.min(preset.OFFSET).alias("min_offset"),
            F.max(preset.OFFSET).alias("max_offset"),
        )
    )


def top_stays_by_records(records: DataFrame, k: int = 10) -> DataFrame:
    """The k stays with the most rows, ties to the smaller stay id; share is
    against all rows, null stays included."""
    total = records.select(F.count(F.lit(1))).scalar()
    counts = records.where(F.col(preset.STAY).isNotNull()).groupBy(preset.STAY).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc(preset.STAY)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(preset.STAY)))
    return top.select(rank.cast("int").alias("rank"), preset.STAY, "n_rows", _share(F.col("n_rows"), total).alias("share"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but row_id (nulls equal)."""
    cols = [c for c in records.columns if c != preset.ROW_ID]
    # Moved first: most rows have no copy, so counting before the shuffle would
    # only hold a whole file split in memory.
    return (
        records.repartition(*cols)
        .groupBy(*cols)
        .agg(F.min(preset.ROW_ID).alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("first_row_id", preset.STAY, "n_copies")
    )


def _lab_chart_values(records: DataFrame) -> DataFrame:
    """Lab and chart measure rows with one comparable value text."""
    m = measure_rows(records, ("lab", "chart"))
    value = F.when(F.col("family") == "lab", F.col("value_num").cast("string")).otherwise(F.col("value_text"))
    return m.withColumn("value", value)


def tied_latest_groups(records: DataFrame) -> DataFrame:
    """Lab and chart groups whose greatest offset is held by several rows.

    Two aggregations, no join back: first per (group, offset) the row count
    and the distinct values (null counted once), then per group the entry
    with the greatest offset.
    """
    keys = [preset.STAY, "family", "measure"]
    m = _lab_chart_values(records).where(F.col(preset.OFFSET).isNotNull())
    per_offset = m.groupBy(*keys, preset.OFFSET).agg(
        F.count(F.lit(1)).alias("n_tied"),
        (F.countDistinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"),
    )
    top = top_per_group(per_offset, keys, F.col(preset.OFFSET), [preset.OFFSET, "n_tied", "n_values"])
    return top.where(F.col("n_tied") >= 2)


def all_null_offset_groups(records: DataFrame) -> DataFrame:
    """Capillary, lab and chart groups in which no row has an offset."""
    keys = [preset.STAY, "family", "measure"]
    return (
        measure_rows(records)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(preset.OFFSET).alias("_n_off"))
        .where(F.col("_n_off") == 0)
        .select(*keys, "n_rows")
    )


def flag_late_rows(rows: DataFrame, keys: Sequence[str], order: str, value: str, chunk: int = 1 << 16,
                   prior: DataFrame | None = None) -> DataFrame:
    """Add ``late``: some earlier row (smaller ``order``) of the same group
    has a strictly greater ``value``.

    The running maximum is computed in two levels so that no window holds
    more than one chunk of a group: the maximum of every earlier chunk (a
    window over chunk maxima, one row per chunk) and the running maximum
    inside the row's own chunk. ``prior`` optionally gives, per group, the
    maximum already seen before these rows (for incremental runs).
    """
    keys = list(keys)
    with_chunk = rows.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    chunk_max = with_chunk.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.select(*keys, "_chunk", F.max("_cmax").over(before).alias("_chunk_prior"))
    if prior is not None:
        chunk_prior = chunk_prior.join(prior.select(*keys, F.col("prior_max").alias("_seen")), keys, "left").select(
            *keys, "_chunk", F.greatest("_chunk_prior", "_seen").alias("_chunk_prior")
        )
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flagged = with_chunk.withColumn("_in_prior", F.max(value).over(inside)).join(chunk_prior, [*keys, "_chunk"], "left")
    seen = F.greatest(F.col("_in_prior"), F.col("_chunk_prior"))
    return flagged.withColumn("late", F.coalesce(F.col(value) < seen, F.lit(False))).drop(
        "_chunk", "_in_prior", "_chunk_prior"
    )


def late_records(records: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """Per family (lab, chart): rows that arrived after a later reading of
    the same stay and measure."""
    keys = [preset.STAY, "family", "measure"]
    m = measure_rows(records, ("lab", "chart")).where(F.col(preset.OFFSET).isNotNull())
    flagged = flag_late_rows(m, keys, preset.ROW_ID, preset.OFFSET, chunk)
    return flagged.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("late"), 1)).alias("n_late")
    ).withColumn("late_share", _share(F.col("n_late"), F.col("n_rows")))


def chart_measure_counts(records: DataFrame) -> DataFrame:
    """Per (stay, chart type): rows, rows with a value, first and last offset."""
    t = F.col("nursingchartcelltypevalname")
    return (
        records.where(in_family("chart") & F.col(preset.STAY).isNotNull() & t.isNotNull())
        .groupBy(preset.STAY, t.alias("chart_type"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("nursingchartvalue").alias("n_values"),
            F.min(preset.OFFSET).alias("first_offset"),
            F.max(preset.OFFSET).alias("last_offset"),
        )
    )


def chart_text_values(records: DataFrame) -> DataFrame:
    """Non-numeric chart values per chart type, kept exactly."""
    v = F.col("nursingchartvalue")
    return (
        records.where(v.isNotNull() & ~is_decimal_text(v))
        .groupBy(F.col("nursingchartcelltypevalname").alias("chart_type"), v.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def chart_types_present(records: DataFrame) -> DataFrame:
    """Distinct chart types with row and distinct-stay counts."""
    t = F.col("nursingchartcelltypevalname")
    return records.where(t.isNotNull()).groupBy(t.alias("chart_type")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(preset.STAY).alias("n_stays")
    )


def chart_value_stats(records: DataFrame) -> DataFrame:
    """Per chart type: numeric and text value counts, mean, min, max."""
    t = F.col("nursingchartcelltypevalname")
    v = F.col("nursingchartvalue")
    num = text_to_number(v)
    return (
        records.where(t.isNotNull())
        .groupBy(t.alias("chart_type"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(num).alias("n_numeric"),
            F.count(F.when(v.isNotNull() & num.isNull(), 1)).alias("n_text"),
            F.avg(num).alias("mean"),
            F.min(num).alias("min"),
            F.max(num).alias("max"),
        )
    )


def lab_result_stats(records: DataFrame) -> DataFrame:
    """Per (lab name, unit): rows, results and their summary statistics."""
    r = F.col("labresult")
    return (
        records.where(in_family("lab"))
        .groupBy("labname", F.col("labmeasurenamesystem").alias("unit"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(r).alias("n_results"),
            F.avg(r).alias("mean"),
            F.stddev_samp(r).alias("stddev"),
            F.min(r).alias("min"),
            F.max(r).alias("max"),
        )
    )


def lab_unit_mix(*logs: DataFrame) -> DataFrame:
    """Per (lab name, unit) over the given logs: rows, share of the lab's
    rows and the lab's number of units (null counted once)."""
    cols = ["labname", "labmeasurenamesystem"]
    union = None
    for log in logs:
        part = log.where(in_family("lab")).select(*cols)
        union = part if union is None else union.unionByName(part)
    counts = union.where(F.col("labname").isNotNull()).groupBy("labname", F.col("labmeasurenamesystem").alias("unit")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    per_lab = Window.partitionBy("labname")
    return counts.select(
        "labname",
        "unit",
        "n_rows",
        _share(F.col("n_rows"), F.sum("n_rows").over(per_lab)).alias("share"),
        F.count(F.lit(1)).over(per_lab).alias("n_units"),
    )


def lab_quantiles_approx(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of lab results
    per lab name; each value is an actual result within 1/accuracy of the
    exact rank. Mergeable sketches, so the cost is one pass."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    r = F.col("labresult")
    q = F.percentile_approx(r, probs, accuracy)
    return (
        records.where(F.col("labname").isNotNull() & r.isNotNull())
        .groupBy("labname")
        .agg(F.count(F.lit(1)).alias("n_results"), q.alias("_q"))
        .select("labname", "n_results", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p01", "p25", "p50", "p75", "p99"])])
    )


def distinct_stays_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (family, measure): exact rows and HyperLogLog++ distinct stays."""
    m = measure_rows(records, ("lab", "chart"), null_stays=True)
    return m.groupBy("family", "measure").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(preset.STAY, rsd).alias("n_stays_approx")
    )


def gcs_sentinel_latest(records: DataFrame) -> DataFrame:
    """Stays whose latest GCS Total reading is the unable-to-score text,
    with the count of numeric GCS readings at smaller offsets.

    Aggregations only: per (stay, offset) the numeric count and the latest
    row, then per stay the latest row overall, the numeric total and the
    numeric count at the greatest offset.
    """
    v = F.col("nursingchartvalue")
    gcs = records.where(F.col(preset.STAY).isNotNull() & (F.col("nursingchartcelltypevalname") == preset.GCS_TYPE))
    numeric = is_decimal_text(v) & v.isNotNull()
    per_offset = gcs.groupBy(preset.STAY, preset.OFFSET).agg(
        F.count(F.when(numeric, 1)).alias("n_num"),
        F.max(F.struct(latest_key().alias("_k"), F.col(preset.ROW_ID), v.alias("value"))).alias("latest"),
    )
    per_stay = per_offset.groupBy(preset.STAY).agg(
        F.max("latest").alias("latest"),
        F.sum(F.when(F.col(preset.OFFSET).isNotNull(), F.col("n_num"))).alias("n_num_total"),
        F.max(F.when(F.col(preset.OFFSET).isNotNull(), F.struct(F.col(preset.OFFSET), F.col("n_num")))).alias("at_max"),
    )
    latest = F.col("latest")
    before = F.when(latest["_k"]["offset"].isNull(), F.lit(0)).otherwise(
        F.col("n_num_total") - F.col("at_max")["n_num"]
    )
    return per_stay.where(latest["value"] == preset.GCS_SENTINEL).select(
        preset.STAY,
        latest[preset.ROW_ID].alias(preset.ROW_ID),
        latest["_k"]["offset"].alias(preset.OFFSET),
        F.coalesce(before, F.lit(0)).cast("long").alias("n_numeric_before"),
    )


def latest_chart_numbers(records: DataFrame) -> DataFrame:
    """Latest row per (stay, chart type) with its value as a number."""
    t = F.col("nursingchartcelltypevalname")
    rows = records.where(F.col(preset.STAY).isNotNull() & t.isNotNull()).withColumn("chart_type", t)
    top = top_per_group(rows, [preset.STAY, "chart_type"], latest_key(), ["nursingchartvalue"])
    return top.withColumn("num", text_to_number("nursingchartvalue"))


def train_score_drift(train: DataFrame, score: DataFrame) -> DataFrame:
    """Per chart type: numeric latest values and their means in each log."""

    def side(log: DataFrame, name: str) -> DataFrame:
        return latest_chart_numbers(log).groupBy("chart_type").agg(
            F.count("num").alias(f"{name}_n"), F.avg("num").alias(f"{name}_mean")
        )

    joined = side(train, "train").join(side(score, "score"), "chart_type", "full")
    return joined.select(
        "chart_type",
        F.coalesce("train_n", F.lit(0)).alias("train_n"),
        "train_mean",
        F.coalesce("score_n", F.lit(0)).alias("score_n"),
        "score_mean",
        (F.col("score_mean") - F.col("train_mean")).alias("mean_diff"),
    )


def template_coverage(template: DataFrame, records: DataFrame) -> DataFrame:
    """Per template stay: its demographic and total rows in the log."""
    counts = records.where(F.col(preset.STAY).isNotNull()).groupBy(preset.STAY).agg(
        F.count(F.when(in_family("demographic"), 1)).alias("n_demographic"), F.count(F.lit(1)).alias("n_records")
    )
    stays = template.select(preset.STAY).where(F.col(preset.STAY).isNotNull())
    return stays.join(counts, preset.STAY, "left").select(
        preset.STAY,
        F.coalesce("n_demographic", F.lit(0)).alias("n_demographic"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        (F.coalesce("n_demographic", F.lit(0)) >= 1).alias("scorable"),
    )


def label_coverage(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Stays with demographics or outcome rows, reconciled.

    ``labels`` is the per-stay table of ``features.stay_labels``.
    """
    demo = demographic_rows(records).select(preset.STAY).distinct().withColumn("has_demographics", F.lit(True))
    joined = demo.join(labels, preset.STAY, "full")
    return joined.select(
        preset.STAY,
        F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
        F.coalesce("n_labels", F.lit(0)).alias("n_labels"),
        F.coalesce("n_null_labels", F.lit(0)).alias("n_null_labels"),
        "label",
        F.coalesce("conflicting", F.lit(False)).alias("conflicting"),
    )


def class_balance(outcomes: DataFrame) -> DataFrame:
    """Per status value (null included): rows, distinct stays and share."""
    total = outcomes.select(F.countDistinct(preset.STAY)).scalar()
    return outcomes.groupBy(preset.LABEL).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(preset.STAY).alias("n_stays")
    ).withColumn("share", _share(F.col("n_stays"), total))

