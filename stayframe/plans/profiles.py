"""Profiling and reconciliation jobs over a data folder.

These size the log and check its rules before feature building: how stays,
measures and categories are distributed, where the latest-row rule meets
ties, null offsets or late arrivals, and how labels, templates and logs line
up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayframe.operators import latest, profiling
from stayframe.operators.families import record_families as families_of
from stayframe.operators.features import stay_labels
from stayframe.sources import tables
from stayframe.streaming.activity import stay_activity as activity_of

HORIZON_MINUTES = 1440.0


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.train_records(spark, data_dir)


def record_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with each family it belongs to."""
    return families_of(_log(spark, data_dir))


def latest_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record per stay and measure for labs, charts and capillary results."""
    return latest.latest_per_measure(latest.measure_rows(_log(spark, data_dir)))


def earliest_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first lab and chart reading per stay and measure."""
    return latest.earliest_per_measure(latest.measure_rows(_log(spark, data_dir), ("lab", "chart")))


def latest_before_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest lab and chart reading per stay and measure at or before 1440 minutes."""
    return latest.latest_before_horizon(latest.measure_rows(_log(spark, data_dir), ("lab", "chart")), HORIZON_MINUTES)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of each categorical field, null included, with row and distinct-stay counts."""
    return profiling.category_vocabulary(_log(spark, data_dir))


def age_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw age text of demographic rows with the integer age the features use."""
    return profiling.age_parsing(_log(spark, data_dir))


def demographic_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with two or more demographic rows and whether the copies agree."""
    return profiling.demographic_duplicates(_log(spark, data_dir))


def stays_without_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with records but no demographic row; they drop out of the feature table."""
    return profiling.stays_without_demographics(_log(spark, data_dir))


def stay_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay: rows per family, all rows, and the smallest and greatest offset."""
    return profiling.stay_time_span(_log(spark, data_dir))


def top_stays_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stays with the most rows and their share of the log, to spot skewed keys."""
    return profiling.top_stays_by_records(_log(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records equal in every column but row_id."""
    return profiling.duplicate_records(_log(spark, data_dir))


def tied_latest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and chart groups whose greatest offset is held by several rows."""
    return profiling.tied_latest_groups(_log(spark, data_dir))


def all_null_offset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capillary, lab and chart groups in which no row has an offset."""
    return profiling.all_null_offset_groups(_log(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family, lab and chart rows that arrived after a later reading of their group."""
    return profiling.late_records(_log(spark, data_dir))


def chart_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay and chart type: rows, rows with a value, first and last offset."""
    return profiling.chart_measure_counts(_log(spark, data_dir))


def chart_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart values that are not numbers, per chart type, kept exactly."""
    return profiling.chart_text_values(_log(spark, data_dir))


def chart_types_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chart types with row and distinct-stay counts."""
    return profiling.chart_types_present(_log(spark, data_dir))


def chart_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart type: numeric and text value counts with mean, min and max."""
    return profiling.chart_value_stats(_log(spark, data_dir))


def lab_result_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab name and unit: rows, results, mean, sample deviation, min and max."""
    return profiling.lab_result_stats(_log(spark, data_dir))


def lab_unit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab name over both logs: each unit's share of rows and the number of units."""
    return profiling.lab_unit_mix(_log(spark, data_dir), tables.score_records(spark, data_dir))


def lab_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of lab results per test."""
    return profiling.lab_quantiles_approx(_log(spark, data_dir))


def distinct_stays_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab test and chart type: exact rows and approximate distinct stays."""
    return profiling.distinct_stays_approx(_log(spark, data_dir))


def gcs_sentinel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose latest GCS Total is the unable-to-score text, with earlier numeric readings."""
    return profiling.gcs_sentinel_latest(_log(spark, data_dir))


def train_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart type: numeric latest values and their means in the training and scoring logs."""
    return profiling.train_score_drift(_log(spark, data_dir), tables.score_records(spark, data_dir))


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per template stay: demographic and total rows in the scoring log, and whether it can be scored."""
    return profiling.template_coverage(tables.submission_template(spark, data_dir), tables.score_records(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with demographics or outcome rows, with label counts, resolved label and conflicts."""
    return profiling.label_coverage(_log(spark, data_dir), stay_labels(tables.stay_outcomes(spark, data_dir)))


def stay_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay: all records, late lab and chart records and the greatest
    offset, in one batch; the streamed version must end equal to it."""
    return activity_of(_log(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome value, null included: rows, distinct stays and share of stays."""
    return profiling.class_balance(tables.stay_outcomes(spark, data_dir))


# Oracle SQL (DuckDB, tables as views under their names).

TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
IS_NUMERIC = r"regexp_matches(" + TRIM.format(x="{x}") + r", '^[+-]?[0-9]+(\.[0-9]+)?$')"
DEMO = "(admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL)"
CAP = "(cellattributevalue IS NOT NULL OR celllabel IS NOT NULL)"
LAB = "(labmeasurenamesystem IS NOT NULL OR labname IS NOT NULL OR labresult IS NOT NULL)"
CHART = "(nursingchartcelltypevalname IS NOT NULL OR nursingchartvalue IS NOT NULL)"
LATEST_ORDER = 'ORDER BY "offset" IS NULL, "offset" DESC, row_id'
EARLIEST_ORDER = 'ORDER BY "offset" IS NULL, "offset" ASC, row_id'

MEASURE_ROWS_SQL = f"""
SELECT patientunitstayid, 'lab' AS family, labname AS measure, row_id, "offset",
       CAST(labresult AS DOUBLE) AS value_num, CAST(NULL AS VARCHAR) AS value_text
FROM train_records WHERE patientunitstayid IS NOT NULL AND {LAB} AND labname IS NOT NULL
UNION ALL
SELECT patientunitstayid, 'chart', nursingchartcelltypevalname, row_id, "offset", NULL, nursingchartvalue
FROM train_records WHERE patientunitstayid IS NOT NULL AND {CHART} AND nursingchartcelltypevalname IS NOT NULL
"""
CAPILLARY_MEASURE_SQL = f"""
SELECT patientunitstayid, 'capillary' AS family, 'Capillary Refill' AS measure, row_id, "offset",
       CAST(NULL AS DOUBLE) AS value_num, cellattributevalue AS value_text
FROM train_records WHERE patientunitstayid IS NOT NULL AND {CAP}
  AND (cellattributevalue IS NULL OR cellattributevalue NOT IN ('hands', 'feet'))
"""


def _top_sql(source: str, order: str) -> str:
    return f"""
SELECT patientunitstayid, family, measure, row_id, "offset", value_num, value_text FROM (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid, family, measure {order}) AS rn FROM ({source}) m
) WHERE rn = 1
"""


RECORD_FAMILIES_SQL = f"""
SELECT row_id, patientunitstayid, 'demographic' AS family FROM train_records WHERE {DEMO}
UNION ALL SELECT row_id, patientunitstayid, 'capillary' FROM train_records WHERE {CAP}
UNION ALL SELECT row_id, patientunitstayid, 'lab' FROM train_records WHERE {LAB}
UNION ALL SELECT row_id, patientunitstayid, 'chart' FROM train_records WHERE {CHART}
"""

LATEST_PER_MEASURE_SQL = _top_sql(f"{MEASURE_ROWS_SQL} UNION ALL {CAPILLARY_MEASURE_SQL}", LATEST_ORDER)
EARLIEST_PER_MEASURE_SQL = _top_sql(MEASURE_ROWS_SQL, EARLIEST_ORDER)
LATEST_BEFORE_HORIZON_SQL = _top_sql(
    f'SELECT * FROM ({MEASURE_ROWS_SQL}) WHERE "offset" IS NOT NULL AND "offset" <= {HORIZON_MINUTES}', LATEST_ORDER
)

CATEGORY_VOCABULARY_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value, count(*) AS n_rows, count(DISTINCT patientunitstayid) AS n_stays "
    f"FROM train_records GROUP BY {f}"
    for f in profiling.CATEGORY_FIELDS
)

AGE_PARSING_SQL = (
    "SELECT age AS raw_age, CASE WHEN age = '> 89' THEN 90 "
    r"WHEN age IS NULL OR regexp_matches(age, '^\s*$') THEN 40 "
    f"WHEN regexp_matches({TRIM.format(x='age')}, '^[0-9]+$') THEN TRY_CAST({TRIM.format(x='age')} AS INTEGER) END AS age, "
    f"count(*) AS n_rows FROM train_records WHERE {DEMO} GROUP BY age"
)

DEMOGRAPHIC_DUPLICATES_SQL = f"""
SELECT patientunitstayid, count(*) AS n_rows,
  count(DISTINCT (admissionheight, admissionweight, age, ethnicity, gender, unitvisitnumber)) AS n_distinct,
  count(DISTINCT (admissionheight, admissionweight, age, ethnicity, gender, unitvisitnumber)) = 1 AS identical
FROM train_records WHERE patientunitstayid IS NOT NULL AND {DEMO}
GROUP BY patientunitstayid HAVING count(*) >= 2
"""

STAYS_WITHOUT_DEMOGRAPHICS_SQL = f"""
SELECT patientunitstayid, count(*) AS n_records FROM train_records WHERE patientunitstayid IS NOT NULL
GROUP BY patientunitstayid HAVING count(*) FILTER (WHERE {DEMO}) = 0
"""

STAY_TIME_SPAN_SQL = f"""
SELECT patientunitstayid, count(*) AS n_rows,
  count(*) FILTER (WHERE {DEMO}) AS n_demographic, count(*) FILTER (WHERE {CAP}) AS n_capillary,
  count(*) FILTER (WHERE {LAB}) AS n_lab, count(*) FILTER (WHERE {CHART}) AS n_chart,
  min("offset") AS min_offset, max("offset") AS max_offset
FROM train_records WHERE patientunitstayid IS NOT NULL GROUP BY patientunitstayid
"""

TOP_STAYS_BY_RECORDS_SQL = """
WITH c AS (SELECT patientunitstayid, count(*) AS n_rows FROM train_records
           WHERE patientunitstayid IS NOT NULL GROUP BY patientunitstayid)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, patientunitstayid) AS INTEGER) AS rank, patientunitstayid, n_rows,
       n_rows / (SELECT count(*) FROM train_records) AS share
FROM c ORDER BY n_rows DESC, patientunitstayid LIMIT 10
"""

DUPLICATE_RECORDS_SQL = """
SELECT min(row_id) AS first_row_id, patientunitstayid, count(*) AS n_copies FROM train_records
GROUP BY patientunitstayid, admissionheight, admissionweight, age, ethnicity, gender, unitvisitnumber, "offset",
  cellattributevalue, celllabel, labmeasurenamesystem, labname, labresult, nursingchartcelltypevalname, nursingchartvalue
HAVING count(*) >= 2
"""

TIED_LATEST_GROUPS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN family = 'lab' THEN CAST(value_num AS VARCHAR) ELSE value_text END AS value
           FROM ({MEASURE_ROWS_SQL}) WHERE "offset" IS NOT NULL),
mx AS (SELECT patientunitstayid, family, measure, max("offset") AS mo FROM m GROUP BY ALL)
SELECT m.patientunitstayid, m.family, m.measure, m."offset", count(*) AS n_tied,
  count(DISTINCT m.value) + max(CASE WHEN m.value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM m JOIN mx ON m.patientunitstayid = mx.patientunitstayid AND m.family = mx.family AND m.measure = mx.measure
  AND m."offset" = mx.mo
GROUP BY m.patientunitstayid, m.family, m.measure, m."offset" HAVING count(*) >= 2
"""

ALL_NULL_OFFSET_GROUPS_SQL = f"""
SELECT patientunitstayid, family, measure, count(*) AS n_rows
FROM ({MEASURE_ROWS_SQL} UNION ALL {CAPILLARY_MEASURE_SQL}) GROUP BY ALL HAVING count("offset") = 0
"""

LATE_RECORDS_SQL = f"""
WITH m AS (SELECT *, max("offset") OVER (PARTITION BY patientunitstayid, family, measure ORDER BY row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM ({MEASURE_ROWS_SQL}) WHERE "offset" IS NOT NULL)
SELECT family, count(*) AS n_rows, count(*) FILTER (WHERE "offset" < seen) AS n_late,
       count(*) FILTER (WHERE "offset" < seen) / count(*) AS late_share
FROM m GROUP BY family
"""

CHART_MEASURE_COUNTS_SQL = f"""
SELECT patientunitstayid, nursingchartcelltypevalname AS chart_type, count(*) AS n_rows,
  count(nursingchartvalue) AS n_values, min("offset") AS first_offset, max("offset") AS last_offset
FROM train_records WHERE {CHART} AND patientunitstayid IS NOT NULL AND nursingchartcelltypevalname IS NOT NULL
GROUP BY ALL
"""

CHART_TEXT_VALUES_SQL = f"""
SELECT nursingchartcelltypevalname AS chart_type, nursingchartvalue AS value, count(*) AS n_rows
FROM train_records WHERE nursingchartvalue IS NOT NULL AND NOT {IS_NUMERIC.format(x='nursingchartvalue')}
GROUP BY ALL
"""

CHART_TYPES_PRESENT_SQL = """
SELECT nursingchartcelltypevalname AS chart_type, count(*) AS n_rows, count(DISTINCT patientunitstayid) AS n_stays
FROM train_records WHERE nursingchartcelltypevalname IS NOT NULL GROUP BY ALL
"""

_NUM = f"CASE WHEN {IS_NUMERIC.format(x='nursingchartvalue')} THEN CAST({TRIM.format(x='nursingchartvalue')} AS DOUBLE) END"
CHART_VALUE_STATS_SQL = f"""
SELECT nursingchartcelltypevalname AS chart_type, count(*) AS n_rows, count({_NUM}) AS n_numeric,
  count(*) FILTER (WHERE nursingchartvalue IS NOT NULL AND {_NUM} IS NULL) AS n_text,
  avg({_NUM}) AS mean, min({_NUM}) AS min, max({_NUM}) AS max
FROM train_records WHERE nursingchartcelltypevalname IS NOT NULL GROUP BY ALL
"""

LAB_RESULT_STATS_SQL = f"""
SELECT labname, labmeasurenamesystem AS unit, count(*) AS n_rows, count(labresult) AS n_results,
  avg(labresult) AS mean, stddev_samp(labresult) AS stddev, min(labresult) AS min, max(labresult) AS max
FROM train_records WHERE {LAB} GROUP BY ALL
"""

LAB_UNIT_MIX_SQL = f"""
WITH l AS (SELECT labname, labmeasurenamesystem FROM train_records WHERE {LAB}
           UNION ALL SELECT labname, labmeasurenamesystem FROM score_records WHERE {LAB}),
c AS (SELECT labname, labmeasurenamesystem AS unit, count(*) AS n_rows FROM l WHERE labname IS NOT NULL GROUP BY ALL)
SELECT labname, unit, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY labname) AS share,
       count(*) OVER (PARTITION BY labname) AS n_units
FROM c
"""

GCS_SENTINEL_LATEST_SQL = f"""
WITH g AS (SELECT * FROM train_records WHERE patientunitstayid IS NOT NULL AND nursingchartcelltypevalname = 'GCS Total'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patientunitstayid {LATEST_ORDER}) AS rn FROM g) WHERE rn = 1)
SELECT l.patientunitstayid, l.row_id, l."offset",
  (SELECT count(*) FROM g WHERE g.patientunitstayid = l.patientunitstayid AND g."offset" < l."offset"
     AND g.nursingchartvalue IS NOT NULL AND {IS_NUMERIC.format(x='g.nursingchartvalue')}) AS n_numeric_before
FROM l WHERE l.nursingchartvalue = 'Unable to score due to medication'
"""


def _latest_chart_sql(log: str) -> str:
    num = _NUM
    return f"""
SELECT nursingchartcelltypevalname AS chart_type, {num} AS num FROM (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid, nursingchartcelltypevalname {LATEST_ORDER}) AS rn
  FROM {log} WHERE patientunitstayid IS NOT NULL AND nursingchartcelltypevalname IS NOT NULL) WHERE rn = 1
"""


TRAIN_SCORE_DRIFT_SQL = f"""
WITH t AS (SELECT chart_type, count(num) AS train_n, avg(num) AS train_mean FROM ({_latest_chart_sql('train_records')}) GROUP BY ALL),
s AS (SELECT chart_type, count(num) AS score_n, avg(num) AS score_mean FROM ({_latest_chart_sql('score_records')}) GROUP BY ALL)
SELECT COALESCE(t.chart_type, s.chart_type) AS chart_type, COALESCE(train_n, 0) AS train_n, train_mean,
       COALESCE(score_n, 0) AS score_n, score_mean, score_mean - train_mean AS mean_diff
FROM t FULL JOIN s ON t.chart_type = s.chart_type
"""

TEMPLATE_COVERAGE_SQL = f"""
WITH c AS (SELECT patientunitstayid, count(*) FILTER (WHERE {DEMO}) AS n_demographic, count(*) AS n_records
           FROM score_records WHERE patientunitstayid IS NOT NULL GROUP BY ALL)
SELECT t.patientunitstayid, COALESCE(n_demographic, 0) AS n_demographic, COALESCE(n_records, 0) AS n_records,
       COALESCE(n_demographic, 0) >= 1 AS scorable
FROM submission_template t LEFT JOIN c USING (patientunitstayid)
"""

STAY_LABELS_SQL = """
SELECT patientunitstayid, count(*) AS n_labels, count(*) FILTER (WHERE hospitaldischargestatus IS NULL) AS n_null_labels,
  CASE WHEN min(hospitaldischargestatus) = max(hospitaldischargestatus) THEN min(hospitaldischargestatus) END AS label,
  COALESCE(min(hospitaldischargestatus) <> max(hospitaldischargestatus), false) AS conflicting
FROM stay_outcomes WHERE patientunitstayid IS NOT NULL GROUP BY patientunitstayid
"""

LABEL_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT patientunitstayid FROM train_records WHERE patientunitstayid IS NOT NULL AND {DEMO}),
l AS ({STAY_LABELS_SQL})
SELECT COALESCE(d.patientunitstayid, l.patientunitstayid) AS patientunitstayid,
  d.patientunitstayid IS NOT NULL AS has_demographics, COALESCE(n_labels, 0) AS n_labels,
  COALESCE(n_null_labels, 0) AS n_null_labels, CAST(label AS INTEGER) AS label, COALESCE(conflicting, false) AS conflicting
FROM d FULL JOIN l ON d.patientunitstayid = l.patientunitstayid
"""

CLASS_BALANCE_SQL = """
SELECT hospitaldischargestatus, count(*) AS n_rows, count(DISTINCT patientunitstayid) AS n_stays,
  count(DISTINCT patientunitstayid) / (SELECT count(DISTINCT patientunitstayid) FROM stay_outcomes) AS share
FROM stay_outcomes GROUP BY hospitaldischargestatus
"""
