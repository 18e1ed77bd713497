"""CSV round trips with odd rows, keyed upserts, and streams that must equal
the batch result whatever the batch sizes and across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import data_root
from stayframe.operators.latest import latest_per_measure, measure_rows
from stayframe.operators.profiling import late_records
from stayframe.sources import  tables
from stayframe.streaming.activity import run_stay_activity_stream, stay_activity
from stayframe.streaming.latest_state import latest_state_table, merge_latest, run_latest_measure_stream


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_set(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd_log(spark):
    return tables.train_records(spark, os.path.join(data_root(), "odd"))


def split_into_files(df, n_files: int, folder: str | None = None, only: range | None = None) -> str:
    """Write the log as files in row_id order, one write per file."""
    folder = folder or scratch() + "/src"
    os.makedirs(folder, exist_ok=True)
    staging = scratch()
    bounds = df.select(F.min("row_id"), F.max("row_id")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // n_files + 1
    for i in only if only is not None else range(n_files):
        part = df.where((F.col("row_id") >= lo + i * step) & (F.col("row_id") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{staging}/f{i}")
        src = [f for f in os.listdir(f"{staging}/f{i}") if f.endswith(".parquet")][0]
        os.link(f"{staging}/f{i}/{src}", f"{folder}/part-{i:03d}.parquet")
    return folder


def test_keyed_upsert_equals_full_and_is_idempotent(spark, odd_log):
    table = latest_state_table(spark, scratch() + "/state")
    median = odd_log.select(F.percentile_approx("row_id", 0.5)).first()[0]
    merge_latest(table, odd_log.where(F.col("row_id") < median))
    later = odd_log.where(F.col("row_id") >= median)
    merge_latest(table, later)
    assert merge_latest(table, later) == 0
    full = latest_per_measure(measure_rows(odd_log))
    assert rows_set(table.read(), full.columns) == rows_set(full)


def test_latest_stream_equals_batch_across_restart(spark, odd_log):
    # Run on the first three files, stop, then restart once the rest arrived.
    src = split_into_files(odd_log, 6, only=range(3))
    base = scratch()
    run_latest_measure_stream(spark, src, f"{base}/state", f"{base}/cp", "part-*.parquet", 1)
    split_into_files(odd_log, 6, folder=src, only=range(3, 6))
    out = run_latest_measure_stream(spark, src, f"{base}/state", f"{base}/cp", "part-*.parquet", 2)
    full = latest_per_measure(measure_rows(odd_log))
    assert rows_set(out, full.columns) == rows_set(full)


def test_activity_stream_equals_batch(spark, odd_log):
    src = split_into_files(odd_log, 4)
    base = scratch()
    out = run_stay_activity_stream(spark, src, f"{base}/state", f"{base}/cp", "part-*.parquet", 1)
    batch = stay_activity(odd_log, chunk=1000)
    assert rows_set(out) == rows_set(batch, out.columns)


def test_late_records_independent_of_chunk(spark, odd_log):
    a = rows_set(late_records(odd_log, chunk=1 << 16))
    b = rows_set(late_records(odd_log, chunk=97))
    assert a == b


def test_features_do_not_depend_on_row_order(spark, odd_log):
    from stayframe.operators.features import unscaled_features

    shuffled = odd_log.repartition(13).orderBy(F.rand(5))
    assert rows_set(unscaled_features(shuffled)) == rows_set(unscaled_features(odd_log))


def test_approximate_quantiles_and_distinct_counts(spark, odd_log):
    from stayframe.operators.latest import measure_rows
    from stayframe.operators.profiling import distinct_stays_approx, lab_quantiles_approx

    labs = odd_log.where(F.col("labname").isNotNull() & F.col("labresult").isNotNull())
    values: dict[str, list[float]] = {}
    for r in labs.select("labname", "labresult").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in lab_quantiles_approx(odd_log).collect():
        xs = sorted(values[r["labname"]])
        n = len(xs)
        assert r["n_results"] == n
        for p, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = r[col]
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
    exact = {
        (r["family"], r["measure"]): r["n"]
        for r in measure_rows(odd_log, ("lab", "chart")).groupBy("family", "measure")
        .agg(F.countDistinct("patientunitstayid").alias("n")).collect()
    }
    for r in distinct_stays_approx(odd_log).collect():
        n = exact[(r["family"], r["measure"])]
        assert abs(r["n_stays_approx"] - n) <= 0.05 * n


def test_approximate_stays_count_rows_without_a_stay(spark):
    from stayframe.operators.profiling import distinct_stays_approx

    blank = dict.fromkeys(f.name for f in tables.RECORD_LOG_SCHEMA)
    rows = [dict(blank, row_id=i, patientunitstayid=s, labname="pH", labresult=7.4) for i, s in enumerate([1, 1, 2, None])]
    log = spark.createDataFrame(rows, tables.RECORD_LOG_SCHEMA)
    assert [tuple(r) for r in distinct_stays_approx(log).collect()] == [("lab", "pH", 4, 2)]
