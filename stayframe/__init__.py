"""stayframe: sparse clinical record logs to per-stay features, a calibrated
kernel classifier and batch scores, expressed as Spark DataFrame jobs.

Sub-packages:

- ``sources``    typed table readers, CSV ingest with quarantine, CSV sinks,
                 keyed parquet tables with upsert.
- ``functions``  column expressions: text parsing, recodes, indicators.
- ``operators``  DataFrame -> DataFrame building blocks: record families,
                 latest/earliest row per group, per-stay blocks, scaling,
                 splits and folds, metrics, kernel map, calibration, tuning,
                 validation and profiling.
- ``plans``      end-to-end jobs: feature table, training, scoring and the
                 command-line run, plus one function per named query.
- ``streaming``  Structured Streaming versions of the latest-reading state,
                 per-stay activity and record validation.
"""

__all__ = ["preset"]
