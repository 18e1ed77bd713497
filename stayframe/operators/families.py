"""Record families of the sparse log.

A row belongs to a family when any of that family's marker columns is
non-null; a row may belong to several. Each filter below is a plain
predicate, so Catalyst pushes the null checks into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.functions import any_not_null

FAMILIES = tuple(preset.FAMILY_MARKERS)


def in_family(family: str, markers: dict[str, tuple[str, ...]] = preset.FAMILY_MARKERS) -> Column:
    return any_not_null(markers[family])


def family_rows(df: DataFrame, family: str, stay: str = preset.STAY, keep_null_stay: bool = False) -> DataFrame:
    """Rows of one family; rows with a null stay id are dropped unless asked."""
    cond = in_family(family)
    if not keep_null_stay:
        cond = cond & F.col(stay).isNotNull()
    return df.where(cond)


def demographic_rows(df: DataFrame, stay: str = preset.STAY) -> DataFrame:
    """Demographic rows with a stay id; duplicates are kept."""
    return family_rows(df, "demographic", stay)


def record_families(df: DataFrame) -> DataFrame:
    """One row per (row_id, family) the row belongs to; no row when none.

    One pass: an array with each family whose markers are set (null
    otherwise), exploded, nulls dropped.
    """
    fams = F.array(*[F.when(in_family(f), F.lit(f)) for f in FAMILIES])
    return df.select(preset.ROW_ID, preset.STAY, F.explode(fams).alias("family")).where(F.col("family").isNotNull())
