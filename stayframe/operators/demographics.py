"""Demographic rows: imputation, age parsing and indicator encoding.

The demographic rows are the spine of the feature table: one feature row per
demographic row, duplicates kept, so cleaning is a narrow projection with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe import preset
from stayframe.functions import indicator, parse_age
from stayframe.operators.families import demographic_rows

DEMOGRAPHIC_NUMBERS = ["admissionheight", "admissionweight", "age", "unitvisitnumber"]
INDICATOR_COLUMNS = [c for _, c in preset.ETHNICITIES] + [c for _, c in preset.GENDERS]


def impute_by_gender(value: str, by_gender: dict[str, float]) -> Column:
    """Fill a null with the constant of the row's exact gender; other
    genders (and null) keep the null."""
    fill = None
    for gender, v in by_gender.items():
        cond = F.col("gender") == F.lit(gender)
        fill = F.when(cond, F.lit(v)) if fill is None else fill.when(cond, F.lit(v))
    return F.coalesce(F.col(value).cast("double"), fill)


def clean_demographics(records: DataFrame) -> DataFrame:
    """One cleaned row per demographic row with a stay id."""
    rows = demographic_rows(records)
    return rows.select(
        preset.ROW_ID,
        preset.STAY,
        impute_by_gender("admissionheight", preset.HEIGHT_BY_GENDER).alias("admissionheight"),
        impute_by_gender("admissionweight", preset.WEIGHT_BY_GENDER).alias("admissionweight"),
        parse_age("age").alias("age"),
        F.col("unitvisitnumber").cast("double").alias("unitvisitnumber"),
        *[indicator("ethnicity", v).alias(c) for v, c in preset.ETHNICITIES],
        *[indicator("gender", v).alias(c) for v, c in preset.GENDERS],
    )


def zero_filled_numbers(df: DataFrame, cols: list[str] = DEMOGRAPHIC_NUMBERS) -> DataFrame:
    """Remaining nulls in the numeric columns become 0, as doubles."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})
