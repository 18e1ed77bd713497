"""Standardization with the population deviation.

Fitting is one global aggregate (two numbers per column) whose result is
tiny and comes back to the driver; applying is a projection with the
statistics as literals, so scoring any row never depends on the other rows
scored with it. A column whose deviation is 0 uses a divisor of 1, which maps
a constant column to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerStats:
    columns: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def as_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.means, self.sds))

    @classmethod
    def from_rows(cls, rows: Sequence[tuple[str, float, float]], order: Sequence[str]) -> "ScalerStats":
        by_name = {r[0]: (float(r[1]), float(r[2])) for r in rows}
        return cls(tuple(order), tuple(by_name[c][0] for c in order), tuple(by_name[c][1] for c in order))


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> ScalerStats:
    """Means and population deviations of the columns over all rows."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    row = df.agg(*aggs).first()
    means = tuple(float(row[2 * i] or 0.0) for i in range(len(columns)))
    sds = tuple(float(row[2 * i + 1] or 0.0) for i in range(len(columns)))
    return ScalerStats(tuple(columns), means, sds)


def scaled_expressions(stats: ScalerStats) -> dict[str, Column]:
    """(x - mean) / sd per column, with a divisor of 1 for sd 0."""
    return {
        c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s if s > 0 else 1.0)
        for c, m, s in stats.as_rows()
    }


def apply_scaler(df: DataFrame, stats: ScalerStats, rename: dict[str, str] | None = None) -> DataFrame:
    """Replace (or add, when renamed) each column by (x - mean) / sd."""
    rename = rename or {}
    return df.withColumns({rename.get(c, c): e for c, e in scaled_expressions(stats).items()})
