"""Approximate radial-kernel classifier on Spark.

Spark ML has no kernel classifier, so the kernel is approximated with the Nystrom
method (Williams and Seeger, 2001):

1. pick m training rows as landmarks by smallest seeded hash of their row id
   (a distributed top-m, so only m rows reach the driver);
2. eigendecompose the m x m kernel matrix on the driver and keep the
   eigenvalues above a relative floor; ``projection = U / sqrt(lambda)``;
3. fit a linear classifier on ``k(x, landmarks) @ projection`` (``soft_margin``).

A fitted model folds the projection into the weights, so the margin of a row
is ``sum_j alpha_j exp(-gamma |x - l_j|^2) + b``: scoring is one pandas UDF
whose per-row arithmetic never depends on the other rows in the batch.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe import preset
from stayframe.operators.sampling import hash_order

ROWS_PER_BLOCK = 256

# The UDFs below call this module's NumPy helpers; shipping them with the
# UDF means executors need NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def squared_distances(x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """|x_i - l_j|^2 row by row; each row's values depend only on that row."""
    out = np.empty((x.shape[0], landmarks.shape[0]))
    for start in range(0, x.shape[0], ROWS_PER_BLOCK):
        block = x[start:start + ROWS_PER_BLOCK]
        diff = block[:, None, :] - landmarks[None, :, :]
        out[start:start + ROWS_PER_BLOCK] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def near_squared_distances(x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The same but for rounding, by one matrix product: for fitting, where rows
    are only added up."""
    return np.maximum((x**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1) - 2 * x @ landmarks.T, 0)


def rbf(x: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * squared_distances(x, landmarks))


def pick_landmarks(df: DataFrame, feature_cols: Sequence[str], m: int, seed: int = preset.SEED,
                   key: str = preset.ROW_ID) -> np.ndarray:
    """The m rows with the smallest seeded hash of ``key``, as an m x d array."""
    picked = df.select(key, *feature_cols).withColumn("_h", hash_order(seed, key, "landmark:")).orderBy("_h", key, *feature_cols).limit(m)
    # Gathered in one task first: collecting a sorted limit sends m rows of every partition.
    features = F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("x")
    rows = picked.agg(F.array_sort(F.collect_list(F.struct("_h", key, features)))).first()[0]
    return np.array([r["x"] for r in rows], dtype=float).reshape(len(rows), len(feature_cols))


def nystrom_projection(landmarks: np.ndarray, gamma: float, floor: float = 1e-10) -> np.ndarray:
    """U_k diag(lambda_k)^(-1/2) over the eigenvalues above floor * max."""
    k = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > floor * max(vals.max(), floor)
    return vecs[:, keep] / np.sqrt(vals[keep])


def features_matrix(cols: Sequence[pd.Series]) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype=float, na_value=0.0) for c in cols])


@dataclass
class KernelModel:
    """A fitted kernel expansion: margin(x) = sum_j alpha_j k(x, l_j) + b. The
    ``linear`` kernel is the inner product."""

    gamma: float
    landmarks: np.ndarray
    alpha: np.ndarray
    intercept: float
    feature_cols: tuple[str, ...]
    kernel: str = "rbf"

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Margins of rows of features, each computed on its own."""
        if self.kernel == "linear":
            return (x * (self.alpha @ self.landmarks)).sum(axis=1) + self.intercept
        return (rbf(x, self.landmarks, self.gamma) * self.alpha[None, :]).sum(axis=1) + self.intercept

    def margins_replacing(self, x: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Per row and feature, the margin with only that feature's value taken
        from ``new``."""
        if self.kernel == "linear":
            return self.margins(x)[:, None] + (new - x) * (self.alpha @ self.landmarks)
        out, distances = np.empty(x.shape), squared_distances(x, self.landmarks)
        for j in range(x.shape[1]):
            at = self.landmarks[None, :, j]
            moved = distances + ((new[:, j, None] - at) ** 2 - (x[:, j, None] - at) ** 2)
            out[:, j] = (np.exp(-self.gamma * moved) * self.alpha[None, :]).sum(axis=1) + self.intercept
        return out

    def margin_column(self, inputs: Sequence[Column] | None = None) -> Column:
        """The margin as a column; ``inputs`` are the feature expressions in
        model order (default: the feature columns themselves)."""
        @F.pandas_udf(T.DoubleType())
        def margin(*cols: pd.Series) -> pd.Series:
            return pd.Series(self.margins(features_matrix(cols)))

        if inputs is None:
            inputs = [F.col(c) for c in self.feature_cols]
        return margin(*[c.cast("double") for c in inputs])

    def with_margin(self, df: DataFrame, out_col: str = "margin") -> DataFrame:
        return df.withColumn(out_col, self.margin_column())
