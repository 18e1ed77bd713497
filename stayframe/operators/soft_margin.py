"""Soft-margin classifiers fitted by Newton's method, many at a time.

A fit minimizes ``|w|^2 / (2 C n)`` plus the mean hinge loss, whose corner is
rounded off so that it has a curvature (Chapelle, 2007). Each Newton step needs
only sums over the rows: the loss, its gradient and one small matrix. A pass over
the data adds these up for every fit that is still open, and rows' distances to
the landmarks of a fold are computed once for all of its kernels.

The rounding starts wide, where the first steps are safe, and is narrowed as the
fit settles. A fit ends when the next step could lower its loss by less than the
tolerance; there is no limit on the number of passes.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.operators.kernel import KernelModel, near_squared_distances, nystrom_projection

#: Width of the rounded corner: at first and at last.
WIDE, NARROW = 2.0, 0.25
#: Curvature given to the intercept, which has none of its own where no row lies in the corner.
FLOOR = 1e-4
#: Rows that are worth a task of their own. Each task also sends a matrix for every
#: fit, so there are never more tasks than cores, however many rows there are.
ROWS_PER_TASK = 2_000
log = logging.getLogger("stayframe.soft_margin")

# Executors need NumPy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Candidate:
    """A kernel (``rbf`` or ``linear``, which has gamma 0) and its constants."""

    kernel: str
    c: float
    gamma: float = 0.0


@dataclass
class Fit:
    """One classifier on the rows outside ``fold`` (None: on all rows)."""

    candidate: Candidate
    fold: int | None
    n: int
    size: int
    at: np.ndarray = field(init=False)
    corner: float = WIDE
    done: bool = False
    passes: int = 0
    base: np.ndarray | None = None
    loss: float = np.inf
    gain: float = 0.0
    step: float = 1.0

    def __post_init__(self) -> None:
        self.at = np.zeros(self.size + 1)
        self.penalty = np.append(np.full(self.size, 1.0 / (self.candidate.c * max(self.n, 1))), 0.0)

    def advance(self, sums: np.ndarray, tol: float) -> None:
        """Moves on, given the sums over the rows at the present point."""
        self.passes += 1
        k, n = self.size + 1, max(self.n, 1)
        loss = sums[0] / n + self.penalty @ self.at**2 / 2
        if self.base is not None and loss > self.loss - 1e-4 * self.step * self.gain:
            self.step /= 2
            self.done = self.step < 1e-6  # what is left to gain is below rounding errors
            self.at = self.base if self.done else self.base + self.step * self.way
            return
        gradient = sums[1 : k + 1] / n + self.penalty * self.at
        curvature = np.zeros((k, k))
        curvature[np.triu_indices(k)] = sums[k + 1 :] / n
        curvature += np.triu(curvature, 1).T + np.diag(self.penalty)
        curvature[-1, -1] += FLOOR
        self.way = -np.linalg.solve(curvature, gradient)
        self.gain = float(-gradient @ self.way)
        if self.corner > NARROW and self.gain <= 0.02 * loss:
            self.corner, self.base = max(NARROW, self.corner / 2), None
        elif self.gain <= 2 * tol * loss:
            self.done = True
        else:
            self.base, self.loss, self.step = self.at, loss, 1.0
            self.at = self.base + self.way


def sums_at(values: np.ndarray, projection: np.ndarray, y: np.ndarray, at: np.ndarray, corner: float) -> np.ndarray:
    """Loss, gradient and curvature of the rounded hinge, summed over rows with
    features ``values @ projection`` and an intercept; ``y`` is -1 or 1. Only rows
    in the corner have a curvature, so only they are projected. Of the curvature, which
    is symmetric, the upper triangle is returned."""
    short = 1 - y * (values @ (projection @ at[:-1]) + at[-1])
    inside, beyond = (short > 0) & (short < corner), short >= corner
    loss = (short[inside] ** 2).sum() / (2 * corner) + (short[beyond] - corner / 2).sum()
    slope = -y * (np.where(inside, short / corner, 0) + beyond)
    near = np.column_stack([values[inside] @ projection, np.ones(inside.sum())])
    return np.concatenate([[loss], projection.T @ (values.T @ slope), [slope.sum()], (near.T @ near)[np.triu_indices(near.shape[1])] / corner])


def fit_all(
    train: DataFrame,
    feature_cols: Sequence[str],
    wanted: Sequence[tuple[Candidate, int | None]],
    landmarks: dict[int | None, np.ndarray],
    sizes: dict[int | None, int],
    tol: float = 1e-5,
) -> list[KernelModel]:
    """A model for each candidate and left-out fold of ``wanted``, in its order.

    ``train`` has ``label`` (0 or 1) and, if a fold is left out, ``fold``.
    ``landmarks`` and ``sizes`` (numbers of rows) go by the left-out fold.
    """
    maps = {(f, c.gamma): nystrom_projection(landmarks[f], c.gamma) for c, f in wanted if c.kernel == "rbf"}
    fits = [
        Fit(c, f, sizes[f], maps[f, c.gamma].shape[1] if c.kernel == "rbf" else len(feature_cols)) for c, f in wanted
    ]
    shared = train.sparkSession.sparkContext.broadcast((landmarks, maps))
    fold = F.col("fold") if "fold" in train.columns else F.lit(-1)
    rows = train.select(F.col("label").cast("int"), fold.cast("int").alias("fold"), *[F.col(c).cast("double") for c in feature_cols])
    cores = train.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(min(max(sizes.values()) // ROWS_PER_TASK + 1, cores)).persist()

    def one_pass(still: dict[int, tuple[Candidate, int | None, np.ndarray, float]]) -> dict[int, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            marks, projections = shared.value
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                label, folds, *features = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                x, y = np.column_stack(features), 2.0 * label - 1
                for left_out in {f for _, f, _, _ in still.values()}:
                    used = np.ones(len(x), bool) if left_out is None else folds != left_out
                    own, signs = x[used], y[used]
                    distances, kernels = None, {("linear", 0.0): (own, np.eye(x.shape[1]))}
                    for i, (candidate, f, at, corner) in still.items():
                        if f != left_out:
                            continue
                        key = candidate.kernel, candidate.gamma
                        if key not in kernels:
                            distances = near_squared_distances(own, marks[f]) if distances is None else distances
                            kernels[key] = np.exp(-candidate.gamma * distances), projections[f, candidate.gamma]
                        totals[i] = totals.get(i, 0) + sums_at(*kernels[key], signs, at, corner)
            if totals:
                yield pa.RecordBatch.from_pydict({"fit": pa.array(list(totals), pa.int32()), "sums": [t.tobytes() for t in totals.values()]})

        # Added up per fit before anything is collected: the driver gets one sum for each.
        parts = rows.mapInArrow(run, "fit int, sums binary").rdd.map(lambda r: (r[0], np.frombuffer(r[1])))
        return dict(parts.reduceByKey(np.add, min(len(still), cores)).collect())

    while still := {i: (f.candidate, f.fold, f.at, f.corner) for i, f in enumerate(fits) if not f.done}:
        sums = one_pass(still)
        for i in still:
            fits[i].advance(sums.get(i, np.zeros(1 + (fits[i].size + 1) * (fits[i].size + 4) // 2)), tol)
    log.info("%d fits reached their tolerance after %s passes", len(fits), [f.passes for f in fits])
    rows.unpersist()
    shared.destroy()

    def model(fit: Fit) -> KernelModel:
        weights, c = fit.at[:-1], fit.candidate
        if c.kernel == "linear":
            return KernelModel(0.0, np.eye(len(feature_cols)), weights, float(fit.at[-1]), tuple(feature_cols), "linear")
        return KernelModel(c.gamma, landmarks[fit.fold], maps[fit.fold, c.gamma] @ weights, float(fit.at[-1]), tuple(feature_cols))

    return [model(f) for f in fits]
