"""Penalised B-spline smoothing for inverse-variance weights.

The smoother of ``y`` on ``x`` uses cubic B-splines on equally spaced knots
over the range of ``x`` with a second-order difference penalty (Eilers and
Marx 1996), the penalty chosen by generalised cross-validation.  The basis
values are column expressions, their cross-products one moments
aggregation; every candidate penalty is then scored from those moments, so
the whole choice costs one scan.  The fitted curve is applied back to the
rows as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.operators.moments import moments_from_record, weighted_moments


def _cardinal_cubic(u: Column) -> Column:
    """The cubic B-spline on [0, 4) with unit knot spacing."""
    return (
        F.when((u >= 0) & (u < 1), u**3 / 6.0)
        .when((u >= 1) & (u < 2), (-3 * u**3 + 12 * u**2 - 12 * u + 4) / 6.0)
        .when((u >= 2) & (u < 3), (3 * u**3 - 24 * u**2 + 60 * u - 44) / 6.0)
        .when((u >= 3) & (u <= 4), (4 - u) ** 3 / 6.0)
        .otherwise(F.lit(0.0))
    )


@dataclass
class SplineSmoother:
    lo: float
    hi: float
    intervals: int
    coefficients: np.ndarray
    penalty: float
    edf: float

    def basis(self, x: Column) -> list[Column]:
        width = (self.hi - self.lo) / self.intervals if self.hi > self.lo else 1.0
        t = (F.least(F.greatest(x, F.lit(self.lo)), F.lit(self.hi)) - F.lit(self.lo)) / F.lit(width)
        return [_cardinal_cubic(t - F.lit(float(j)) + F.lit(3.0)) for j in range(self.intervals + 3)]

    def curve(self, x: Column) -> Column:
        expr = F.lit(0.0)
        for a, b in zip(self.coefficients, self.basis(x)):
            expr = expr + F.lit(float(a)) * b
        return expr


def fit_spline(df: DataFrame, x: str, y: str, intervals: int = 20, penalties: np.ndarray | None = None) -> SplineSmoother:
    """Penalised cubic spline of ``y`` on ``x`` with the GCV-best penalty."""
    rng = df.agg(F.min(x), F.max(x)).first()
    lo, hi = float(rng[0]), float(rng[1])
    proto = SplineSmoother(lo, hi, intervals, np.zeros(intervals + 3), 0.0, 0.0)
    nb = intervals + 3
    names = [f"_b{j}" for j in range(nb)]
    based = df.select(*[b.alias(nm) for b, nm in zip(proto.basis(F.col(x).cast("double")), names)], F.col(y).cast("double").alias("_y"))
    m = moments_from_record(weighted_moments(based, [*names, "_y"]).first(), nb + 1, np.zeros(nb + 1))
    btb, bty, yty, n = m.products[:nb, :nb], m.products[:nb, nb], m.products[nb, nb], m.rows
    diff = np.diff(np.eye(nb), n=2, axis=0)
    dtd = diff.T @ diff
    scale = np.trace(btb) / max(np.trace(dtd), 1e-300)
    grid = penalties if penalties is not None else scale * np.logspace(-8, 6, 57)
    best = None
    for lam in grid:
        a = btb + lam * dtd
        try:
            alpha = np.linalg.solve(a, bty)
            edf = float(np.trace(np.linalg.solve(a, btb)))
        except np.linalg.LinAlgError:
            continue
        rss = float(yty - 2 * alpha @ bty + alpha @ btb @ alpha)
        if n - edf <= 0:
            continue
        gcv = n * max(rss, 0.0) / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, lam, alpha, edf)
    _, lam, alpha, edf = best
    return SplineSmoother(lo, hi, intervals, alpha, float(lam), edf)


def variance_weights(scored: DataFrame, fitted: str = "fitted", residual: str = "residual", floor_share: float = 0.01) -> DataFrame:
    """Add ``abs_residual``, ``smooth`` (spline of |residual| on fitted) and
    ``weight = 1 / max(smooth, floor)^2``; the floor is ``floor_share`` of
    the mean absolute residual, so a weight is always finite and positive."""
    with_abs = scored.withColumn("abs_residual", F.abs(F.col(residual)))
    smoother = fit_spline(with_abs, fitted, "abs_residual")
    floor = float(with_abs.agg(F.avg("abs_residual")).first()[0]) * floor_share
    smooth = smoother.curve(F.col(fitted).cast("double"))
    out = with_abs.withColumn("smooth", smooth)
    return out.withColumn("weight", F.lit(1.0) / F.pow(F.greatest(F.col("smooth"), F.lit(floor)), 2))
