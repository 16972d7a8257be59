"""A linear model with two crossed random effects, fitted by restricted likelihood (REML).

``label = intercept + predictors + entity effect + period effect + error``.  Entities may be very many,
periods are few.  An entity's effect enters the likelihood only through the sums of its rows and their
number, so Spark reduces the rows once to entity sums, and those to one table of products for each
number of rows.  The search for the variances and the solution of the model then work on these
products, whose size does not depend on the data; the entity effects are computed by Spark again.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.moments import moments_from_record, weighted_moments
from panelwright.operators.regression import INTERCEPT, fit_linear

#: Variances beyond these multiples of the error variance count as zero or as without bound.
RATIO_RANGE = (1e-8, 1e8)
#: Likelihoods closer than this, relative to their size, are equal.
EQUAL = 1e-12
#: A mean squared residual below this part of the squared mean label is a perfect fit.
PERFECT = 1e-24


@dataclass
class Solution:
    """The model solved for given ratios of the effects' variances to the error variance."""

    deviance: float             # -2 log restricted likelihood, up to a constant
    coefficients: np.ndarray
    covariance: np.ndarray
    periods: np.ndarray
    error: float                # error variance


@dataclass
class EffectProducts:
    """Cross-products of fixed columns, period indicators and label: of all rows, and of entity sums by number of rows."""

    fixed: int
    rows: float
    total: np.ndarray
    sizes: np.ndarray
    entities: np.ndarray
    between: np.ndarray

    def solve(self, entity: float, period: float) -> Solution:
        """Entity effects are absorbed first, then the few period effects, then the fixed terms."""
        shrink = entity / (1.0 + self.sizes * entity)
        a = self.total - np.tensordot(shrink, self.between, axes=1)
        p, last = self.fixed, len(a) - 1
        x, z = [*range(p), last], slice(p, last)
        inner = np.eye(last - p) + period * a[z, z]
        onto = np.linalg.solve(inner, period * a[z][:, x])
        b = a[np.ix_(x, x)] - a[np.ix_(x, range(p, last))] @ onto
        inverse = np.linalg.inv(b[:p, :p])
        beta = inverse @ b[:p, p]
        free = self.rows - p
        error = (b[p, p] - b[:p, p] @ beta) / free
        logs = self.entities @ np.log1p(self.sizes * entity) + np.linalg.slogdet(inner)[1] + np.linalg.slogdet(b[:p, :p])[1]
        deviance = free * np.log(error) + logs if error > 0 else -np.inf
        return Solution(float(deviance), beta, error * inverse, onto[:, p] - onto[:, :p] @ beta, float(error))


def effect_products(rows: DataFrame, sums: DataFrame, inputs: list[str], fixed: int) -> EffectProducts:
    """The products behind the likelihood, from the rows and from the sums of each entity's rows."""
    shift = np.zeros(len(inputs))
    total = moments_from_record(weighted_moments(rows, inputs).first(), len(inputs), shift)
    groups = weighted_moments(sums, inputs, by=["_pw_n"]).collect()
    between = [moments_from_record(g, len(inputs), shift) for g in groups]
    return EffectProducts(
        fixed, total.rows, total.products, np.array([float(g["_pw_n"]) for g in groups]),
        np.array([b.rows for b in between]), np.array([b.products for b in between]),
    )


def _refined(value, start: np.ndarray, step: float = 1e-3, passes: int = 60) -> np.ndarray:
    """A minimum near `start`, by Newton steps on central differences, halved until they gain."""
    at, best = start, value(start)
    size = len(start)
    unit = np.eye(size) * step
    for _ in range(passes):
        slope = np.array([value(at + u) - value(at - u) for u in unit]) / (2 * step)
        wide = unit * 10
        bend = np.array([[value(at + u + v) - value(at + u - v) - value(at - u + v) + value(at - u - v) for v in wide] for u in wide])
        values, vectors = np.linalg.eigh(bend / (4 * (10 * step) ** 2))
        move = -vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-6))
        move *= min(1.0, 2.0 / max(np.abs(move).max(), 1e-300))
        while np.abs(move).max() > 1e-8 and value(at + move) > best + EQUAL * abs(best):
            move = move / 2
        if np.abs(move).max() <= 1e-8:
            break
        at, best = at + move, value(at + move)
    return at


def likeliest_ratios(products: EffectProducts) -> tuple[float, float] | None:
    """Variance ratios of entity and period effects with the highest restricted likelihood; None if it has no bound.

    A coarse grid finds the valley, each case of a variance of zero is searched by itself, and among
    equal likelihoods the smallest variances win.
    """
    low, high = np.log(RATIO_RANGE)
    grid = np.linspace(low, high, 33)
    found = []
    for free in ((), (1,), (0,), (0, 1)):
        def deviance(logs: np.ndarray, free=free) -> float:
            ratios = [0.0, 0.0]
            for i, value in zip(free, np.clip(logs, low - 1, high + 1)):
                ratios[i] = float(np.exp(value))
            return products.solve(*ratios).deviance

        start = min((np.array(g) for g in itertools.product(grid, repeat=len(free))), key=deviance)
        logs = _refined(deviance, start) if free else start
        ratios = [0.0, 0.0]
        for i, value in zip(free, logs):
            ratios[i] = float(np.exp(value))
        found.append((deviance(logs), *ratios))
    least = min(f[0] for f in found)
    best = min(f[1:] for f in found if f[0] <= least + 1e-9 + EQUAL * abs(least))
    return best if np.isfinite(least) and max(best) < RATIO_RANGE[1] else None


def multilevel_table(
    df: DataFrame, predictors: Sequence[str], label: str, entity: str, period: str, parts: tuple[str, str] = ("entity", "period"),
) -> DataFrame:
    """Rows (part, name, estimate, std_error): fixed terms, expected effects of entities and periods, variances.

    ``parts`` names the two kinds of effects in the result.  ``period`` may be a predictor as well.  A
    predictor that is a linear combination of earlier ones is left out and NULL.  All values are NULL if
    the likelihood has no maximum (a perfect fit) or there are no more rows than fitted terms.  Rows
    with a NULL take no part.
    """
    names = list(predictors)
    df = df.dropna(subset=list({*names, label, entity, period}))
    plain = fit_linear(df, names, label)
    kept = np.flatnonzero(plain.kept)
    scale = 1.0 / np.sqrt(np.diag(plain.inverse) * max(plain.rows, 1.0))
    periods = [r[0] for r in df.select(period).distinct().orderBy(period).collect()]

    columns = [F.lit(1.0)]
    columns += [(F.col(names[i]).cast("double") - F.lit(float(plain.means[i]))) / F.lit(float(s)) for i, s in zip(kept, scale)]
    columns += [(F.col(period) == F.lit(t)).cast("double") for t in periods]
    columns.append(F.col(label).cast("double") - F.lit(plain.label_mean))
    inputs = [f"_pw_x{i}" for i in range(len(columns))]
    rows = df.select(F.col(entity).cast("string").alias("name"), *[c.alias(n) for c, n in zip(columns, inputs)])
    sums = rows.groupBy("name").agg(F.count(F.lit(1)).alias("_pw_n"), *[F.sum(c).alias(c) for c in inputs])

    best = ratios = None
    if plain.rows > plain.n_coefficients and plain.rss > PERFECT * plain.rows * plain.label_mean**2:
        products = effect_products(rows, sums, inputs, plain.n_coefficients)
        ratios = likeliest_ratios(products)
        best = products.solve(*ratios) if ratios else None

    terms: dict[str, tuple[float, float]] = {}
    effects: list[float | None] = [None] * len(periods)
    variances: list[float | None] = [None] * 3
    expected = F.lit(None).cast("double")
    if best:
        back = np.diag(np.r_[1.0, 1.0 / scale])
        back[0, 1:] = -plain.means[kept] / scale
        estimates, errors = back @ best.coefficients, np.sqrt(np.diag(back @ best.covariance @ back.T))
        estimates[0] += plain.label_mean
        terms = {t: (float(b), float(e)) for t, b, e in zip([INTERCEPT, *[names[i] for i in kept]], estimates, errors)}
        effects = [float(u) for u in best.periods]
        variances = [float(r * best.error) for r in (*ratios, 1.0)]
        left = F.col(inputs[-1])
        for c, value in zip(inputs, [*best.coefficients, *best.periods]):
            left = left - F.lit(float(value)) * F.col(c)
        expected = F.lit(ratios[0]) / (F.lit(1.0) + F.lit(ratios[0]) * F.col("_pw_n")) * left
    found = [("term", t, *terms.get(t, (None, None))) for t in [INTERCEPT, *names]]
    found += [(parts[1], str(t), u, None) for t, u in zip(periods, effects)]
    found += [("variance", name, v, None) for name, v in zip([*parts, "residual"], variances)]
    table = df.sparkSession.createDataFrame(found, "part string, name string, estimate double, std_error double")
    return table.unionByName(sums.select(F.lit(parts[0]).alias("part"), "name", expected.alias("estimate"), F.lit(None).cast("double").alias("std_error")))
