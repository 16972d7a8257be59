"""Penalised regression tuned by cross-validation, from moments by fold.

One scan of the training rows gives the moments (and the minimum and
maximum of each predictor) of every fold.  The training part of fold f is
the merge of the other folds, so its standardisation, centring and Gram
matrix follow without another pass, and the held-out fold's own moments
give its RMSE and squared correlation in closed form.  All 50 penalties x 8
folds x 2 models are then solved on p x p summaries: ridge directly, lasso
by an exact search over signs with warm starts down the penalty path.

A nominal predictor enters as one indicator column per level.  Each training
part leaves out the first level that occurs in it, its baseline; a level that
does not occur there has a constant column, drops out and scores as the baseline.

Conventions: predictors are standardised by the training part's mean and
population standard deviation, the label is centred on its mean, ridge
solves ``(Z'Z/m + (lambda / sd(y)) I) b = Z'(y - ybar)/m`` and lasso
minimises ``|y - ybar - Z b|^2 / (2m) + lambda |b|_1``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.moments import Moments, column_means, moments_from_record, weighted_moments

RIDGE_LOG10_RANGE = (-5.0, 1.3)
LASSO_LOG10_RANGE = (-5.0, -1.7)
LEVELS = 50


def penalty_grid(log10_range: tuple[float, float], levels: int = LEVELS) -> list[float]:
    """``levels`` penalties evenly spaced in log10 over ``log10_range``."""
    lo, hi = log10_range
    return [10 ** (lo + (hi - lo) * k / (levels - 1)) for k in range(levels)]


@dataclass
class Standardised:
    """The training part of a fit in standardised coordinates."""

    kept: np.ndarray      # indices of non-constant predictors
    mean: np.ndarray      # predictor means (kept)
    sd: np.ndarray        # population sds (kept)
    ybar: float
    sd_y: float
    gram: np.ndarray      # Z'Z / m
    cross: np.ndarray     # Z'(y - ybar) / m


def standardise(m: Moments, k: int, constant: np.ndarray) -> Standardised:
    c = m.centred
    mean = m.means
    kept = np.flatnonzero(~constant)
    w = m.weight
    sd = np.sqrt(np.maximum(np.diag(c)[kept] / w, 0.0))
    gram = c[np.ix_(kept, kept)] / w / np.outer(sd, sd)
    cross = c[kept, k] / w / sd
    return Standardised(kept, mean[kept], sd, float(mean[k]), math.sqrt(max(c[k, k] / w, 0.0)), gram, cross)


def ridge_solve(s: Standardised, penalty: float) -> np.ndarray:
    if len(s.kept) == 0:
        return np.zeros(0)
    scale = penalty / s.sd_y if s.sd_y > 0 else 0.0
    return np.linalg.solve(s.gram + scale * np.eye(len(s.kept)), s.cross)


def lasso_solve(s: Standardised, penalty: float, start: np.ndarray | None = None) -> np.ndarray:
    """The exact minimiser of 1/2 b'Gb - c'b + penalty |b|_1, by a search over coefficient signs.

    With the signs given, the optimum solves a linear system.  On the way to it the search stops at
    the lowest of the points where a coefficient reaches zero.  A coefficient enters with the sign of
    its gradient while that exceeds the penalty.  The objective falls at every step, so no signs
    return and the search ends; it also ends when rounding leaves nothing to gain.
    """
    g, c = s.gram, s.cross
    b = np.zeros(len(c)) if start is None else start.copy()
    signs = np.sign(b)

    def objective(x: np.ndarray) -> np.ndarray:
        return 0.5 * np.einsum("...i,ij,...j", x, g, x) - x @ c + penalty * np.abs(x).sum(axis=-1)

    reached, entering = np.inf, -1
    while len(c):
        active = np.flatnonzero(signs)
        aim = np.zeros(len(c))
        if len(active):
            aim[active] = np.linalg.lstsq(g[np.ix_(active, active)], c[active] - penalty * signs[active], rcond=1e-13)[0]
        crossing = active[(b[active] != 0) & (b[active] * aim[active] < 0)]
        shares = np.append(b[crossing] / (b[crossing] - aim[crossing]), 1.0)
        points = b + shares[:, None] * (aim - b)
        points[np.arange(len(crossing)), crossing] = 0.0
        lowest = int(objective(points).argmin())
        value = float(objective(points[lowest]))
        if value >= reached and entering >= 0:
            return b
        turned = lowest < len(crossing) or (np.sign(aim[active]) != signs[active]).any()
        b, signs = points[lowest], np.sign(points[lowest])
        if turned and value < reached:
            reached, entering = value, -1
            continue
        reached = value
        gradient = np.where(signs == 0, c - g @ b, 0.0)
        entering = int(np.abs(gradient).argmax())
        if abs(gradient[entering]) <= penalty * (1 + 1e-12) + 1e-15:
            return b
        signs[entering] = np.sign(gradient[entering])
    return b


def linear_predictor(s: Standardised, beta: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """(a, b) so that the prediction is a + b'x in raw predictor units."""
    b = np.zeros(k)
    b[s.kept] = beta / s.sd
    return s.ybar - float(b[s.kept] @ s.mean), b


def holdout_scores(m: Moments, a: float, b: np.ndarray, k: int) -> tuple[float | None, float | None]:
    """(rmse, rsq) of the prediction a + b'x over the rows summarised by ``m``."""
    if m.weight <= 0:
        return None, None
    c = m.centred
    mean = m.means
    n = m.weight
    bias = mean[k] - a - float(b @ mean[:k])
    sse = n * bias * bias + c[k, k] - 2.0 * float(b @ c[:k, k]) + float(b @ c[:k, :k] @ b)
    rmse = math.sqrt(max(sse, 0.0) / n)
    vy = c[k, k] / n
    vp = float(b @ c[:k, :k] @ b) / n
    cov = float(b @ c[:k, k]) / n
    rsq = float(cov * cov / (vy * vp)) if vy > 0 and vp > 0 and not np.all(b == 0) else None
    return float(rmse), rsq


@dataclass
class FoldSummaries:
    predictors: list[str]
    label: str
    folds: list[int]
    moments: dict[int, Moments]
    minimum: dict[int, np.ndarray]
    maximum: dict[int, np.ndarray]
    nominal: list[list[str]] = field(default_factory=list)

    def training_part(self, fold: int | None) -> tuple[Moments, np.ndarray]:
        """Moments of all folds but ``fold``, and which predictors that part leaves out."""
        others = [f for f in self.folds if f != fold]
        m = self.moments[others[0]]
        for f in others[1:]:
            m = m + self.moments[f]
        lo = np.min([self.minimum[f] for f in others], axis=0)
        hi = np.max([self.maximum[f] for f in others], axis=0)
        left_out = lo == hi
        for indicators in self.nominal:
            occurring = [i for i in map(self.predictors.index, indicators) if hi[i] == 1]
            left_out[occurring[:1]] = True
        return m, left_out


def fold_summaries(train: DataFrame, predictors: Sequence[str], label: str, fold: str = "fold", nominal: Sequence[Sequence[str]] = ()) -> FoldSummaries:
    """Moments, minima and maxima of every fold: two small aggregations.

    ``nominal`` lists the indicator columns of each nominal predictor in the order of its levels.
    """
    cols = [*predictors, label]
    shift = column_means(train, cols)
    mom = weighted_moments(train, cols, by=[fold], shift=shift).collect()
    ext = train.groupBy(fold).agg(
        *[F.min(F.col(c).cast("double")).alias(f"mn{i}") for i, c in enumerate(predictors)],
        *[F.max(F.col(c).cast("double")).alias(f"mx{i}") for i, c in enumerate(predictors)],
    ).collect()
    k = len(predictors)
    moments = {r[fold]: moments_from_record(r, len(cols), shift) for r in mom}
    minimum = {r[fold]: np.array([r[f"mn{i}"] for i in range(k)], dtype=float) for r in ext}
    maximum = {r[fold]: np.array([r[f"mx{i}"] for i in range(k)], dtype=float) for r in ext}
    return FoldSummaries(list(predictors), label, sorted(moments), moments, minimum, maximum, [list(x) for x in nominal])


def tune(summaries: FoldSummaries, model: str, penalties: Sequence[float]) -> list[tuple]:
    """(penalty, fold, rmse, rsq) for every penalty and fold."""
    k = len(summaries.predictors)
    rows = []
    for f in summaries.folds:
        part, constant = summaries.training_part(f)
        s = standardise(part, k, constant)
        start = None
        results = {}
        for lam in sorted(penalties, reverse=True):
            if model == "ridge":
                beta = ridge_solve(s, lam)
            else:
                beta = lasso_solve(s, lam, start)
                start = beta
            a, b = linear_predictor(s, beta, k)
            results[lam] = holdout_scores(summaries.moments[f], a, b, k)
        rows += [(float(lam), int(f), *results[lam]) for lam in penalties]
    return rows


def tuning_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "penalty double, fold int, rmse double, rsq double")


def best_penalty(scores: DataFrame, model: str, metric: str = "rmse") -> DataFrame:
    """The penalty with the best mean score over folds: the lowest ``rmse`` or the highest ``rsq``.

    A mean is NULL if any fold's score is; the smaller penalty wins ties.
    """
    mean = f"mean_{metric}"
    means = scores.groupBy("penalty").agg(F.when(F.count(metric) == F.count(F.lit(1)), F.avg(metric)).alias(mean))
    first = F.col(mean).desc_nulls_last() if metric == "rsq" else F.col(mean).asc_nulls_last()
    best = means.orderBy(first, F.col("penalty").asc()).limit(1)
    return best.select(F.lit(model).alias("model"), "penalty", mean)


@dataclass
class PenalisedFit:
    model: str
    penalty: float
    predictors: list[str]
    standardised: Standardised
    beta: np.ndarray

    def slopes(self) -> dict[str, float]:
        """Change of the prediction by unit of each predictor; 0 for those left out."""
        _, b = linear_predictor(self.standardised, self.beta, len(self.predictors))
        return dict(zip(self.predictors, b.tolist()))

    def coefficients(self) -> list[tuple[str, float]]:
        names = [self.predictors[i] for i in self.standardised.kept]
        return [("(Intercept)", float(self.standardised.ybar)), *zip(names, [float(b) for b in self.beta])]

    def prediction(self):
        a, b = linear_predictor(self.standardised, self.beta, len(self.predictors))
        expr = F.lit(float(a))
        for name, coef in zip(self.predictors, b):
            if coef != 0:
                expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr


def refit(train: DataFrame, predictors: Sequence[str], label: str, model: str, penalty: float) -> PenalisedFit:
    """Refit on all of ``train`` with preprocessing learnt on it."""
    cols = [*predictors, label]
    shift = column_means(train, cols)
    m = moments_from_record(weighted_moments(train, cols, shift=shift).first(), len(cols), shift)
    ext = train.agg(*[(F.min(F.col(c)) == F.max(F.col(c))).alias(f"c{i}") for i, c in enumerate(predictors)]).first()
    constant = np.array([bool(ext[f"c{i}"]) if ext[f"c{i}"] is not None else True for i in range(len(predictors))])
    s = standardise(m, len(predictors), constant)
    beta = ridge_solve(s, penalty) if model == "ridge" else lasso_solve(s, penalty)
    return PenalisedFit(model, penalty, list(predictors), s, beta)


def refit_summaries(summaries: FoldSummaries, model: str, penalty: float) -> PenalisedFit:
    """Refit on the rows of all folds together, from their moments and without another scan."""
    m, left_out = summaries.training_part(None)
    s = standardise(m, len(summaries.predictors), left_out)
    beta = ridge_solve(s, penalty) if model == "ridge" else lasso_solve(s, penalty)
    return PenalisedFit(model, penalty, summaries.predictors, s, beta)
