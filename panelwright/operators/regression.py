"""Least-squares fits solved from moments.

Spark computes the moments; the driver solves the p x p system, which is
all that ever leaves the executors.  Per-row results (fitted values,
residuals, leverage) are then plain column expressions with the fitted
coefficients as literals, so scoring stays inside whole-stage codegen.

A predictor that is (numerically) a linear combination of the intercept and
earlier predictors is *aliased*: it is left out of the fit and reported
with NULL values, the way a pivoting QR decomposition with tolerance 1e-7
treats it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.functions.distributions import t_quantile, t_two_sided_p
from panelwright.operators.moments import Moments, column_means, moments_from_record, weighted_moments

INTERCEPT = "(Intercept)"
ALIAS_TOLERANCE = 1e-7


@dataclass
class LinearFit:
    """An ordinary or weighted least-squares fit with an intercept."""

    predictors: list[str]
    label: str
    intercept: float
    slopes: np.ndarray          # NaN for aliased predictors
    kept: np.ndarray            # boolean mask over predictors
    means: np.ndarray           # weighted predictor means
    label_mean: float
    inverse: np.ndarray         # inverse centred cross-products of kept predictors
    rows: float
    weight: float
    rss: float
    df_resid: float
    extra: dict = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.predictors]

    @property
    def n_coefficients(self) -> int:
        return 1 + int(self.kept.sum())

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def estimates(self) -> np.ndarray:
        return np.concatenate([[self.intercept], self.slopes])

    def covariance(self) -> np.ndarray:
        """s^2 (X'WX)^-1 over all terms, NaN rows and columns for aliased ones."""
        p = 1 + len(self.predictors)
        cov = np.full((p, p), np.nan)
        idx = np.flatnonzero(self.kept)
        mk = self.means[idx]
        s2 = self.sigma2
        inv = self.inverse
        cov[0, 0] = s2 * (1.0 / self.weight + mk @ inv @ mk)
        cross = -s2 * inv @ mk
        cov[0, 1 + idx] = cross
        cov[1 + idx, 0] = cross
        cov[np.ix_(1 + idx, 1 + idx)] = s2 * inv
        return cov

    def variances(self) -> np.ndarray:
        return np.diag(self.covariance())

    def std_errors(self) -> np.ndarray:
        v = self.variances()
        return np.sqrt(np.where(v >= 0, v, np.nan))

    # --- column expressions ---------------------------------------------------

    def prediction(self) -> Column:
        """intercept + sum of slope x predictor; aliased terms add nothing."""
        expr = F.lit(float(self.intercept))
        for name, b, k in zip(self.predictors, self.slopes, self.kept):
            if k:
                expr = expr + F.lit(float(b)) * F.col(name).cast("double")
        return expr

    def leverage(self, weight: Column | None = None) -> Column:
        """h = w x'(X'WX)^-1 x, written as 1/sum(w) + d' C^-1 d with d = x - mean."""
        idx = np.flatnonzero(self.kept)
        d = [F.col(self.predictors[i]).cast("double") - F.lit(float(self.means[i])) for i in idx]
        inv = self.inverse
        quad = F.lit(1.0 / self.weight)
        for a in range(len(idx)):
            quad = quad + F.lit(float(inv[a, a])) * d[a] * d[a]
            for b in range(a + 1, len(idx)):
                quad = quad + F.lit(float(2.0 * inv[a, b])) * d[a] * d[b]
        return quad if weight is None else weight * quad


def solve_moments(
    m: Moments,
    predictors: Sequence[str],
    label: str,
    frequency_weights: bool = False,
    tolerance: float = ALIAS_TOLERANCE,
) -> LinearFit:
    """Least squares from the moments of ``[*predictors, label]``.

    With ``frequency_weights`` a weight counts rows (bootstrap draws), so
    the residual degrees of freedom use the total weight; otherwise they
    use the row count, as for precision weights.
    """
    k = len(predictors)
    c = m.centred
    cxx, cxy, cyy = c[:k, :k], c[:k, k], c[k, k]
    means = m.means
    mx, my = means[:k], means[k]
    raw_norm = np.diag(cxx) + m.weight * mx * mx
    kept: list[int] = []
    for j in range(k):
        if raw_norm[j] <= 0 or cxx[j, j] <= 0:
            continue
        if kept:
            a = cxx[np.ix_(kept, kept)]
            b = cxx[kept, j]
            try:
                resid = cxx[j, j] - b @ np.linalg.solve(a, b)
            except np.linalg.LinAlgError:
                continue
        else:
            resid = cxx[j, j]
        if resid > tolerance * tolerance * raw_norm[j]:
            kept.append(j)
    mask = np.zeros(k, dtype=bool)
    mask[kept] = True
    slopes = np.full(k, np.nan)
    if kept:
        a = cxx[np.ix_(kept, kept)]
        inverse = np.linalg.inv(a)
        beta = inverse @ cxy[kept]
        slopes[kept] = beta
        rss = float(cyy - cxy[kept] @ beta)
        intercept = float(my - mx[kept] @ beta)
    else:
        inverse = np.zeros((0, 0))
        rss = float(cyy)
        intercept = float(my)
    n = m.weight if frequency_weights else m.rows
    return LinearFit(
        predictors=list(predictors), label=label, intercept=intercept, slopes=slopes, kept=mask,
        means=mx, label_mean=float(my), inverse=inverse, rows=float(n), weight=float(m.weight),
        rss=max(rss, 0.0), df_resid=float(n - 1 - len(kept)),
    )


def fit_linear(
    df: DataFrame,
    predictors: Sequence[str],
    label: str,
    weight: str | Column | None = None,
    frequency_weights: bool = False,
) -> LinearFit:
    """Fit least squares of ``label`` on ``predictors`` with an intercept.

    Two small aggregations: the column means (used as the shift) and the
    moments.  Only O(p^2) numbers reach the driver.
    """
    cols = [*predictors, label]
    df = df.dropna(subset=cols)
    shift = column_means(df, cols)
    row = weighted_moments(df, cols, weight, shift=shift).first()
    return solve_moments(moments_from_record(row, len(cols), shift), predictors, label, frequency_weights)


def _num(x) -> float | None:
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else float(x)


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def coefficient_rows(fit: LinearFit) -> list[tuple]:
    """(term, estimate, std_error, statistic, p_value); NULLs for aliased terms."""
    est = fit.estimates
    se = fit.std_errors()
    rows = []
    for i, term in enumerate(fit.terms):
        e, s = _num(est[i]), _num(se[i])
        t = e / s if e is not None and s not in (None, 0.0) else None
        p = t_two_sided_p(t, fit.df_resid) if t is not None else None
        rows.append((term, e, s, t, p))
    return rows


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """The coefficient table as a (p-row) DataFrame."""
    return spark.createDataFrame(coefficient_rows(fit), COEFFICIENT_SCHEMA)


def variance_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    est, var = fit.estimates, fit.variances()
    rows = [(t, _num(est[i]), _num(var[i])) for i, t in enumerate(fit.terms)]
    return spark.createDataFrame(rows, "term string, estimate double, variance double")


def clustered_covariance(df: DataFrame, fit: LinearFit, cluster: str) -> tuple[np.ndarray, int]:
    """Covariance of the kept terms that allows for dependent rows within a cluster, and the number of clusters.

    Score vectors (residual times the intercept and each centred predictor) are summed by cluster; the
    outer products of these sums stand between two copies of the inverse design moments.  One
    aggregation to clusters and one of their products; a p x p matrix reaches the driver.
    """
    names = [p for p, k in zip(fit.predictors, fit.kept) if k]
    means = fit.means[fit.kept]
    scored = score_rows(df.dropna(subset=[*fit.predictors, fit.label]), fit, "_pw_fitted", "_pw_e")
    scores = [F.sum("_pw_e").alias("_pw_u0")]
    scores += [F.sum(F.col("_pw_e") * (F.col(n).cast("double") - F.lit(float(m)))).alias(f"_pw_u{i + 1}") for i, (n, m) in enumerate(zip(names, means))]
    clusters = scored.groupBy(cluster).agg(*scores)
    size = len(scores)
    summed = moments_from_record(weighted_moments(clusters, [f"_pw_u{i}" for i in range(size)]).first(), size, np.zeros(size))
    bread = np.zeros((size, size))
    bread[0, 0] = 1.0 / fit.weight
    bread[1:, 1:] = fit.inverse
    to_terms = np.eye(size)
    to_terms[0, 1:] = -means
    groups = int(summed.rows)
    if groups < 2 or fit.df_resid <= 0:
        return np.full((size, size), np.nan), groups
    scale = groups / (groups - 1) * (fit.rows - 1) / fit.df_resid
    return scale * to_terms @ bread @ summed.products @ bread @ to_terms.T, groups


def clustered_table(df: DataFrame, fit: LinearFit, cluster: str) -> DataFrame:
    """Each term with its classical and its clustered standard error, and the t test by the latter."""
    covariance, groups = clustered_covariance(df, fit, cluster)
    errors = np.full(len(fit.terms), np.nan)
    errors[np.r_[True, fit.kept]] = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    rows = []
    for term, estimate, classical, error in zip(fit.terms, map(_num, fit.estimates), map(_num, fit.std_errors()), map(_num, errors)):
        statistic = estimate / error if estimate is not None and error else None
        rows.append((term, estimate, None if error is None else classical, error, statistic, t_two_sided_p(statistic, groups - 1)))
    return df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, clustered_error double, statistic double, p_value double")


def t_interval_rows(fit: LinearFit, conf: float = 0.95, digits: int | None = 4) -> list[tuple]:
    """(term, lower, upper): estimate -+ t quantile x std_error."""
    q = t_quantile(0.5 + conf / 2.0, fit.df_resid)
    out = []
    for term, e, s, _, _ in coefficient_rows(fit):
        if e is None or s is None or q is None:
            out.append((term, None, None))
        else:
            out.append((term, e - q * s, e + q * s))
    return out


def t_intervals(spark: SparkSession, fit: LinearFit, conf: float = 0.95, digits: int = 4) -> DataFrame:
    """Classical t intervals, rounded half to even on the executors."""
    df = spark.createDataFrame(t_interval_rows(fit, conf), "term string, lower double, upper double")
    return df.select("term", F.bround("lower", digits).alias("lower"), F.bround("upper", digits).alias("upper"))


def score_rows(df: DataFrame, fit: LinearFit, fitted: str = "fitted", residual: str = "residual") -> DataFrame:
    """Add the fitted value and residual (observed - fitted) to every row."""
    return df.withColumn(fitted, fit.prediction()).withColumn(
        residual, F.col(fit.label).cast("double") - F.col(fitted)
    )


def influence_measures(df: DataFrame, fit: LinearFit, weight: Column | None = None) -> DataFrame:
    """Fitted, residual, leverage, standardised residual and Cook's distance."""
    s = math.sqrt(fit.sigma2) if fit.sigma2 >= 0 else float("nan")
    p = fit.n_coefficients
    scored = score_rows(df, fit).withColumn("leverage", fit.leverage(weight))
    w_root = F.lit(1.0) if weight is None else F.sqrt(weight)
    one_minus = F.lit(1.0) - F.col("leverage")
    std = F.when(one_minus > 1e-12, w_root * F.col("residual") / (F.lit(s) * F.sqrt(one_minus)))
    return scored.withColumn("std_residual", std).withColumn(
        "cooks_distance",
        F.when(one_minus > 1e-12, F.col("std_residual") * F.col("std_residual") * F.col("leverage") / (F.lit(float(p)) * one_minus)),
    )


def focus_rows(rows: list[tuple], labels: dict[str, str]) -> list[tuple]:
    """Keep and relabel chosen terms of a table of rows keyed by term."""
    return [(labels[r[0]], *r[1:]) for r in rows if r[0] in labels]
