"""Least squares, median regression and diagnostics against NumPy.

Inputs are small frames built here, with odd rows (a missing label, a
repeated row, an aliased predictor, a planted outlier), plus the model
frame of the smallest scale factor collected for a brute-force check.
"""

from __future__ import annotations

import hashlib
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelwright.operators import regression as rg
from panelwright.plans import inference as inf
from panelwright.plans import jobs


def _frame(spark, seed=7, n=60, outlier=True):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.uniform(0, 5, size=n)
    y = 1.5 + 2.0 * x1 - 0.7 * x2 + rng.standard_t(3, size=n)
    if outlier:
        y[0] += 40.0
    rows = [(float(a), float(b), float(2 * a + 1), float(c)) for a, b, c in zip(x1, x2, y)]
    rows.append(rows[3])  # a repeated row counts twice
    rows.append((0.5, 1.0, 2.0, None))  # a missing label is left out
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")


def _arrays(df, cols, label):
    pdf = df.dropna(subset=[*cols, label]).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])
    return x, pdf[label].to_numpy(float)


def test_ols_matches_numpy_and_flags_aliased(spark):
    df = _frame(spark)
    fit = rg.fit_linear(df, ["x1", "x2", "x3"], "y")
    x, y = _arrays(df, ["x1", "x2"], "y")
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit.kept.tolist() == [True, True, False]
    assert np.allclose([fit.intercept, *fit.slopes[:2]], beta)
    assert np.isnan(fit.slopes[2])
    resid = y - x @ beta
    s2 = resid @ resid / (len(y) - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    table = {r[0]: r for r in rg.coefficient_rows(fit)}
    assert np.allclose([table["(Intercept)"][2], table["x1"][2], table["x2"][2]], se)
    assert table["x3"][1] is None


def test_influence_matches_hat_matrix(spark):
    df = _frame(spark).dropna()
    fit = rg.fit_linear(df, ["x1", "x2"], "y")
    out = rg.influence_measures(df, fit).toPandas()
    x = np.column_stack([np.ones(len(out)), out["x1"], out["x2"]])
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    assert np.allclose(out["leverage"], h)
    e = out["y"] - x @ np.linalg.lstsq(x, out["y"], rcond=None)[0]
    s = np.sqrt(e @ e / (len(e) - 3))
    r = e / (s * np.sqrt(1 - h))
    assert np.allclose(out["std_residual"], r)
    assert np.allclose(out["cooks_distance"], r * r * h / (3 * (1 - h)))


def _exhaustive(x, y, tilt=0.0):
    """The least of sum |y - x b| + tilt . b over all points that fit as many rows as there are columns, with its b."""
    found = []
    for rows in map(list, combinations(range(len(y)), x.shape[1])):
        if abs(np.linalg.det(x[rows])) > 1e-9:
            b = np.linalg.solve(x[rows], y[rows])
            found.append((np.abs(y - x @ b).sum() + np.sum(tilt * b), tuple(b)))
    return min(found)


def test_clustered_errors_match_numpy(spark):
    rng = np.random.default_rng(12)
    state = rng.integers(0, 7, 80)
    x = rng.normal(size=(80, 2)) + state[:, None] + 100
    y = x @ [1.0, -2.0] + rng.normal(size=7)[state] + rng.normal(size=80)
    rows = [(f"s{g}", *map(float, r), float(2 * r[0]), float(v)) for g, r, v in zip(state, x, y)]
    schema = f"state string, a double, b double, a_again double, {inf.LABEL} double"
    frame = spark.createDataFrame(rows, schema)
    design = np.column_stack([np.ones(80), x])
    inverse = np.linalg.inv(design.T @ design)
    residual = y - design @ inverse @ design.T @ y
    sums = np.array([(design * residual[:, None])[state == g].sum(axis=0) for g in range(7)])
    expected = np.sqrt(np.diag(7 / 6 * 79 / 77 * inverse @ sums.T @ sums @ inverse))
    found = {r["term"]: r for r in inf.clustered_errors(frame).collect()}
    assert np.allclose([found[t]["clustered_error"] for t in ("(Intercept)", "a", "b")], expected, rtol=1e-6)
    assert found["a_again"]["estimate"] is None and found["a_again"]["clustered_error"] is None
    one = inf.clustered_errors(frame.withColumn("state", F.lit("same"))).collect()
    assert all(r["std_error"] is None and r["clustered_error"] is None and r["p_value"] is None for r in one)
    assert one[0]["estimate"] is not None


def test_collinearity_and_confounding_match_numpy(spark):
    rng = np.random.default_rng(17)
    x = rng.normal(size=(90, 5)) @ rng.normal(size=(5, 5)) + 50
    y = x @ rng.normal(size=5) + rng.normal(size=90)
    names = [*inf.FOCUS, "c1", "c2"]
    rows = [(*map(float, r), 7.0, float(v)) for r, v in zip(x, y)]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in [*names, "same", inf.LABEL]))

    def fitted(columns, target):
        return np.linalg.lstsq(np.column_stack([np.ones(90), x[:, columns]]), target, rcond=None)[0][1:]

    found = {r["predictor"]: r for r in inf.predictor_collinearity(frame).collect()}
    related = np.corrcoef(x.T) - np.eye(5)
    for j, name in enumerate(names):
        assert np.isclose(found[name]["vif"], np.linalg.inv(np.corrcoef(x.T))[j, j], rtol=1e-6)
        closest = int(np.abs(related[j]).argmax())
        assert found[name]["closest"] == names[closest] and np.isclose(found[name]["correlation"], related[j, closest])
    assert tuple(found["same"])[1:] == (None, None, None)
    twice = inf.predictor_collinearity(frame.withColumn("again", F.col("c1") * 2 - 1)).collect()
    assert {r["predictor"] for r in twice if r["vif"] is None} == {"same", "c1", "again"}

    short, full = fitted([0, 1, 2], y), fitted(range(5), y)
    parts = {(r["term"], r["control"]): r for r in inf.demographic_confounding(frame).collect()}
    for k, term in enumerate(inf.FOCUS):
        assert np.isclose(parts[term, "c2"]["contribution"], full[4] * fitted([0, 1, 2], x[:, 4])[k], rtol=1e-6)
        assert np.isclose(sum(r["contribution"] for (t, _), r in parts.items() if t == term), short[k] - full[k], rtol=1e-6)
        assert parts[term, "same"]["contribution"] == 0


@pytest.mark.parametrize("q", [2, 5])
def test_moments_builtin_and_arrow_agree(spark, q):
    from panelwright.operators.moments import moments_from_record, weighted_moments

    rng = np.random.default_rng(q)
    data = rng.normal(size=(80, q))
    df = spark.createDataFrame([tuple(map(float, r)) + (float(i % 3),) for i, r in enumerate(data)], [*[f"c{i}" for i in range(q)], "g"])
    cols = [f"c{i}" for i in range(q)]
    a = {r["g"]: moments_from_record(r, q, np.zeros(q)) for r in weighted_moments(df, cols, by=["g"]).collect()}
    b = {r["g"]: moments_from_record(r, q, np.zeros(q)) for r in weighted_moments(df, cols, by=["g"], method="arrow").collect()}
    for g in a:
        assert np.allclose(a[g].products, b[g].products) and np.allclose(a[g].sums, b[g].sums)
    assert F is not None


def _picks(n, r, seed=1234):
    """Rows drawn by replicate r, from the md5 of seed:r:j."""
    return [1 + int(hashlib.md5(f"{seed}:{r}:{j}".encode()).hexdigest()[:8], 16) % n for j in range(1, n + 1)]


def _positioned(spark, n=30):
    data = np.random.default_rng(5).normal(size=(n, 3))
    return data, spark.createDataFrame([(i + 1, *map(float, x)) for i, x in enumerate(data)], "position long, a double, b double, y double")
