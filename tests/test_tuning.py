"""Ridge and lasso from moments against Spark ML's own solvers.

The moments path standardises by population sd and centres the label;
Spark ML's ``LinearRegression`` uses the same conventions, so both must
give the same coefficients in raw units.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from panelwright.operators import tuning as tn
from panelwright.plans import inference as inf


def _frame(spark):
    rng = np.random.default_rng(21)
    n = 120
    x = rng.normal(size=(n, 4)) * [1.0, 3.0, 0.2, 10.0] + [0, 5, 1, 100]
    y = 2.0 + x @ np.array([1.5, -0.4, 0.0, 0.05]) + rng.normal(scale=0.5, size=n)
    rows = [tuple(map(float, r)) + (float(v), 7.0) for r, v in zip(x, y)]
    # A constant predictor is dropped before fitting.
    return spark.createDataFrame(rows, "a double, b double, c double, d double, y double, k double")


@pytest.mark.parametrize("model,penalty", [("ridge", 0.3), ("ridge", 0.01), ("lasso", 0.05), ("lasso", 0.2)])
def test_penalised_fit_matches_spark_ml(spark, model, penalty):
    df = _frame(spark)
    preds = ["a", "b", "c", "d", "k"]
    fit = tn.refit(df, preds, "y", model, penalty)
    a, b = tn.linear_predictor(fit.standardised, fit.beta, len(preds))
    assembled = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)
    ml = LinearRegression(
        labelCol="y", regParam=penalty, elasticNetParam=0.0 if model == "ridge" else 1.0, standardization=True,
        tol=1e-12, maxIter=5000, solver="auto" if model == "lasso" else "normal",
    ).fit(assembled)
    assert b[4] == 0.0
    assert np.allclose(b[:4], ml.coefficients.toArray(), rtol=1e-4, atol=1e-6)
    assert np.isclose(a, ml.intercept, rtol=1e-4, atol=1e-6)


def test_lasso_meets_optimality_conditions(spark):
    df = _frame(spark)
    fit = tn.refit(df, ["a", "b", "c", "d"], "y", "lasso", 0.1)
    s, beta = fit.standardised, fit.beta
    grad = s.cross - s.gram @ beta
    active = beta != 0
    assert np.allclose(np.abs(grad[active]), 0.1, atol=1e-8)
    assert np.all(np.abs(grad[~active]) <= 0.1 + 1e-8)


def test_lasso_signs_reach_the_optimum_of_related_predictors():
    rng = np.random.default_rng(2)
    for trial in range(200):
        x = rng.normal(size=(40, 8)) @ rng.normal(size=(8, 8)) + 3 * rng.normal(size=(40, 1))
        x[:, 7] = x[:, 0] if trial % 4 == 0 else x[:, 7]
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        y = z @ rng.normal(size=8) + rng.normal(size=40)
        s = tn.Standardised(np.arange(8), x.mean(axis=0), x.std(axis=0), y.mean(), y.std(), z.T @ z / 40, z.T @ (y - y.mean()) / 40)
        start = None
        for penalty in (1.0, 0.1, 0.001, 1e-5):
            start = tn.lasso_solve(s, penalty, start)
            gradient = s.cross - s.gram @ start
            assert np.all(np.abs(gradient) <= penalty + 1e-9)
            assert np.allclose(gradient[start != 0], penalty * np.sign(start[start != 0]), atol=1e-9)


def _panel(spark, seed=31):
    """Rows of three elections; the region "New" exists in the last one only."""
    rng = np.random.default_rng(seed)
    rows = []
    for year in (2016, 2020, 2024):
        for k in range(24):
            region = "New" if year == 2024 and k % 6 == 0 else ["Cold", "Dry", "Wet"][k % 3]
            margin = float(rng.normal())
            rows.append((year, margin, 0.5 + 0.1 * margin + {"Wet": 0.3, "Dry": 0.1}.get(region, 0.0) + float(rng.normal(0, 0.05)), f"state {k}", region))
    return spark.createDataFrame(rows, f"year int, nat_poll_margin double, {inf.LABEL} double, state string, region string")


def _ridge(rows, predictors, penalty):
    """Ridge as a function of a table, from its definition."""
    x, y = rows[predictors].to_numpy(float), rows[inf.LABEL].to_numpy()
    kept = x.std(axis=0) > 0
    z = (x[:, kept] - x[:, kept].mean(axis=0)) / x[:, kept].std(axis=0)
    beta = np.linalg.solve(z.T @ z / len(y) + penalty / y.std() * np.eye(kept.sum()), z.T @ (y - y.mean()) / len(y)) / x[:, kept].std(axis=0)
    return lambda t: y.mean() + (t[predictors].to_numpy(float)[:, kept] - x[:, kept].mean(axis=0)) @ beta


def _tuned(train, design, metric):
    """The best of the ridge penalties over the folds of ``train``; ``design`` makes the predictors of each part."""
    scores = []
    for penalty in tn.penalty_grid(tn.RIDGE_LOG10_RANGE):
        of_folds = []
        for fold in sorted(set(train["fold"])):
            part, held = train[train["fold"] != fold], train[train["fold"] == fold]
            encode, predictors = design(part)
            predicted, y = _ridge(encode(part), predictors, penalty)(encode(held)), held[inf.LABEL]
            of_folds.append(-np.sqrt(np.mean((y - predicted) ** 2)) if metric == "rmse" else np.corrcoef(y, predicted)[0, 1] ** 2)
        scores.append((np.mean(of_folds), -penalty))
    return -max(scores)[1]


def test_region_effects_match_a_direct_computation(spark):
    frame = _panel(spark).drop("state")
    found = {(r["model"], r["region"]): r for r in inf.region_effects(frame).collect()}
    rows = inf.holdout_split(frame).toPandas()
    train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]

    def design(part):
        levels = sorted(set(part["region"]))[1:]
        return lambda t: t.assign(**{v: (t["region"] == v).astype(float) for v in levels}), ["year", "nat_poll_margin", *levels]

    encode, predictors = design(train)
    predict = _ridge(encode(train), predictors, _tuned(train, design, "rmse"))
    one = test.head(1)
    for region in ("Cold", "Dry", "Wet", "New"):
        effect = predict(encode(one.assign(region=region))) - predict(encode(one.assign(region="Cold")))
        own = test[test["region"] == region]
        error = np.sqrt(np.mean((own[inf.LABEL] - predict(encode(own))) ** 2))
        row = found["ridge", region]
        assert (row["seen"], row["test_rows"]) == (region != "New", len(own))
        assert np.isclose(row["effect"], effect[0], atol=1e-9) and np.isclose(row["test_rmse"], error, rtol=1e-9)
        assert np.isclose(found["lasso", region]["effect"], effect[0], atol=0.05)


def test_holdout_predictions_match_a_direct_computation(spark):
    frame = _panel(spark).drop("region")
    found = {r["state"]: r for r in inf.holdout_predictions(frame).collect()}
    rows = inf.holdout_split(frame.drop("state")).toPandas()
    train = rows[rows["split"] == "train"]
    test = frame.where("year = 2024").toPandas()
    for metric in ("rmse", "rsq"):
        predictors = ["year", "nat_poll_margin"]
        expected = _ridge(train, predictors, _tuned(train, lambda part: (lambda t: t, predictors), metric))(test)
        assert np.allclose([found[s][f"prediction_{metric}"] for s in test["state"]], expected, rtol=1e-9)
