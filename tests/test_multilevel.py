"""The model with entity and period effects against dense matrices. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from panelwright.operators.multilevel import multilevel_table

SCHEMA = "state string, year int, x double, twice double, z double, y double"


def _rows(entity_sd, period_sd, seed=3, states=25, years=6):
    rng = np.random.default_rng(seed)
    by_state, by_year = rng.normal(0, entity_sd, states), rng.normal(0, period_sd, years)
    rows = []
    for s in range(states):
        for t in range(years):
            if (s + t) % 7:
                x, z = rng.normal(), rng.uniform(0, 3) + s / states
                rows.append((f"s{s}", 2000 + 4 * t, x, 2 * x, z, float(4 + 0.5 * x - 0.3 * z + by_state[s] + by_year[t] + rng.normal(0, 0.4))))
    return [*rows, rows[5], ("s1", 2000, None, 1.0, 1.0, 1.0)]


def _dense(rows, variances):
    """Restricted deviance, coefficients, standard errors and effects for given variances."""
    rows = [r for r in rows if r[2] is not None]
    states, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.array([[r[0] == s for s in states] for r in rows], float)
    b = np.array([[r[1] == t for t in years] for r in rows], float)
    x, y = np.array([[1.0, r[1] - 2010, r[2], r[4]] for r in rows]), np.array([r[5] for r in rows])
    v = variances[0] * a @ a.T + variances[1] * b @ b.T + variances[2] * np.eye(len(y))
    w = np.linalg.inv(v)
    cov = np.linalg.inv(x.T @ w @ x)
    beta = cov @ x.T @ w @ y
    left = y - x @ beta
    deviance = np.linalg.slogdet(v)[1] - np.linalg.slogdet(cov)[1] + left @ w @ left
    effects = dict(zip(states, variances[0] * a.T @ w @ left)) | dict(zip(map(str, years), variances[1] * b.T @ w @ left))
    return deviance, beta, np.sqrt(np.diag(cov)), effects


@pytest.mark.parametrize("sds", [(0.8, 0.5), (0.0, 0.6), (0.7, 0.0)])
def test_fit_is_the_restricted_optimum(spark, sds):
    rows = _rows(*sds)
    df = spark.createDataFrame(rows, SCHEMA)
    found = {(r[0], r[1]): (r[2], r[3]) for r in multilevel_table(df, ["year", "x", "twice", "z"], "y", "state", "year", ("state", "election")).collect()}
    variances = np.array([found["variance", k][0] for k in ("state", "election", "residual")])
    least, beta, errors, effects = _dense(rows, variances)
    for i in range(3):
        for factor in (0.99, 1.01):
            changed = variances.copy()
            changed[i] = changed[i] * factor if changed[i] else 1e-4 * (factor > 1)
            assert _dense(rows, changed)[0] >= least - 1e-9
    for name, b, e in zip(["year", "x", "z"], beta[1:], errors[1:]):
        assert found["term", name] == pytest.approx((b, e), rel=1e-6)
    assert found["term", "(Intercept)"][0] == pytest.approx(beta[0] - 2010 * beta[1], rel=1e-6)
    assert found["term", "twice"] == (None, None)
    for name, effect in effects.items():
        part = "state" if name.startswith("s") else "election"
        assert found[part, name][0] == pytest.approx(effect, rel=1e-5, abs=1e-9)


def test_one_row_for_each_entity_leaves_no_entity_variance(spark):
    rng = np.random.default_rng(2)
    rows = [(f"s{i}", 2000 + 4 * (i % 3), float(x), 0.0, 0.0, float(x + rng.normal())) for i, x in enumerate(rng.normal(size=40))]
    found = {(r[0], r[1]): r[2] for r in multilevel_table(spark.createDataFrame(rows, SCHEMA), ["x"], "y", "state", "year").collect()}
    assert found["variance", "entity"] == 0 and found["variance", "residual"] > 0 and found["entity", "s3"] == 0


def test_no_optimum_gives_nulls(spark):
    perfect = [(f"s{i % 4}", 2000 + i % 3, float(i), 0.0, 0.0, 2.0 * i + 1) for i in range(12)]
    for rows in (perfect, perfect[:2], []):
        out = multilevel_table(spark.createDataFrame(rows, SCHEMA), ["x"], "y", "state", "year").collect()
        assert len(out) == 5 + len({r[0] for r in rows}) + len({r[1] for r in rows})
        assert all(r["estimate"] is None for r in out)
