"""Modelling the turnout rate on the model frame.

The label is ``turnout_percentage``; the predictors are every other
model-frame column, in frame order.  Every function takes the model frame
(a DataFrame, ideally checkpointed, since fits read it more than once) and
returns a DataFrame.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators import bootstrap as bs
from panelwright.operators import diagnostics as dg
from panelwright.operators import features as ft
from panelwright.operators import multilevel as ml
from panelwright.operators import regression as rg
from panelwright.operators import robust as rb
from panelwright.operators import smoothing as sm
from panelwright.operators import tuning as tn
from panelwright.operators.moments import Moments, column_means, moments_from_record, weighted_moments
from panelwright.operators.rows import row_positions
from panelwright.session import materialize

log = logging.getLogger(__name__)

LABEL = "turnout_percentage"
TEST_YEAR = 2024
FOCUS = ["year", "nat_poll_margin", "state_prev_margin"]
FOCUS_LABELS = {"year": "Year", "nat_poll_margin": "National Polling Margin", "state_prev_margin": "State Previous Margin"}


def predictors(frame: DataFrame) -> list[str]:
    return [c for c in frame.columns if c != LABEL]


def full_fit(frame: DataFrame) -> rg.LinearFit:
    return rg.fit_linear(frame, predictors(frame), LABEL)


def ols_coefficients(frame: DataFrame) -> DataFrame:
    return rg.coefficient_table(frame.sparkSession, full_fit(frame))


def focus_terms(frame: DataFrame) -> DataFrame:
    """Year and the two margins, estimate, error and p rounded to 4 places."""
    fit = rg.fit_linear(frame, FOCUS, LABEL)
    rows = [(r[0], r[1], r[2], r[4]) for r in rg.focus_rows(rg.coefficient_rows(fit), FOCUS_LABELS)]
    df = frame.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, p_value double")
    return df.select("term", *[F.bround(c, 4).alias(c) for c in ("estimate", "std_error", "p_value")])


def score_rows(frame: DataFrame) -> DataFrame:
    return rg.score_rows(frame, full_fit(frame))


def coefficient_variance(frame: DataFrame) -> DataFrame:
    return rg.variance_table(frame.sparkSession, full_fit(frame))


def t_intervals(frame: DataFrame, conf: float = 0.95) -> DataFrame:
    return rg.t_intervals(frame.sparkSession, full_fit(frame), conf)


def clustered_errors(frame: DataFrame, cluster: str = "state") -> DataFrame:
    """Classical and clustered standard errors of the full fit; ``cluster`` is a label, not a predictor."""
    fit = rg.fit_linear(frame, [c for c in predictors(frame) if c != cluster], LABEL)
    return rg.clustered_table(frame, fit, cluster)


def multilevel_turnout(frame: DataFrame) -> DataFrame:
    """The turnout model with an effect for each state and each election, which share the error between them."""
    names = [c for c in predictors(frame) if c != "state"]
    return ml.multilevel_table(frame, names, LABEL, "state", "year", parts=("state", "election"))


def _frame_moments(frame: DataFrame) -> tuple[list[str], Moments]:
    """Predictors, and the moments of them and the label: every fit among these columns follows without a scan."""
    cols = [*predictors(frame), LABEL]
    shift = column_means(frame, cols)
    return cols[:-1], moments_from_record(weighted_moments(frame, cols, shift=shift).first(), len(cols), shift)


def predictor_collinearity(frame: DataFrame) -> DataFrame:
    """Variance inflation of each predictor, and the other predictor most correlated with it.

    The inflation is NULL for constant predictors and for exact combinations of the others; a constant
    one has no correlation either.
    """
    names, m = _frame_moments(frame)
    spread = np.diag(m.centred)
    constant = spread <= rg.ALIAS_TOLERANCE**2 * (spread + m.weight * m.means**2)
    rows = []
    for j, name in enumerate(names):
        others = [i for i in range(len(names)) if i != j]
        left = rg.solve_moments(m.of([*others, j]), [names[i] for i in others], name).rss
        exact = constant[j] or left <= rg.ALIAS_TOLERANCE**2 * (spread[j] + m.weight * m.means[j] ** 2)
        usable = [] if constant[j] else [i for i in others if not constant[i]]
        related = [float(m.centred[i, j] / math.sqrt(spread[i] * spread[j])) for i in usable]
        closest = max(range(len(related)), key=lambda k: abs(related[k]), default=None)
        rows.append((name, None if exact else max(1.0, float(spread[j] / left)), None if closest is None else names[usable[closest]], None if closest is None else related[closest]))
    return frame.sparkSession.createDataFrame(rows, "predictor string, vif double, closest string, correlation double")


def demographic_confounding(frame: DataFrame) -> DataFrame:
    """How much of each focus term's change between the short and the full model is owed to each further predictor.

    A predictor's part is its own effect in the full model times how it goes along with the term; the
    parts add up to the change.
    """
    names, m = _frame_moments(frame)
    terms, controls = [names.index(t) for t in FOCUS], [i for i, n in enumerate(names) if n not in FOCUS]

    def estimates(inputs: list[int], output: int) -> dict[str, float | None]:
        fit = rg.solve_moments(m.of([*inputs, output]), [names[i] for i in inputs], "")
        return {n: None if math.isnan(b) else float(b) for n, b in zip(fit.predictors, fit.slopes)}

    in_order = sorted(terms)
    short, full = estimates(in_order, len(names)), estimates(list(range(len(names))), len(names))
    rows = []
    for c in controls:
        along = estimates(in_order, c)
        for t in FOCUS:
            left_out = short[t] is None or full[t] is None
            part = None if left_out else (full[names[c]] or 0.0) * along[t]
            rows.append((t, names[c], None if left_out else short[t], None if left_out else full[t], part))
    return frame.sparkSession.createDataFrame(rows, "term string, control string, short_estimate double, full_estimate double, contribution double")


def turnout_poll_curve(frame: DataFrame, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic smooth of turnout on the closeness of the national polls."""
    return dg.loess_curve(frame, "nat_poll_margin", LABEL, points, span).withColumnRenamed("x", "nat_poll_margin")


def residual_spread(frame: DataFrame) -> DataFrame:
    scored = rg.score_rows(frame, full_fit(frame))
    return scored.select("fitted", "residual", F.abs("residual").alias("abs_residual"))


def influence_measures(frame: DataFrame) -> DataFrame:
    return rg.influence_measures(frame, full_fit(frame))


def qq_points(frame: DataFrame) -> DataFrame:
    return dg.qq_points(rg.influence_measures(frame, full_fit(frame)), "std_residual")


def normality_test(frame: DataFrame) -> DataFrame:
    scored = rg.score_rows(frame, full_fit(frame))
    n, w, p = dg.shapiro_wilk(scored, "residual")
    return frame.sparkSession.createDataFrame([(n, w, p)], "n bigint, w double, p_value double")


def loess_curve(frame: DataFrame, points: int = 80, span: float = 0.75) -> DataFrame:
    scored = rg.score_rows(frame, full_fit(frame))
    return dg.loess_curve(scored, "fitted", "residual", points, span)


# --- holdout and folds ----------------------------------------------------------


def train_rows(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("year") != TEST_YEAR)


def test_rows(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("year") == TEST_YEAR)


def holdout_split(frame: DataFrame, folds: int = 8, seed: int = 1234) -> DataFrame:
    """Each row marked train (folds 1..v) or test (no fold)."""
    train = ft.assign_folds(train_rows(frame), frame.columns, folds, seed).withColumn("split", F.lit("train"))
    test = test_rows(frame).withColumn("split", F.lit("test")).withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(test).select(*frame.columns, "split", "fold")


def standardize_predictors(split: DataFrame) -> DataFrame:
    """Predictors centred and scaled by training means and sample sds."""
    cols = [c for c in split.columns if c not in (LABEL, "split", "fold")]
    stats = ft.training_stats(split.filter(F.col("split") == "train"), cols)
    constant = set(ft.constant_columns(stats))
    kept = [c for c in cols if c not in constant]
    out = ft.standardize(split.drop(*constant), stats, kept)
    return out.select(*kept, LABEL, "split", "fold")


def holdout_fit(frame: DataFrame) -> rg.LinearFit:
    return rg.fit_linear(train_rows(frame), predictors(frame), LABEL)


def holdout_rmse(frame: DataFrame) -> DataFrame:
    fit = holdout_fit(frame)
    err = F.col(LABEL) - fit.prediction()
    return test_rows(frame).agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def squared_correlation(y: str | F.Column, pred: F.Column) -> F.Column:
    """(cov_pop)^2 / (var_pop(y) var_pop(pred)); NULL if either is constant."""
    yc = F.col(y) if isinstance(y, str) else y
    cov = F.covar_pop(yc, pred)
    vy, vp = F.var_pop(yc), F.var_pop(pred)
    return F.when((F.count(F.lit(1)) >= 2) & (vy > 0) & (vp > 0), cov * cov / (vy * vp))


def holdout_rsq(frame: DataFrame) -> DataFrame:
    fit = holdout_fit(frame)
    return test_rows(frame).agg(squared_correlation(LABEL, fit.prediction()).alias("rsq"))


# --- the nation-year model ---------------------------------------------------------


def nation_year_frame(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Nation-year urgent-order rate with the overall and prior status margins.

    Orders are first reduced to (customer, year) counts, so the join with
    customers and the shuffle to nation-year move counts, not orders.
    """
    per_customer = orders.groupBy("o_custkey", F.year("o_orderdate").alias("period")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("o_orderstatus") == "F", F.lit(1))).alias("a"),
        F.count(F.when(F.col("o_orderstatus") == "O", F.lit(1))).alias("b"),
        F.count(F.when(F.col("o_orderpriority").isin("1-URGENT", "2-HIGH"), F.lit(1))).alias("hits"),
    )
    cells = per_customer.join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey")).groupBy(
        F.col("c_nationkey").alias("entity"), "period"
    ).agg(*[F.sum(c).cast("double").alias(c) for c in ("n", "a", "b", "hits")])
    overall = cells.groupBy("period").agg(((F.sum("a") - F.sum("b")) / F.sum("n")).alias("margin"))
    prior = cells.select(
        "entity", (F.col("period") + 1).alias("period"), F.abs((F.col("a") - F.col("b")) / F.col("n")).alias("prev_margin")
    )
    return (
        cells.join(overall, "period").join(prior, ["entity", "period"])
        .select("entity", F.col("period").cast("double").alias("period"), F.abs("margin").alias("overall_margin"),
                "prev_margin", (F.col("hits") / F.col("n")).alias("rate"))
    )


def nation_year_ols(orders: DataFrame, customer: DataFrame) -> DataFrame:
    frame = nation_year_frame(orders, customer)
    fit = rg.fit_linear(frame, ["period", "overall_margin", "prev_margin"], "rate")
    return rg.coefficient_table(frame.sparkSession, fit)


# --- penalised models ------------------------------------------------------------



def _training_with_folds(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def fold_summaries(split: DataFrame) -> tn.FoldSummaries:
    train = _training_with_folds(split)
    return tn.fold_summaries(train, [c for c in split.columns if c not in (LABEL, "split", "fold")], LABEL)


def tune_penalty(split: DataFrame, model: str, summaries: tn.FoldSummaries | None = None) -> DataFrame:
    """Cross-validated (penalty, fold, rmse, rsq) for ``ridge`` or ``lasso``."""
    summaries = summaries or fold_summaries(split)
    grid = tn.penalty_grid(tn.RIDGE_LOG10_RANGE if model == "ridge" else tn.LASSO_LOG10_RANGE)
    return tn.tuning_table(split.sparkSession, tn.tune(summaries, model, grid))


def best_penalties(split: DataFrame) -> DataFrame:
    summaries = fold_summaries(split)
    ridge = tn.best_penalty(tune_penalty(split, "ridge", summaries), "ridge")
    lasso = tn.best_penalty(tune_penalty(split, "lasso", summaries), "lasso")
    return ridge.unionByName(lasso)


def refit_models(frame: DataFrame, best: DataFrame) -> list[tn.PenalisedFit]:
    chosen = {r["model"]: r["penalty"] for r in best.collect()}
    train = train_rows(frame)
    return [tn.refit(train, predictors(frame), LABEL, m, chosen[m]) for m in ("ridge", "lasso")]


def refit_best(frame: DataFrame, best: DataFrame) -> DataFrame:
    rows = [(f.model, term, est) for f in refit_models(frame, best) for term, est in f.coefficients()]
    return frame.sparkSession.createDataFrame(rows, "model string, term string, estimate double")


def lasso_nonzero_terms(refitted: DataFrame) -> DataFrame:
    return refitted.filter((F.col("model") == "lasso") & (F.col("estimate") != 0)).select("term", "estimate")


def compare_models(frame: DataFrame, best: DataFrame) -> DataFrame:
    """Test RMSE of least squares, ridge and lasso, each fitted on training rows."""
    ols = holdout_fit(frame)
    fits = {f.model: f.prediction() for f in refit_models(frame, best)}
    preds = {"ols": ols.prediction(), **fits}
    test = test_rows(frame)
    aggs = [F.sqrt(F.avg((F.col(LABEL) - p) * (F.col(LABEL) - p))).alias(m) for m, p in preds.items()]
    wide = test.agg(*aggs)
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("estimate")) for m in preds])))
    return long.select("method", F.bround("estimate", 3).alias("estimate"))


def holdout_predictions(frame: DataFrame, label: str = "state") -> DataFrame:
    """Observed and predicted test turnout, by ridge tuned for the least error and for the best correlation.

    ``label`` names the rows and plays no part in the model or in the order behind the folds.
    """
    train = train_rows(frame).drop(label)
    summaries = tn.fold_summaries(ft.assign_folds(train, train.columns), predictors(train), LABEL)
    scores = tune_penalty(train, "ridge", summaries)
    chosen = {m: tn.best_penalty(scores, "ridge", m).first()["penalty"] for m in ("rmse", "rsq")}
    fits = {m: tn.refit_summaries(summaries, "ridge", p) for m, p in chosen.items()}
    return test_rows(frame).select(label, LABEL, *[fit.prediction().alias(f"prediction_{m}") for m, fit in fits.items()])


def region_effects(frame: DataFrame, nominal: str = "region") -> DataFrame:
    """Tuned ridge and lasso with a nominal predictor: each level's effect and its error on the test rows.

    Levels are compared with the first one in the training rows, as are those that only test rows have.
    """
    train = ft.assign_folds(train_rows(frame), frame.columns)
    encoded, indicators = ft.level_indicators(train, train, nominal)
    numeric = [c for c in predictors(frame) if c != nominal]
    summaries = tn.fold_summaries(materialize(encoded), [*numeric, *indicators], LABEL, nominal=[indicators])
    effects, errors = [], []
    is_test = F.col("year") == TEST_YEAR
    for model in ("ridge", "lasso"):
        best = tn.best_penalty(tune_penalty(frame, model, summaries), model).first()
        fit = tn.refit_summaries(summaries, model, best["penalty"])
        slopes = fit.slopes()
        effects += [(model, name.removeprefix(f"{nominal}="), slopes[name]) for name in indicators]
        error = F.col(LABEL) - fit.prediction()
        errors.append(F.sqrt(F.avg(F.when(is_test, error * error))).alias(model))
    rows, _ = ft.level_indicators(frame, train, nominal)
    levels = rows.groupBy(nominal).agg(F.max(~is_test).alias("seen"), F.count_if(is_test).alias("test_rows"), *errors)
    long = levels.unpivot([nominal, "seen", "test_rows"], ["ridge", "lasso"], "model", "test_rmse")
    known = frame.sparkSession.createDataFrame(effects, f"model string, `{nominal}` string, effect double")
    joined = long.join(known, ["model", nominal], "left")
    return joined.select("model", nominal, "seen", F.coalesce("effect", F.lit(0.0)).alias("effect"), "test_rows", "test_rmse")


# --- bootstrap ----------------------------------------------------------------------

REPLICATES = 10_000
SEED = 1234
INTERVAL_LABELS = {"year": "Year", "nat_poll_margin": "National Poll Margin", "state_prev_margin": "State Previous Margin"}


def positioned(frame: DataFrame) -> DataFrame:
    """Model-frame rows numbered 1..n in ascending order of all columns."""
    return row_positions(frame, frame.columns, "position")


def bootstrap_samples(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    n = frame.count()
    return bs.bootstrap_samples(frame.sparkSession, n, replicates, seed)


def pairs_bootstrap(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    return bs.pairs_bootstrap(positioned(frame), predictors(frame), LABEL, replicates, seed)


def residual_bootstrap(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    return bs.residual_bootstrap(positioned(frame), full_fit(frame), replicates, seed)


def _original(fit: rg.LinearFit) -> dict:
    return {t: (None if math.isnan(e) else float(e)) for t, e in zip(fit.terms, fit.estimates)}


def bca_pairs(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED, conf: float = 0.95) -> DataFrame:
    fit = full_fit(frame)
    reps = materialize(pairs_bootstrap(frame, replicates, seed))
    return bs.bca_intervals(reps, _original(fit), bs.jackknife_acceleration(frame, fit), conf)


def bca_residual(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED, conf: float = 0.95) -> DataFrame:
    fit = full_fit(frame)
    reps = materialize(residual_bootstrap(frame, replicates, seed))
    e = F.col(LABEL).cast("double") - fit.prediction()
    m = frame.agg(F.sum(e * e * e).alias("s3"), F.sum(e * e).alias("s2")).first()
    accel = {t: 0.0 for t in fit.terms}
    accel[rg.INTERCEPT] = m["s3"] / (6.0 * m["s2"] ** 1.5) if m["s2"] else 0.0
    return bs.bca_intervals(reps, _original(fit), accel, conf)


def compare_intervals(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """t, pairs-BCa and residual-BCa 95% bounds for year and the two margins."""
    t = t_intervals(frame)
    np_ = bca_pairs(frame, replicates, seed).withColumnsRenamed({"lower": "np_lower", "upper": "np_upper"})
    res = bca_residual(frame, replicates, seed).withColumnsRenamed({"lower": "res_lower", "upper": "res_upper"})
    joined = t.join(np_, "term", "left").join(res, "term", "left").filter(F.col("term").isin(list(INTERVAL_LABELS)))
    label = F.col("term")
    for k, v in INTERVAL_LABELS.items():
        label = F.when(F.col("term") == k, F.lit(v)).otherwise(label)
    return joined.select(label.alias("term"), "lower", "upper", "np_lower", "np_upper", "res_lower", "res_upper")


def bootstrap_histogram(frame: DataFrame, replicates: int = REPLICATES, seed: int = SEED, bins: int = 30) -> DataFrame:
    return bs.bootstrap_histogram(materialize(pairs_bootstrap(frame, replicates, seed)), bins)


def mean_and_correlation(weight: F.Column) -> list[F.Column]:
    """Weighted mean turnout and its weighted correlation with the prior margin."""
    y, x = F.col(LABEL), F.col("state_prev_margin")
    sw = F.sum(weight)
    my, mx = F.sum(weight * y) / sw, F.sum(weight * x) / sw
    cov = F.sum(weight * x * y) / sw - mx * my
    vx = F.sum(weight * x * x) / sw - mx * mx
    vy = F.sum(weight * y * y) / sw - my * my
    return [my.alias("mean_turnout"), (cov / F.sqrt(vx * vy)).alias("turnout_margin_correlation")]


def bootstrap_statistic(frame: DataFrame, statistic=mean_and_correlation, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    return bs.bootstrap_statistic(positioned(frame), statistic, replicates, seed)


# --- robust and weighted fits ---------------------------------------------------------


def median_regression(frame: DataFrame) -> DataFrame:
    """LAD coefficients with the achieved objective on every row."""
    fit = rb.median_regression(frame, predictors(frame), LABEL)
    rows = [(t, e, fit.objective) for t, e in fit.estimates()]
    return frame.sparkSession.createDataFrame(rows, "term string, estimate double, objective double")


def quantile_intervals(frame: DataFrame, conf: float = 0.95) -> DataFrame:
    rows = rb.rank_bounds(frame, predictors(frame), LABEL, conf)
    return frame.sparkSession.createDataFrame(rows, "term string, estimate double, lower double, upper double")


def variance_weights(frame: DataFrame) -> DataFrame:
    """Per-row weights 1 / smooth(|residual| on fitted)^2 from the full fit."""
    return sm.variance_weights(rg.score_rows(frame, full_fit(frame)))


def wls_coefficients(frame: DataFrame) -> DataFrame:
    """Weighted least squares with the residual-smoother weights."""
    weighted = materialize(variance_weights(frame))
    fit = rg.fit_linear(weighted, predictors(frame), LABEL, weight="weight")
    return rg.coefficient_table(frame.sparkSession, fit)


def weighted_residual_spread(frame: DataFrame) -> DataFrame:
    """Fitted values of the weighted fit against raw and sqrt(weight)-scaled residuals.

    Weighting leaves the raw residuals as uneven as before; the scaled
    residuals are the ones whose spread the weights should even out.
    """
    weighted = materialize(variance_weights(frame).drop("fitted", "residual", "abs_residual", "smooth"))
    fit = rg.fit_linear(weighted, predictors(frame), LABEL, weight="weight")
    scored = rg.score_rows(weighted, fit)
    scaled = F.sqrt("weight") * F.col("residual")
    return scored.select(
        "fitted", "residual", F.abs("residual").alias("abs_residual"), "weight",
        scaled.alias("weighted_residual"), F.abs(scaled).alias("abs_weighted_residual"),
    )


# --- per-entity functions ------------------------------------------------------------


def state_trend(pdf):
    """Least-squares turnout trend of one state's panel rows."""
    import numpy as np
    import pandas as pd

    pdf = pdf.dropna(subset=["year", LABEL])
    n = len(pdf)
    slope = intercept = None
    if n >= 2 and pdf["year"].nunique() > 1:
        slope, intercept = np.polyfit(pdf["year"].astype(float), pdf[LABEL].astype(float), 1)
    return pd.DataFrame({
        "state": [pdf["state"].iloc[0] if n else None], "elections": [n],
        "mean_turnout": [float(pdf[LABEL].mean()) if n else None],
        "turnout_slope": [None if slope is None else float(slope)],
        "turnout_intercept": [None if intercept is None else float(intercept)],
    })


STATE_TREND_SCHEMA = "state string, elections long, mean_turnout double, turnout_slope double, turnout_intercept double"
