"""Runnable jobs: each takes a Spark session and the folder of source tables.

These wire the source tables into the builders of ``plans.election`` and
``plans.inference`` and return a DataFrame; nothing is collected except
fixed-size model summaries.  The folder holds one ``<table>.parquet`` per
source: vote_returns, polls, party_rules, turnout_history, turnout_latest,
employment, income, patches, age_sex, race and state_codes (plus orders and
customer for the nation-year model).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.plans import election as el
from panelwright.plans import inference as inf
from panelwright.session import materialize
from panelwright.sources.csv import csv_sink
from panelwright.sources.tables import Tables

log = logging.getLogger(__name__)


# --- sources to measures -----------------------------------------------------


def latest_returns(spark: SparkSession, folder: str) -> DataFrame:
    returns = Tables(spark, folder).vote_returns
    el.conflicting_releases(returns)
    return el.latest_returns(returns)


def party_share_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return el.party_share_pivot(el.latest_returns(Tables(spark, folder).vote_returns))


def top_two_lines(spark: SparkSession, folder: str) -> DataFrame:
    return el.top_two_lines(el.latest_returns(Tables(spark, folder).vote_returns))


def prior_state_margin(spark: SparkSession, folder: str) -> DataFrame:
    return el.prior_state_margin(el.latest_returns(Tables(spark, folder).vote_returns))


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    return el.release_changes(Tables(spark, folder).vote_returns)


def pollster_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.pollster_accuracy(t.polls, t.party_rules, t.vote_returns)


def classify_nominees(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.classify_nominees(t.polls, t.party_rules)


def national_poll_margin(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.national_poll_margin(t.polls, t.party_rules)


def clean_turnout_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return el.clean_turnout_numbers(Tables(spark, folder).turnout_history)


def harmonized_turnout(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.harmonized_turnout(t.turnout_history, t.turnout_latest)


def patched_employment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.patched_employment(t.employment, t.patches, t.state_codes)


def income_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.income_per_capita(t.income, t.patches, t.state_codes)


def age_sex_shares(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.age_sex_shares(t.age_sex, t.state_codes)


def race_shares(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.race_shares(t.race, t.state_codes)


def employment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return el.employment_trend(patched_employment(spark, folder))


def income_trend(spark: SparkSession, folder: str) -> DataFrame:
    return el.income_trend(income_per_capita(spark, folder))


def age_sex_trend(spark: SparkSession, folder: str) -> DataFrame:
    return el.age_sex_trend(age_sex_shares(spark, folder))


def race_trend(spark: SparkSession, folder: str) -> DataFrame:
    return el.race_trend(race_shares(spark, folder))


def share_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    return el.share_sum_check(age_sex_trend(spark, folder), race_trend(spark, folder))


# --- the panel -----------------------------------------------------------------


def joined_panel(spark: SparkSession, folder: str, poll_margin: DataFrame | None = None) -> DataFrame:
    """Every spine row from 2000 with all measures joined, before completeness.

    The margins of single pollsters are joined unless ``poll_margin`` has others by year.
    """
    t = Tables(spark, folder)
    latest = el.latest_returns(t.vote_returns)
    return el.joined_panel(
        el.panel_spine(t.vote_returns, t.turnout_latest),
        poll_margin or el.national_poll_margin(t.polls, t.party_rules),
        el.prior_state_margin(latest),
        el.harmonized_turnout(t.turnout_history, t.turnout_latest),
        income_trend(spark, folder),
        age_sex_trend(spark, folder),
        race_trend(spark, folder),
    )


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The complete-row panel, lazily (no write, no reports)."""
    return el.complete_rows(joined_panel(spark, folder))


def publish_panel(panel: DataFrame, joined: DataFrame, path: str) -> None:
    """Write the panel as one CSV data set in place of an earlier one, and report its checks."""
    csv_sink(panel, path, mode="overwrite")
    lost = el.panel_coverage(joined).filter(F.col("dropped")).count()
    log.warning("panel: %d states lost every row to missing values", lost)
    repeats = panel.groupBy("state", "year").count().filter(F.col("count") > 1).count()
    if repeats:
        log.warning("panel: %d (state, year) keys appear more than once", repeats)


def assemble_panel(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build, write (CSV, header, replacing earlier output) and check the panel.

    The data set lies at ``output``, by default in the warehouse folder, which outlives the session.
    The returned panel does not depend on it, so a later run may replace it.
    """
    joined = materialize(joined_panel(spark, folder))
    panel = el.complete_rows(joined)
    publish_panel(panel, joined, output or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/state_election_panel")
    return panel


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return el.panel_coverage(joined_panel(spark, folder))


def panel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return el.panel_gaps(joined_panel(spark, folder))


def missing_figures(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    gaps = el.panel_gaps(joined_panel(spark, folder, el.averaged_poll_margin(t.poll_averages)))
    return el.missing_figures(gaps, el.absent_figures(t.income, t.patches, t.age_sex, t.race, t.state_codes))


def employment_rate_panel(spark: SparkSession, folder: str) -> DataFrame:
    return el.employment_rate_panel(build_panel(spark, folder), employment_trend(spark, folder))


def state_population_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return el.state_population_counts({"age_sex": t.age_sex, "race": t.race}, t.state_codes)


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    return el.model_frame(build_panel(spark, folder))


# --- modelling ---------------------------------------------------------------------



def prepared_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The model frame, checkpointed once so every fit pass reuses it."""
    return materialize(model_frame(spark, folder))


def averaged_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The model frame with the state kept as a label, its poll margins averaged over all pollsters."""
    margin = el.averaged_poll_margin(Tables(spark, folder).poll_averages)
    return el.model_frame(el.complete_rows(joined_panel(spark, folder, margin)), labels=("state",))


def nation_year_ols(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inf.nation_year_ols(t.orders, t.customer)


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return inf.ols_coefficients(prepared_frame(spark, folder))


def focus_terms(spark: SparkSession, folder: str) -> DataFrame:
    return inf.focus_terms(prepared_frame(spark, folder))


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    return inf.score_rows(prepared_frame(spark, folder))


def coefficient_variance(spark: SparkSession, folder: str) -> DataFrame:
    return inf.coefficient_variance(prepared_frame(spark, folder))


def t_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return inf.t_intervals(prepared_frame(spark, folder))


def clustered_errors(spark: SparkSession, folder: str) -> DataFrame:
    return inf.clustered_errors(materialize(el.model_frame(build_panel(spark, folder), labels=("state",))))


def multilevel_turnout(spark: SparkSession, folder: str) -> DataFrame:
    return inf.multilevel_turnout(materialize(averaged_frame(spark, folder)))


def turnout_poll_curve(spark: SparkSession, folder: str) -> DataFrame:
    return inf.turnout_poll_curve(materialize(averaged_frame(spark, folder).drop("state")))


def predictor_collinearity(spark: SparkSession, folder: str) -> DataFrame:
    return inf.predictor_collinearity(materialize(averaged_frame(spark, folder).drop("state")))


def demographic_confounding(spark: SparkSession, folder: str) -> DataFrame:
    return inf.demographic_confounding(materialize(averaged_frame(spark, folder).drop("state")))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return inf.holdout_predictions(materialize(averaged_frame(spark, folder)))


def state_region_effects(spark: SparkSession, folder: str) -> DataFrame:
    frame = el.with_regions(averaged_frame(spark, folder), Tables(spark, folder).state_regions)
    return inf.region_effects(materialize(frame.drop("state")))


def residual_spread(spark: SparkSession, folder: str) -> DataFrame:
    return inf.residual_spread(prepared_frame(spark, folder))


def influence_measures(spark: SparkSession, folder: str) -> DataFrame:
    return inf.influence_measures(prepared_frame(spark, folder))


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    return inf.qq_points(prepared_frame(spark, folder))


def normality_test(spark: SparkSession, folder: str) -> DataFrame:
    return inf.normality_test(prepared_frame(spark, folder))


def loess_curve(spark: SparkSession, folder: str) -> DataFrame:
    return inf.loess_curve(prepared_frame(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return inf.holdout_split(prepared_frame(spark, folder))


def standardize_predictors(spark: SparkSession, folder: str) -> DataFrame:
    return inf.standardize_predictors(holdout_split(spark, folder))


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return inf.holdout_rmse(prepared_frame(spark, folder))


def holdout_rsq(spark: SparkSession, folder: str) -> DataFrame:
    return inf.holdout_rsq(prepared_frame(spark, folder))


def tune_ridge_penalty(spark: SparkSession, folder: str) -> DataFrame:
    return inf.tune_penalty(holdout_split(spark, folder), "ridge")


def tune_lasso_penalty(spark: SparkSession, folder: str) -> DataFrame:
    return inf.tune_penalty(holdout_split(spark, folder), "lasso")


def best_penalty(spark: SparkSession, folder: str) -> DataFrame:
    return inf.best_penalties(holdout_split(spark, folder))


def refit_best(spark: SparkSession, folder: str) -> DataFrame:
    frame = prepared_frame(spark, folder)
    return inf.refit_best(frame, inf.best_penalties(inf.holdout_split(frame)))


def lasso_nonzero_terms(spark: SparkSession, folder: str) -> DataFrame:
    return inf.lasso_nonzero_terms(refit_best(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    frame = prepared_frame(spark, folder)
    return inf.compare_models(frame, inf.best_penalties(inf.holdout_split(frame)))


def bootstrap_samples(spark: SparkSession, folder: str) -> DataFrame:
    return inf.bootstrap_samples(prepared_frame(spark, folder))


def pairs_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return inf.pairs_bootstrap(prepared_frame(spark, folder))


def residual_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return inf.residual_bootstrap(prepared_frame(spark, folder)).filter(F.col("replicate") > 0)


def bca_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return inf.bca_pairs(prepared_frame(spark, folder))


def bca_residual(spark: SparkSession, folder: str) -> DataFrame:
    return inf.bca_residual(prepared_frame(spark, folder))


def compare_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return inf.compare_intervals(prepared_frame(spark, folder))


def bootstrap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return inf.bootstrap_histogram(prepared_frame(spark, folder))


def bootstrap_statistic(spark: SparkSession, folder: str) -> DataFrame:
    return inf.bootstrap_statistic(prepared_frame(spark, folder))


def median_regression(spark: SparkSession, folder: str) -> DataFrame:
    return inf.median_regression(prepared_frame(spark, folder))


def quantile_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return inf.quantile_intervals(prepared_frame(spark, folder))


def variance_weights(spark: SparkSession, folder: str) -> DataFrame:
    return inf.variance_weights(prepared_frame(spark, folder))


def wls_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return inf.wls_coefficients(prepared_frame(spark, folder))


def weighted_residual_spread(spark: SparkSession, folder: str) -> DataFrame:
    return inf.weighted_residual_spread(prepared_frame(spark, folder))


def apply_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state turnout trend over the panel, by a pandas function per state."""
    from panelwright.operators.grouped import apply_by_group as run

    panel = materialize(build_panel(spark, folder))
    return run(panel.select("state", "year", inf.LABEL), ["state"], inf.state_trend, inf.STATE_TREND_SCHEMA)
