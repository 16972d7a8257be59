"""Spark-native preparation and modelling of panel data.

A panel is a table with one row per entity and period.  The package cleans
and combines untidy sources into a panel, attaches prior-period values,
extends series by linear trend, and fits ordinary, weighted, median, ridge
and lasso regressions with bootstrap intervals, residual diagnostics and
cross-validated holdout scores.  Every operator takes and returns Spark
DataFrames; only fixed-size summaries (category levels, p x p moment
matrices) ever reach the Spark driver.

Sub-packages:

* ``sources``   -- table and CSV readers and the CSV sink.
* ``functions`` -- column expressions (text cleaning, safe arithmetic,
  distribution functions).
* ``operators`` -- general DataFrame operators: cleaning, relational,
  aggregation, windows, panel transforms, moments, regression,
  diagnostics, bootstrap, features and tuning.
* ``plans``     -- the jobs that build the state-by-election panel and
  model it, wired from the operators.
"""

__all__ = ["sources", "functions", "operators", "plans"]
