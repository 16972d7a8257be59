"""Grouped sums and long-to-wide reshaping.

Sums propagate NULL by default: one missing input makes the group's sum
missing, which is what decides later which panel rows are incomplete.
Pivots are written as conditional aggregates over explicit values, so a
pivot is one hash aggregation with map-side partial aggregation and needs
no extra pass to discover its values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strict_sum(c: Column | str, skip_nulls: bool = False) -> Column:
    """``sum`` that is NULL when any input is NULL (unless ``skip_nulls``)."""
    x = F.col(c) if isinstance(c, str) else c
    if skip_nulls:
        return F.sum(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def group_sum(df: DataFrame, keys: Sequence[str], values: Sequence[str], skip_nulls: bool = False, suffix: str = "") -> DataFrame:
    """Sum ``values`` by ``keys``."""
    return df.groupBy(*keys).agg(*[strict_sum(v, skip_nulls).alias(v + suffix) for v in values])


def group_sum_numeric(df: DataFrame, keys: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Sum every numeric non-key column by ``keys``, keeping column order."""
    values = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, T.NumericType)]
    return group_sum(df, keys, values, skip_nulls)


def cell_sum(name_col: str, value_col: str, level, missing=None, skip_nulls: bool = False) -> Column:
    """Sum of ``value_col`` over rows whose ``name_col`` equals ``level``.

    ``missing`` is returned when the group has no such row; a NULL value
    among the rows gives NULL unless ``skip_nulls``.
    """
    hit = F.col(name_col) == F.lit(level)
    rows = F.count(F.when(hit, F.lit(1)))
    present = F.count(F.when(hit, F.col(value_col)))
    total = F.sum(F.when(hit, F.col(value_col)))
    out = F.when(rows == 0, F.lit(missing))
    if not skip_nulls:
        out = out.when(present < rows, F.lit(None))
    return out.otherwise(total)


def cell_only(name_col: str, value_col: str, level) -> Column:
    """The single value of a pivot cell; more than one row raises an error."""
    hit = F.col(name_col) == F.lit(level)
    rows = F.count(F.when(hit, F.lit(1)))
    return F.when(rows > 1, F.raise_error(F.lit(f"pivot cell {level!r} holds more than one row"))).otherwise(
        F.max(F.when(hit, F.col(value_col)))
    )


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    names_from: str,
    values_from: str,
    levels: Sequence | Mapping,
    agg: str = "only",
    missing=None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Long to wide: one column per level of ``names_from``.

    ``levels`` is a list of values (columns named by the value) or a
    ``{value: column_name}`` map.  ``agg`` is ``only`` (a repeated cell is
    an error), ``sum`` (NULL-propagating) or ``sum_skip_nulls``.  Absent
    cells become ``missing``.  ``extra`` aggregates are computed in the
    same pass.
    """
    named = dict(levels) if isinstance(levels, Mapping) else {v: str(v) for v in levels}
    cells = []
    for level, col_name in named.items():
        if agg == "only":
            e = cell_only(names_from, values_from, level)
            if missing is not None:
                e = F.coalesce(e, F.lit(missing))
        elif agg == "sum":
            e = cell_sum(names_from, values_from, level, missing)
        elif agg == "sum_skip_nulls":
            e = cell_sum(names_from, values_from, level, missing, skip_nulls=True)
        else:
            raise ValueError(f"unknown aggregate {agg!r}")
        cells.append(e.alias(col_name))
    return df.groupBy(*keys).agg(*extra, *cells)


def unnest_results(df: DataFrame, column: str) -> DataFrame:
    """Flatten an ``array<struct>`` column into one row per element."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.inline(F.col(column)))
