"""Column-level operators: naming, selection, renaming and derived columns.

Everything here is a projection, so Catalyst folds it into the scan's
column pruning and the surrounding whole-stage-codegen stage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_name(name: str | None) -> str:
    """One column name as unique-able snake_case.

    ``%`` becomes ``percent``, camelCase is split, any run of other
    characters becomes one underscore, and a blank name becomes ``na``.
    """
    if name is None or not str(name).strip():
        return "na"
    s = str(name).replace("%", " percent ").replace("#", " number ")
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        return "na"
    if s[0].isdigit():
        s = "x" + s
    return s


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake_case; repeats get ``_2``, ``_3``."""
    seen: dict[str, int] = {}
    out = []
    for name in df.columns:
        base = clean_name(name)
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*out)


def select_columns(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] | None = None) -> DataFrame:
    """Keep the named columns (in that order) or drop the named ones."""
    if keep is not None:
        df = df.select(*list(keep))
    if drop is not None:
        df = df.drop(*list(drop))
    return df


def match_columns(
    df: DataFrame,
    *,
    contains: str | None = None,
    starts_with: str | None = None,
    between: tuple[str, str] | None = None,
    of_type: type | tuple[type, ...] | None = None,
    names: Iterable[str] | None = None,
    positions: Iterable[int] | None = None,
) -> list[str]:
    """Resolve a selector against ``df.schema`` to column names in table order.

    Selectors combine with AND.  ``between`` is an inclusive range of
    columns by position, ``positions`` are 1-based and ``of_type`` takes
    Spark type classes such as ``NumericType``.
    """
    fields = list(df.schema.fields)
    chosen = [f.name for f in fields]
    if contains is not None:
        chosen = [c for c in chosen if contains in c]
    if starts_with is not None:
        chosen = [c for c in chosen if c.startswith(starts_with)]
    if between is not None:
        order = [f.name for f in fields]
        lo, hi = order.index(between[0]), order.index(between[1])
        window = set(order[lo : hi + 1])
        chosen = [c for c in chosen if c in window]
    if of_type is not None:
        typed = {f.name for f in fields if isinstance(f.dataType, of_type)}
        chosen = [c for c in chosen if c in typed]
    if names is not None:
        wanted = set(names)
        chosen = [c for c in chosen if c in wanted]
    if positions is not None:
        order = [f.name for f in fields]
        picked = {order[i - 1] for i in positions}
        chosen = [c for c in chosen if c in picked]
    return chosen


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns, in table order, except ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, fn: Callable[[str], str] | None = None, cols: Iterable[str] | None = None) -> DataFrame:
    """Rename by ``{old: new}`` or by applying ``fn`` to ``cols`` (default all)."""
    if mapping:
        df = df.withColumnsRenamed(dict(mapping))
    if fn is not None:
        targets = list(cols) if cols is not None else df.columns
        df = df.withColumnsRenamed({c: fn(c) for c in targets})
    return df


def derive_columns(df: DataFrame, *steps: tuple[str, Column]) -> DataFrame:
    """Add or replace columns in order; later expressions see earlier ones."""
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df


def transform_across(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one column function to many columns in a single projection."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map listed values of ``column`` to new ones; others pass unchanged."""
    expr = F.col(column)
    out = None
    for old, new in mapping.items():
        out = (F.when(expr == F.lit(old), F.lit(new)) if out is None else out.when(expr == F.lit(old), F.lit(new)))
    if out is None:
        return df
    return df.withColumn(column, out.otherwise(expr))
