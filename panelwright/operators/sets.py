"""Appending tables and rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*tables: DataFrame, allow_missing: bool = True) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), tables)


def union_many(tables: Sequence[DataFrame]) -> DataFrame:
    """Concatenate same-shaped tables by position."""
    return reduce(DataFrame.union, tables)


def append_group_rows(
    existing: DataFrame,
    new_rows: DataFrame,
    keys: Sequence[str],
    on_conflict: str = "keep",
) -> DataFrame:
    """Add ``new_rows`` (e.g. extrapolated periods) to ``existing``.

    With ``on_conflict="keep"`` an observed row wins: new rows whose key is
    already present (NULL matching NULL) are left out.  ``"append"`` adds
    them regardless.
    """
    if on_conflict == "append":
        return union_by_name(existing, new_rows)
    if on_conflict != "keep":
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    present = existing.select(*[F.col(k).alias(f"_pw_k{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        term = new_rows[k].eqNullSafe(present[f"_pw_k{i}"])
        cond = term if cond is None else cond & term
    fresh = new_rows.join(present, cond, "left_anti")
    return union_by_name(existing, fresh.select(*[c for c in new_rows.columns]))


def explode_periods(df: DataFrame, period: str, targets: Sequence[tuple[int, Column]]) -> DataFrame:
    """One row per input row and target period: ``(…, period, value)``.

    ``targets`` pairs each period with the column holding its value.
    """
    items = F.array(*[F.struct(F.lit(p).alias("_pw_p"), v.alias("_pw_v")) for p, v in targets])
    others = [c for c in df.columns]
    return df.select(*others, F.inline(items)).withColumnRenamed("_pw_p", period)
