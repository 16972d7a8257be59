"""Ranks, heads and tails within groups.

Ranks average their ties (ranks 1, 2.5, 2.5, 4 for 5, 3, 3, 1), with NULL
values last and tied among themselves.  A group may be very large (one state
can hold a large share of all candidate lines), so the top-k rank never sorts
a whole group in one task: equal values are first counted by aggregation,
each group's distinct values are split over salt buckets, and only the best
``k`` distinct values of each bucket go on to the final per-group ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.relational import join_null_safe


def _order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def rank_average(df: DataFrame, group: Sequence[str], value: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """Average rank of ``value`` within each group, over every row.

    Each group is sorted in one task, so use this where groups are bounded
    (for example one row per period); ``top_by_average_rank`` handles
    unbounded groups.
    """
    w = Window.partitionBy(*group).orderBy(_order(value, descending))
    peers = Window.partitionBy(*group, value)
    return df.withColumn(
        out, F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(peers) - 1) / 2.0
    )


def top_by_average_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    out: str = "rank",
    descending: bool = True,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows whose average rank within their group is below ``k + 1``.

    A row can only rank below ``k + 1`` if fewer than ``k`` rows beat it, so
    only the ``k`` best distinct values of a group matter.  They are found
    from per-value counts, first within salt buckets of each group and then
    across the buckets' survivors; each kept row gets
    ``1 + rows beating it + (rows tied with it - 1) / 2``.
    """
    g = list(group)
    order = _order(value, descending)
    counts = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("_pw_c"))
    salted = counts.withColumn("_pw_salt", F.pmod(F.hash(F.col(value)), F.lit(salt_buckets)))
    in_bucket = Window.partitionBy(*g, "_pw_salt").orderBy(order)
    survivors = salted.withColumn("_pw_r", F.row_number().over(in_bucket)).filter(F.col("_pw_r") <= k)
    in_group = Window.partitionBy(*g).orderBy(order)
    best = survivors.withColumn("_pw_r", F.row_number().over(in_group)).filter(F.col("_pw_r") <= k)
    beaten_by = F.coalesce(F.sum("_pw_c").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = best.withColumn(out, (F.lit(1) + beaten_by).cast("double") + (F.col("_pw_c") - 1) / 2.0)
    ranked = ranked.filter(F.col(out) < k + 1).select(*g, value, out)
    return join_null_safe(df, ranked, g + [value], "inner")


def group_head(df: DataFrame, entity: Sequence[str], order_by: Sequence[Column | str], n: int, flag: str | None = None) -> DataFrame:
    """First ``n`` rows of each entity in ``order_by`` order.

    With ``flag`` the rows are kept and a boolean column marks the head.
    """
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    pos = F.row_number().over(Window.partitionBy(*entity).orderBy(*keys))
    if flag:
        return df.withColumn(flag, pos <= n)
    return df.withColumn("_pw_pos", pos).filter(F.col("_pw_pos") <= n).drop("_pw_pos")


def group_tail(df: DataFrame, entity: Sequence[str], order_by: Sequence[Column | str], n: int, flag: str | None = None) -> DataFrame:
    """Last ``n`` rows of each entity in ``order_by`` order."""
    keys = [(F.col(c).desc_nulls_first() if isinstance(c, str) else c) for c in order_by]
    pos = F.row_number().over(Window.partitionBy(*entity).orderBy(*keys))
    if flag:
        return df.withColumn(flag, pos <= n)
    return df.withColumn("_pw_pos", pos).filter(F.col("_pw_pos") <= n).drop("_pw_pos")


def sort_panel(df: DataFrame, entity: Sequence[str], period: str) -> DataFrame:
    """Order rows by entity, then period, NULLs last; use only at output."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in entity], F.col(period).asc_nulls_last())
