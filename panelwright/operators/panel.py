"""Panel transforms over ``(entity, period, measures...)`` tables.

These are the general forms of the panel-building steps: differences
between two labelled rows of a group, shares of a total, and per-entity
linear trends used to fill periods a source does not cover.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.numeric import safe_divide
from panelwright.operators.sets import append_group_rows


def labelled_difference(label: str, value: str, first, second) -> Column:
    """Aggregate: value of the ``first``-labelled row minus the ``second``'s.

    NULL unless the group holds exactly one row of each label; a NULL value
    also gives NULL.  Rows with other labels do not matter.
    """
    is_a = F.col(label) == F.lit(first)
    is_b = F.col(label) == F.lit(second)
    n_a = F.count(F.when(is_a, F.lit(1)))
    n_b = F.count(F.when(is_b, F.lit(1)))
    a = F.max(F.when(is_a, F.col(value)))
    b = F.max(F.when(is_b, F.col(value)))
    return F.when((n_a == 1) & (n_b == 1), a - b)


def composition_shares(df: DataFrame, total: str, parts: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Divide each of ``parts`` by ``total``; the total itself is dropped."""
    return df.select(*keep, *[safe_divide(p, total).alias(p) for p in parts])


def trend_extrapolate(
    df: DataFrame,
    entity: str,
    period: str,
    values: Sequence[str],
    head_targets: Sequence[int] = (),
    tail_targets: Sequence[int] = (),
    n: int = 5,
    on_conflict: str = "keep",
) -> DataFrame:
    """Extend each entity's series by least-squares lines through its ends.

    Per entity, rows are ordered by period; the head is the ``n`` earliest
    rows and the tail the ``n`` latest (fewer if the entity has fewer).
    Rows with a NULL value are then left out, per measure.  A line of value
    on period through the head predicts ``head_targets``, one through the
    tail predicts ``tail_targets``; under two points or one distinct period
    gives NULL.  The predictions are appended as new rows, one per entity
    and target, and an observed row for the same period wins unless
    ``on_conflict="append"``.

    Each entity's rows are ranked in one window (bounded by its number of
    periods) and all measures' lines come from one aggregation with
    ``regr_slope`` / ``regr_intercept``, so extending many measures costs
    no more shuffles than extending one.
    """
    ties = [F.col(v).asc_nulls_last() for v in values]
    w_up = Window.partitionBy(entity).orderBy(F.col(period).asc_nulls_last(), *ties)
    w_down = Window.partitionBy(entity).orderBy(F.col(period).desc_nulls_last(), *ties)
    flagged = df.withColumns(
        {"_pw_head": F.row_number().over(w_up) <= n, "_pw_tail": F.row_number().over(w_down) <= n}
    )
    x = F.col(period).cast("double")
    aggs = []
    for v in values:
        y = F.col(v).cast("double")
        for end, targets in (("_pw_head", head_targets), ("_pw_tail", tail_targets)):
            if not targets:
                continue
            ye = F.when(F.col(end), y)
            aggs.append(F.regr_slope(ye, x).alias(f"{v}{end}_b"))
            aggs.append(F.regr_intercept(ye, x).alias(f"{v}{end}_a"))
    lines = flagged.groupBy(entity).agg(*aggs)

    def predict(v: str, end: str, t: int) -> Column:
        return F.col(f"{v}{end}_a") + F.col(f"{v}{end}_b") * F.lit(float(t))

    targets = [(t, "_pw_head") for t in head_targets] + [(t, "_pw_tail") for t in tail_targets]
    rows = F.array(
        *[
            F.struct(F.lit(t).cast(df.schema[period].dataType).alias(period), *[predict(v, end, t).alias(v) for v in values])
            for t, end in targets
        ]
    )
    predicted = lines.select(F.col(entity), F.inline(rows))
    predicted = predicted.select(*[F.col(c).cast(df.schema[c].dataType) if c in values else F.col(c) for c in df.columns])
    return append_group_rows(df, predicted, [entity, period], on_conflict)
