"""Caller-supplied table functions run per group.

``apply_by_group`` hands each group's rows to a pandas function on an
executor (``applyInPandas``), so a group must fit in one task's memory.
Use it on tables whose groups are bounded by construction, such as a panel
with one row per entity and period, where a group holds at most one row per
period.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelwright.session import ship_package


def apply_by_group(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable,
    schema: str,
) -> DataFrame:
    """Run ``fn(pandas_frame) -> pandas_frame`` on each group of ``keys``."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)
