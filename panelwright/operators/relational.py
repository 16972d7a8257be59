"""Joins keyed on entity and period.

Join keys match NULL to NULL (``<=>``), as the panel's sources do when a
code has no name.  Spark still plans these as hash or sort-merge equi-joins,
and with adaptive execution on it turns a join into a broadcast only when
the runtime size of the built side is below its threshold, so no side is
broadcast on a guess.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _key_pairs(keys: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(keys, Mapping):
        return list(keys.items())
    return [(k, k) for k in keys]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str] | Mapping[str, str], how: str = "left") -> DataFrame:
    """Join on keys where NULL equals NULL; the right side's keys are dropped.

    ``keys`` is a list of shared names or a ``{left_name: right_name}`` map.
    For ``full`` joins each key is coalesced from both sides.
    """
    pairs = _key_pairs(keys)
    tmp = {rk: f"_pw_rk{i}" for i, (_, rk) in enumerate(pairs)}
    r = right.withColumnsRenamed(tmp)
    cond = None
    for lk, rk in pairs:
        term = left[lk].eqNullSafe(r[tmp[rk]])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        joined = joined.withColumns({lk: F.coalesce(left[lk], r[tmp[rk]]) for lk, rk in pairs})
    return joined.drop(*tmp.values())


def left_join_key(left: DataFrame, right: DataFrame, keys: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Left equi-join on one or more keys, NULL matching NULL."""
    return join_null_safe(left, right, keys, "left")


def prior_period_join(
    df: DataFrame,
    prior: DataFrame,
    entity: str,
    period: str,
    step: int,
    values: Sequence[str],
) -> DataFrame:
    """Attach ``values`` observed exactly ``step`` periods earlier.

    An equi-join on ``period - step``: unlike ``lag`` it is correct across
    gaps, so a series 2000, 2004, 2012 with step 4 gives 2004 a prior value
    and 2012 none.
    """
    shifted = prior.select(
        F.col(entity).alias("_pw_e"),
        (F.col(period) + F.lit(step)).alias("_pw_p"),
        *[F.col(v) for v in values],
    )
    return join_null_safe(df, shifted, {entity: "_pw_e", period: "_pw_p"}, "left")


def code_lookup(df: DataFrame, code: str, lookup: DataFrame, lookup_code: str = "code", lookup_name: str = "name", out: str | None = None) -> DataFrame:
    """Replace a code by its name from a lookup table; unknown codes give NULL."""
    out = out or code
    names = lookup.select(F.col(lookup_code).alias("_pw_code"), F.col(lookup_name).alias("_pw_name")).dropDuplicates(["_pw_code"])
    joined = df.join(names, df[code] == names["_pw_code"], "left")
    cols = [F.col("_pw_name").alias(out) if c == code else F.col(c) for c in df.columns]
    if out != code and out not in df.columns:
        cols = [F.col(c) for c in df.columns] + [F.col("_pw_name").alias(out)]
    return joined.select(*cols)


def align_columns(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Place per-measure tables side by side by key, never by position."""
    out = tables[0]
    for t in tables[1:]:
        out = join_null_safe(out, t, keys, "full")
    return out


def count_key_repeats(df: DataFrame, keys: Sequence[str]) -> int:
    """Number of key values held by more than one row (runs a job)."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1).count()


def report_key_repeats(df: DataFrame, keys: Sequence[str], what: str) -> int:
    """Log, and return, how many key values of ``df`` are repeated."""
    n = count_key_repeats(df, keys)
    if n:
        log.warning("%s: %d values of (%s) appear more than once", what, n, ", ".join(keys))
    else:
        log.info("%s: (%s) is unique", what, ", ".join(keys))
    return n
