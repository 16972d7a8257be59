"""Row-level operators: filters, rule labels, patches and row numbering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.session import materialize


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (NULL never matches)."""
    return df.filter(F.col(column).isin(list(values)))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``cols`` (default: all).

    Written as explicit ``isNotNull`` predicates rather than ``dropna`` so
    the optimizer can turn the preceding outer joins into inner joins and
    push the predicates towards the scans.
    """
    cols = list(cols) if cols is not None else df.columns
    dtypes = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        term = F.col(c).isNotNull()
        if dtypes[c] in ("double", "float"):
            term = term & ~F.isnan(F.col(c))
        cond = cond & term
    return df.filter(cond)


def classify_rules(
    df: DataFrame,
    column: str,
    rules: DataFrame,
    out: str = "label",
    default: str = "Other",
) -> DataFrame:
    """Label ``column`` by the first rule, in ``priority`` order, that matches.

    ``rules`` has ``priority, kind, pattern, label``; kind ``exact`` means
    whole-string equality and ``regex`` an unanchored, case-sensitive match.
    The rule table is a parameter table: it is read once and compiled into
    one ``CASE WHEN`` chain, so every data row is labelled inside the JVM
    with no join.
    """
    rows = rules.orderBy("priority").select("kind", "pattern", "label").collect()
    x = F.col(column)
    expr = None
    for r in rows:
        if r["kind"] == "exact":
            cond = x == F.lit(r["pattern"])
        elif r["kind"] == "regex":
            cond = x.rlike(r["pattern"])
        else:
            raise ValueError(f"unknown rule kind {r['kind']!r}")
        expr = F.when(cond, F.lit(r["label"])) if expr is None else expr.when(cond, F.lit(r["label"]))
    label = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, label)


def patch_values(
    df: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    value: str,
    patch_value: str = "value",
) -> DataFrame:
    """Overwrite ``value`` where the key equals a patch row, NULL or not.

    Repeated patch rows are removed first so a patch never multiplies rows;
    patches without a matching row add nothing (left join).  Spark
    broadcasts the patch table when its size statistics allow.
    """
    p = (
        patches.select(*keys, F.col(patch_value).alias("_pw_patch"))
        .dropDuplicates(list(keys))
        .withColumn("_pw_hit", F.lit(True))
    )
    joined = df.join(p, list(keys), "left")
    patched = F.when(F.col("_pw_hit"), F.col("_pw_patch")).otherwise(F.col(value))
    return joined.withColumn(value, patched.cast(df.schema[value].dataType)).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows."""
    return df.distinct()


def row_positions(df: DataFrame, order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number rows 1..n in the given global order, without a one-task window.

    The rows are range-partitioned and sorted inside each partition, tagged
    with partition id and in-partition index, and checkpointed so the
    numbering is fixed.  Partition sizes (one row per partition) give each
    partition's offset.  Rows equal in every ``order_by`` key are numbered
    in an arbitrary but fixed order.
    """
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pw_part", F.spark_partition_id())
        .withColumn("_pw_idx", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_pw_part").agg(
        F.count(F.lit(1)).alias("_pw_n"), F.min("_pw_idx").alias("_pw_first")
    )
    before = Window.orderBy("_pw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_pw_offset", F.coalesce(F.sum("_pw_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets), "_pw_part").withColumn(
        name, (F.col("_pw_offset") + F.col("_pw_idx") - F.col("_pw_first") + 1).cast("long")
    )
    return numbered.drop("_pw_part", "_pw_idx", "_pw_n", "_pw_first", "_pw_offset")


def skip_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 1) -> DataFrame:
    """Drop the first ``n`` rows in the given order."""
    numbered = row_positions(df, order_by, "_pw_pos")
    return numbered.filter(F.col("_pw_pos") > n).drop("_pw_pos")


def slice_rows(df: DataFrame, order_by: Sequence[Column | str], start: int, stop: int) -> DataFrame:
    """Keep rows at 1-based positions ``start..stop`` in the given order."""
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*keys).offset(start - 1).limit(stop - start + 1)
