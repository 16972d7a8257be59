"""Weighted moments by key: the one aggregation behind every linear fit.

For columns ``c_1..c_q`` (predictors, then the label) and a weight ``w``,
the moments of a group are its row count, ``sum w``, ``sum w c_i`` and
``sum w c_i c_j`` for i <= j.  They are computed by one Spark aggregation
(partial sums map side, one small shuffle of q(q+3)/2 numbers per group),
so an ordinary fit, a weighted fit, every fold of a cross-validation or
every bootstrap replicate costs one scan of the rows.

Columns are shifted by a fixed vector (normally the overall means) before
the products are summed.  Centred cross-products do not depend on the
shift, and shifting keeps the sums small, so a raw ``year`` column does not
drown the other columns in rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.session import ship_package


def column_means(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Means of ``cols`` (one small aggregation)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    return np.array([float(row[i]) if row[i] is not None else 0.0 for i in range(len(cols))])


def _pairs(q: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(q) for j in range(i, q)]


def moment_aggregates(q: int, weighted: bool = False) -> list[Column]:
    """Aggregates of the moments of shifted columns ``_v0 .. _v{q-1}``.

    Written as SQL expression text: one call per aggregate keeps building a
    wide aggregation (190 products for 18 columns) cheap on the Spark driver.
    The optional weight column is ``_w``.
    """
    w = "_w * " if weighted else ""
    aggs = ["count(1) AS _m_rows", f"sum({'_w' if weighted else '1D'}) AS _m_w"]
    aggs += [f"sum({w}_v{i}) AS _m_s{i}" for i in range(q)]
    aggs += [f"sum({w}_v{i} * _v{j}) AS _m_p{i}_{j}" for i, j in _pairs(q)]
    return [F.expr(a) for a in aggs]


def weighted_moments(
    df: DataFrame,
    cols: Sequence[str],
    weight: str | None = None,
    by: Sequence[str] = (),
    shift: Sequence[float] | None = None,
    method: str = "builtin",
) -> DataFrame:
    """One row per group of ``by`` with the moments of ``cols``.

    The shifted columns are projected first so each aggregate is a plain
    product of attributes; Spark then splits the wide aggregation into
    small generated methods and keeps it in whole-stage codegen, with
    partial sums map side.  ``method="arrow"`` instead sums each partition's
    groups with NumPy over Arrow batches and merges the per-partition rows
    after a shuffle on the group key.
    """
    q = len(cols)
    shift = np.zeros(q) if shift is None else np.asarray(shift, dtype=float)
    if method == "arrow":
        return _arrow_moments(df, list(cols), weight, list(by), shift)
    shifted = df.select(
        *by,
        *[(F.col(c).cast("double") - F.lit(float(s))).alias(f"_v{i}") for i, (c, s) in enumerate(zip(cols, shift))],
        *([F.col(weight).cast("double").alias("_w")] if weight is not None else []),
    )
    aggs = moment_aggregates(q, weighted=weight is not None)
    return shifted.groupBy(*by).agg(*aggs) if by else shifted.agg(*aggs)


def _moment_schema(df: DataFrame, by: list[str], q: int) -> str:
    fields = [f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by]
    fields += ["_m_rows long", "_m_w double"] + [f"{c} double" for c in moment_column_names(q)[2:]]
    return ", ".join(fields)


def _arrow_moments(df: DataFrame, cols: list[str], weight: str | None, by: list[str], shift: np.ndarray) -> DataFrame:
    import pandas as pd

    q = len(cols)
    iu = np.triu_indices(q)
    names = moment_column_names(q)
    schema = _moment_schema(df, by, q)
    shift = np.asarray(shift, dtype=float)

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float) - shift
            w = pdf[weight].to_numpy(dtype=float) if weight is not None else np.ones(len(pdf))
            if len(by) == 1:
                order = np.argsort(pdf[by[0]].to_numpy(), kind="stable")
                sorted_keys = pdf[by[0]].to_numpy()[order]
                starts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
                ends = np.r_[starts[1:], len(order)]
                groups = [((sorted_keys[a].item(),), order[a:b]) for a, b in zip(starts, ends)]
            elif by:
                keys = pdf[by].itertuples(index=False, name=None)
                codes, uniques = pd.factorize(pd.Series(list(keys), dtype=object))
                groups = [(uniques[g], np.flatnonzero(codes == g)) for g in range(len(uniques))]
            else:
                groups = [((), np.arange(len(pdf)))]
            for key, idx in groups:
                xg, wg = x[idx], w[idx]
                prod = (xg * wg[:, None]).T @ xg
                part = np.concatenate([[len(idx), wg.sum()], wg @ xg, prod[iu]])
                acc[key] = acc[key] + part if key in acc else part
        if acc:
            keys = list(acc)
            out = pd.DataFrame(np.stack([acc[k] for k in keys]), columns=names)
            out["_m_rows"] = out["_m_rows"].astype("int64")
            for i, b in enumerate(by):
                out.insert(i, b, [k[i] for k in keys])
            yield out

    def merge(batches):
        parts = list(batches)
        if parts:
            whole = pd.concat(parts, ignore_index=True)
            out = whole.groupby(by, sort=False, dropna=False)[names].sum().reset_index() if by else whole[names].sum().to_frame().T
            out["_m_rows"] = out["_m_rows"].astype("int64")
            yield out[[*by, *names]]

    ship_package(df.sparkSession)
    partials = df.select(*by, *cols, *([weight] if weight else [])).mapInPandas(partial, schema)
    grouped = partials.repartition(*by) if by else partials.coalesce(1)
    return grouped.mapInPandas(merge, schema)


@dataclass
class Moments:
    """Moments of one group, with the shift that was applied."""

    rows: float
    weight: float
    sums: np.ndarray
    products: np.ndarray
    shift: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.sums / self.weight + self.shift

    @property
    def centred(self) -> np.ndarray:
        m = self.sums / self.weight
        return self.products - self.weight * np.outer(m, m)

    def of(self, columns: Sequence[int]) -> "Moments":
        """The moments of some of the columns, in the given order."""
        c = list(columns)
        return Moments(self.rows, self.weight, self.sums[c], self.products[np.ix_(c, c)], self.shift[c])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.rows + other.rows, self.weight + other.weight, self.sums + other.sums, self.products + other.products, self.shift)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.rows - other.rows, self.weight - other.weight, self.sums - other.sums, self.products - other.products, self.shift)


def moments_from_record(rec, q: int, shift: Sequence[float]) -> Moments:
    """Unpack one aggregated row (a ``Row`` or a mapping) into ``Moments``."""
    sums = np.array([float(rec[f"_m_s{i}"] or 0.0) for i in range(q)])
    products = np.zeros((q, q))
    for i, j in _pairs(q):
        v = float(rec[f"_m_p{i}_{j}"] or 0.0)
        products[i, j] = products[j, i] = v
    return Moments(float(rec["_m_rows"] or 0), float(rec["_m_w"] or 0.0), sums, products, np.asarray(shift, dtype=float))


def moment_column_names(q: int) -> list[str]:
    return ["_m_rows", "_m_w", *[f"_m_s{i}" for i in range(q)], *[f"_m_p{i}_{j}" for i, j in _pairs(q)]]


def moments_from_arrays(table, q: int, shift: Sequence[float]) -> list[Moments]:
    """Unpack a pandas frame of aggregated rows into one ``Moments`` per row."""
    rows = table["_m_rows"].to_numpy(dtype=float)
    w = table["_m_w"].to_numpy(dtype=float)
    sums = np.stack([table[f"_m_s{i}"].to_numpy(dtype=float) for i in range(q)], axis=1)
    prods = np.zeros((len(table), q, q))
    for i, j in _pairs(q):
        v = table[f"_m_p{i}_{j}"].to_numpy(dtype=float)
        prods[:, i, j] = v
        prods[:, j, i] = v
    s = np.asarray(shift, dtype=float)
    return [Moments(rows[g], w[g], sums[g], prods[g], s) for g in range(len(table))]


def resampled_moments(
    rows: DataFrame,
    cols: Sequence[str],
    shift: Sequence[float],
    samples: DataFrame,
    replicates: int,
    replicate_block: int = 128,
    row_block: int = 1 << 15,
) -> DataFrame:
    """Moments of ``cols`` for every resample in ``samples``.

    ``rows`` holds ``(row, *cols)`` with row positions 1..n; ``samples``
    holds ``(replicate, row, count)`` with replicates 0..``replicates``, or
    ``(replicate, row, counts)`` with the compressed counts of ``row_block``
    rows from ``row`` on (see ``bootstrap.packed_samples``).
    For a block of replicates and a block of rows the moments are one
    product of a count matrix and the per-row products.  Each drawn count
    goes to the one task of its two blocks, and each row's values to one
    task for each block of replicates, so the work grows with the number
    of draws.  A task holds at most ``replicate_block x row_block`` counts
    whatever the data size (packed ones are opened 64 replicates at a time),
    and the result does not depend on the blocks.
    Partial moments of the row blocks are then summed per replicate.
    """
    import pandas as pd
    import pyarrow as pa

    q = len(cols)
    iu = np.triu_indices(q)
    names = moment_column_names(q)
    shift = np.asarray(shift, dtype=float)
    spark = rows.sparkSession
    n_blocks = replicates // replicate_block + 1
    values = rows.select(
        ((F.col("row") - 1) / row_block).cast("int").alias("_kb"),
        "row", *[(F.col(c).cast("double") - F.lit(float(s))).alias(f"_v{i}") for i, (c, s) in enumerate(zip(cols, shift))],
    )
    fanned = values.withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    drawn = samples.select(
        ((F.col("row") - 1) / row_block).cast("int").alias("_kb"),
        (F.col("replicate") / replicate_block).cast("int").alias("_rb"),
        F.col("replicate").cast("int").alias("replicate"), "row", samples.columns[-1],
    )
    schema = "replicate int, " + ", ".join(["_m_rows long", "_m_w double"] + [f"{c} double" for c in names[2:]])

    def block(key: tuple, counted: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        rb, kb = key
        z = pdf[[f"_v{i}" for i in range(q)]].to_numpy(dtype=float)
        place = np.zeros(row_block, dtype=np.int64)
        place[pdf["row"].to_numpy() - 1 - int(kb) * row_block] = np.arange(len(pdf))
        products = np.column_stack([z, z[:, iu[0]] * z[:, iu[1]]])
        reps = np.arange(int(rb) * replicate_block, min((int(rb) + 1) * replicate_block, replicates + 1))
        packed = "counts" in counted
        step = 64 if packed else len(reps)
        sums = []
        counted = counted.sort_values("replicate")
        for first in range(reps[0], reps[-1] + 1, step):
            some = counted.iloc[slice(*np.searchsorted(counted["replicate"], [first, first + step]))]
            counts = np.zeros((min(step, reps[-1] + 1 - first), len(pdf)))
            if packed:
                order = place[: len(pdf)]
                for rep, data in zip(some["replicate"], some["counts"]):
                    counts[rep - first, order] = np.frombuffer(pa.decompress(data, len(pdf), codec="zstd"), dtype=np.int8)
            else:
                counts[some["replicate"].to_numpy() - first, place[some["row"].to_numpy() - 1 - int(kb) * row_block]] = some["count"]
            total = counts.sum(axis=1)
            sums.append(np.column_stack([total, total, counts @ products]))
        out = pd.DataFrame(np.concatenate(sums), columns=names)
        out["_m_rows"] = out["_m_rows"].astype("int64")
        out.insert(0, "replicate", reps.astype("int32"))
        return out

    ship_package(spark)
    partial = drawn.groupBy("_rb", "_kb").cogroup(fanned.groupBy("_rb", "_kb")).applyInPandas(block, schema)

    def merge(batches):
        parts = list(batches)
        if parts:
            whole = pd.concat(parts, ignore_index=True)
            out = whole.groupby("replicate", sort=False)[names].sum().reset_index()
            out["_m_rows"] = out["_m_rows"].astype("int64")
            yield out[["replicate", *names]]

    parts = max(spark.sparkContext.defaultParallelism, n_blocks // 4 + 1)
    return partial.repartition(parts, "replicate").mapInPandas(merge, schema)
