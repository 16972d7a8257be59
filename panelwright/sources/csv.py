"""CSV sources and sink.

Raw files are read as text columns and typed with ``try_cast``, so a bad
cell becomes NULL instead of failing the job, and ``NA`` or an empty cell is
missing.  Preamble lines and headers on a later line are told by their number
in the file, which follows from the order in which Spark reads its first block.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.operators.columns import clean_name, clean_names

MISSING = ("", "NA")


def _typed(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """NA/empty to NULL, then cast each column to ``schema`` (if given)."""
    cols = []
    for i, c in enumerate(df.columns):
        raw = F.when(F.trim(F.col(c)).isin(*MISSING), F.lit(None)).otherwise(F.col(c))
        if schema is not None:
            f = schema.fields[i]
            cols.append(raw.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else raw.alias(f.name))
        else:
            cols.append(raw.alias(c))
    return df.select(*cols)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, names_clean: bool = True) -> DataFrame:
    """Read CSV files with a header line; ``schema`` types the columns by position."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("multiLine", False).csv(path)
    if names_clean and schema is None:
        raw = clean_names(raw)
    return _typed(raw, schema)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its 0-based number in its file; lines behind a file's first block have none.

    Spark reads a file's first block in one piece and in order, so the distance from the file's first
    line is the number.  Preambles and headers always lie there.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_pw_file"), F.col("_metadata.file_block_start").alias("_pw_block"), F.monotonically_increasing_id().alias("_pw_id")
    )
    first = lines.groupBy("_pw_file").agg(F.min(F.when(F.col("_pw_block") == 0, F.col("_pw_id"))).alias("_pw_first"))
    number = F.when(F.col("_pw_block") == 0, F.col("_pw_id") - F.col("_pw_first"))
    return lines.join(first, "_pw_file").select("value", number.alias("_pw_line"))


def _after(lines: DataFrame, line: int) -> DataFrame:
    """Lines of each file behind its 0-based ``line``."""
    return lines.filter(F.col("_pw_line").isNull() | (F.col("_pw_line") > line))


def _header_cells(lines: DataFrame, line: int) -> list[str]:
    """The cells of the header on the 0-based ``line``; all files share one layout."""
    return next(csv.reader([lines.filter(F.col("_pw_line") == line).select("value").first()[0]]))


def _split_csv(lines: DataFrame, width: int) -> DataFrame:
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    return lines.select(F.from_csv(F.col("value"), schema.simpleString()).alias("r")).select("r.*")


def csv_scan_skip(
    spark: SparkSession,
    path: str,
    skip: int,
    keep_positions: Sequence[int] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Skip ``skip`` preamble lines, take the next line as header, keep columns.

    ``keep_positions`` are 1-based column positions.  Names are cleaned.
    """
    lines = _numbered_lines(spark, path)
    header = _header_cells(lines, skip)
    table = _split_csv(_after(lines, skip), len(header)).toDF(*[clean_name(h) for h in header])
    table = clean_names(table)
    if keep_positions is not None:
        table = table.select(*[table.columns[i - 1] for i in keep_positions])
    return _typed(table, schema)


def csv_promote_header(
    spark: SparkSession,
    path: str,
    header_line: int,
    blank_names: dict[int, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a headerless CSV whose names sit on line ``header_line`` (1-based).

    Lines before and including the header are dropped.  ``blank_names``
    names header cells that are empty, by 1-based position.
    """
    lines = _numbered_lines(spark, path)
    names = _header_cells(lines, header_line - 1)
    for pos, name in (blank_names or {}).items():
        if not names[pos - 1].strip():
            names[pos - 1] = name
    table = clean_names(_split_csv(_after(lines, header_line - 1), len(names)).toDF(*names))
    return _typed(table, schema)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as one CSV data set with a header line.

    Missing values are written as ``NA``.  Pass ``mode="overwrite"`` to
    replace an earlier output at ``path``.
    """
    df.write.mode(mode).option("header", True).option("nullValue", "NA").csv(path)
