"""The raw source files of the election panel, read with explicit schemas.

Each source arrives as CSV in its publisher's layout: most have a plain
header line; the national poll file opens with a preamble line and carries
an unnamed row-number column first; the historical turnout feed has no
header at all, only title lines followed by a data row that holds the
names, one of them blank.  ``ingest_sources`` reads each one with the right
reader from ``sources.csv``, cleans the names to snake_case and types every
column by the schema below (bad cells become NULL), so the jobs in
``plans`` get the same tables whether they start from these files or from
Parquet copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.sources.csv import csv_promote_header, csv_scan, csv_scan_skip


_TYPES = {
    "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(), "BOOLEAN": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``name TYPE, ...`` text (the types above only)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


_COUNTS = "BIGINT"

# Column names and types of every source after reading and name cleaning.
SCHEMAS: dict[str, T.StructType] = {
    "vote_returns": _schema(
        "year INT, state STRING, state_po STRING, state_fips INT, office STRING, candidate STRING, "
        "party_detailed STRING, writein BOOLEAN, candidatevotes BIGINT, totalvotes BIGINT, version INT, "
        "notes STRING, party_simplified STRING"
    ),
    "polls": _schema("year INT, poll STRING, nominee STRING, final_estimate DOUBLE"),
    "turnout_history": _schema(
        "state STRING, year STRING, voting_eligible_population_vep STRING, voting_age_population_vap STRING, "
        "percent_non_citizen STRING, prison STRING, probation STRING, parole STRING, total_ineligible_felon STRING"
    ),
    "turnout_latest": _schema("state STRING, total_ballots_counted BIGINT, vep BIGINT, vap BIGINT, noncitizen_pct STRING"),
    "employment": _schema("district_name STRING, state STRING, year INT, linecode_description STRING, data DOUBLE"),
    "income": _schema("district_name STRING, state STRING, year INT, linecode_description STRING, data DOUBLE"),
    "age_sex": _schema(
        "ibrc_geo_id BIGINT, state STRING, year INT, "
        + ", ".join(
            f"{c} {_COUNTS}"
            for c in [
                "total_population", "population_0_4", "population_5_17", "population_18_24", "population_25_44",
                "population_45_64", "population_65", "population_under_18", "population_18_54", "population_55",
                "male_population", "female_population",
            ]
        )
    ),
    "race": _schema(
        "ibrc_geo_id BIGINT, state STRING, year INT, "
        + ", ".join(
            f"{c} {_COUNTS}"
            for c in [
                "total_population", "white_alone", "black_alone", "native_alone", "asian_alone", "pacific_alone",
                "other_race_alone", "two_or_more_races", "not_hispanic", "hispanic",
            ]
        )
    ),
}

# Layout of the two irregular files.
POLL_PREAMBLE_LINES = 1
POLL_KEEP_POSITIONS = [2, 3, 4, 5]
TURNOUT_HISTORY_HEADER_LINE = 3
TURNOUT_HISTORY_BLANK_NAMES = {1: "state"}


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one raw source file (or folder of part files) by its layout."""
    schema = SCHEMAS[name]
    if name == "polls":
        return csv_scan_skip(spark, path, POLL_PREAMBLE_LINES, POLL_KEEP_POSITIONS, schema)
    if name == "turnout_history":
        return csv_promote_header(spark, path, TURNOUT_HISTORY_HEADER_LINE, TURNOUT_HISTORY_BLANK_NAMES, schema)
    return csv_scan(spark, path, schema)


def ingest_sources(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read every listed source; keys are source names, values CSV paths."""
    return {name: read_source(spark, name, path) for name, path in paths.items()}


def source_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source: its cleaned column list and its row count.

    The counts are one aggregation per source, unioned into one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), F.lit(",".join(df.columns)).alias("columns"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
