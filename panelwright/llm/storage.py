"""Tables written to the shared scratch folder, so that later steps read them instead of computing anew."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.session import scratch_path, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the session's checkpoint folder and read it back.

    The copy lies where all executors reach it, so it outlives any of them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Apply `function` to each Arrow batch; it returns the columns of `schema` by name."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch))

    return df.mapInArrow(run, schema)
