"""Session helpers: the shared scratch folder and lineage cuts.

Iterative fits and global numbering need a stable, materialised input.  We
cut lineage with reliable ``checkpoint()`` into the folder the cluster names
in ``spark.checkpoint.dir``; on a local master with no folder configured a
fresh temporary folder is taken, which is what tests and single-machine runs
want.  On a cluster with no shared folder we refuse to guess.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelwright-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` so later passes reuse one computed copy.

    Reliable checkpoints are written to the shared folder, so they survive
    the loss of the executors that computed them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``panelwright`` importable in the Python workers of this session.

    Pandas UDFs that call library code need the package on the executors.
    When it is not installed there, a zip of it is added with ``addPyFile``,
    which Spark copies to every executor, once per Spark context.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="panelwright-py-"), "panelwright.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
