"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from types import ModuleType

from pyspark.sql import SparkSession

# Settings the jobs are planned around: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes (broadcasting a side only when
# it is measured small, splitting skewed partitions), and Arrow moves the few
# batches that pass through Python.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints cut lineage of reused intermediate results; remove their
    # files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    The library never falls back to a machine-local folder: on a cluster
    every executor must see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call setCheckpointDir)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/payscope/{name}-{uuid.uuid4().hex}"


def ship_by_value(module: ModuleType) -> None:
    """Send ``module``'s functions to Python workers by value rather than by import path.

    Python code that runs inside tasks (``mapInPandas`` functions) then
    works on executors where this package is not installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
