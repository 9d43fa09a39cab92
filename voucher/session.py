"""Session-level helpers: work folders and settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, checkpoints or streaming state put
    them under this folder, which a cluster points at shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(checkpoint) if checkpoint else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return os.path.join(work_root(spark), "voucher", f"{purpose}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that yields fewer splits than the cluster has cores.

    A small export in one file or row group is read by a single task, which
    would then run every per-line JSON check alone.  Large inputs already
    arrive in many splits and are left untouched, so no shuffle is added.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def tune(spark: SparkSession) -> SparkSession:
    """Session settings the catalogue jobs rely on.

    Constraint propagation is switched off: the load checks are wide
    expression trees over many aliased columns, and inferring constraints
    from them costs seconds of planning for no benefit.  AQE stays on for
    run-time coalescing and skew splitting.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def ship_to_workers(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Workers then need only pandas and the standard library, not this
    package, to run the module's Arrow-batched helpers.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
