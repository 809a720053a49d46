"""Session settings, table loading and the shared work folder.

Jobs write intermediate tables and snapshots under the folder the cluster names
in ``spark.checkpoint.dir`` so that lineage is cut on shared storage and a lost
executor never loses a finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_jobstream_work"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set, a local session uses a folder under the SQL warehouse and
    registers it as the checkpoint dir.  A cluster must name a folder that all
    its machines share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan yields fewer tasks than the cluster has.

    A table stored as a few large files (or row groups) is otherwise processed by
    that many tasks only; the rule passes are CPU-bound per row, so a
    round-robin repartition pays for itself.  A table already split at least
    that finely, as any large table is, is returned unchanged with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame, spark: SparkSession, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder on shared storage and read it back.

    Used after the merge and between passes to cut lineage, so later filters do
    not re-inline the normalizers, and a lost executor recomputes from the
    written table instead of the whole plan.
    """
    path = run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    # The schema is known, so partition values keep their type and an empty table can be read.
    return spark.read.schema(df.schema).parquet(path)
