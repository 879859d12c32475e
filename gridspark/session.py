"""Spark session helpers and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; a local session
without it gets a fresh folder of its own so that tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "gridspark", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOT_KEY = "gridspark.local.root"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of this session.

    When the setting is absent on a local master, a new folder is created and registered as the
    session's checkpoint folder. On any other master an absent setting is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    made = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if made:
        return made
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    root = tempfile.mkdtemp(prefix="gridspark-")
    sc.setCheckpointDir(root)
    spark.conf.set(_LOCAL_ROOT_KEY, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(table: DataFrame, job: str) -> DataFrame:
    """``table`` written as Parquet to a fresh folder for ``job`` and read back."""
    path = os.path.join(new_run_dir(table.sparkSession, job), job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
