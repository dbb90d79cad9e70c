"""Session settings the jobs rely on, and the shared folder for durable intermediate state."""

from __future__ import annotations

import os
import uuid

from pyspark.resource import ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "dockflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as ``spark.checkpoint.dir`` names it.

    Jobs that cut lineage or keep streaming checkpoints write below this folder, so
    that a lost executor never takes state with it.  The setting is read from the
    session and never invented here.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def executor_cores(spark: SparkSession) -> int:
    """Cores of one executor; 1 where the session does not tell, or has no executors of its own."""
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        return 1
    told = sc.getConf().get("spark.executor.cores")
    if told or sc.getConf().get("spark.default.parallelism"):
        return int(told or 1)
    executors = sc._jsc.sc().getExecutorMemoryStatus().size() - 1  # the driver is listed too
    return sc.defaultParallelism // executors if executors > 0 else 1


def one_task_per_executor(df: DataFrame) -> DataFrame:
    """``df`` computed, up to the next shuffle, by tasks that have a whole executor to themselves.

    For scans whose tasks each need much of an executor's memory, however few rows they keep.
    Select and filter before: neither reaches the scan from behind this step.
    """
    spark = df.sparkSession
    cores = executor_cores(spark)
    if cores == 1:
        return df
    profile = ResourceProfileBuilder().require(TaskResourceRequests().cpus(cores)).build
    rows = df._jdf.toJavaRDD().withResources(profile._java_resource_profile)
    return DataFrame(spark._jsparkSession.createDataFrame(rows, df._jdf.schema()), spark)
