"""Spark session defaults and the shared work folder.

Jobs that must cut lineage or publish tables write under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system (HDFS, S3,
...) visible to every executor.  A folder is only created here when the
session names none, which is the case in local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stockflow", **conf: str) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session.  Only when it is unset (local runs, tests) a fresh
    folder is made and registered as the session's checkpoint folder; on a
    cluster that would be a different disk for every executor, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="stockflow-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


_staged: dict[str, list[str]] = {}


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but the plan runs once (an
    RDD checkpoint recomputes it unless it is cached), the files are columnar
    and later passes read only the columns they use.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    _staged.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.option("compression", "zstd").parquet(path)  # Smaller than by default.
    return spark.read.parquet(path)


def remove_staged(spark: SparkSession) -> int:
    """Remove the intermediate tables that :func:`stage` wrote in this application; how many there were.

    Call it once the results of the jobs so far are written or read: results that are still to be
    computed may need these tables.  What jobs publish stays.
    """
    paths = _staged.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    return len(paths)
