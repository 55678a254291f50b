"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes its results into folders named ``batch=<id>`` under
the output folder, overwriting that one folder.  Structured Streaming re-runs
an unfinished batch with the same id and the same input after a restart, so a
re-run replaces its partial output instead of adding to it: every batch is
applied exactly once.  Readers see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockflow.plans import storage


#: State in RocksDB: on local disk, and a micro-batch saves only what it changed.  Spark's default holds all
#: state in memory and copies it for every micro-batch.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with :data:`STATE_ON_DISK`, unless the session names a state store itself.

    A stream keeps the settings it started with; the session's own are left as they were.
    """
    if spark.conf.get(next(iter(STATE_ON_DISK)), None) is not None:
        return writer.start()
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def read_batches(spark: SparkSession, root: str, table: str, schema: str,
                 before: int | None = None) -> DataFrame | None:
    """All batch folders of ``table`` (only batches ``< before`` when given)."""
    path = f"{root.rstrip('/')}/{table}"
    if not any(n.startswith("batch=") for n in storage.list_names(spark, path)):
        return None
    df = spark.read.schema(f"{schema}, batch bigint").option("basePath", path).parquet(path)
    if before is not None:
        df = df.filter(F.col("batch") < F.lit(int(before)))
    return df
