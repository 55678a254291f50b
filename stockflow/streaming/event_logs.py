"""Continuous ingestion of event-log documents.

Documents arrive in ``id_log`` order.  A document whose exact text arrived
before is a redelivery and is dropped, however far apart the copies are and
across restarts.  The texts already accepted live in Spark's checkpointed
state store, keyed by the text's SHA-256 digest and length: each micro-batch
only looks up its own keys, so the cost of a batch does not grow with the
history.  Within a batch the earliest copy (lowest ``id_log``) is the one
kept.  Parsed events and quarantined documents are appended per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators import events
from stockflow.streaming.batches import read_batches, start_with_state_on_disk, write_batch

EVENT_SCHEMA = (
    "id_log bigint, fecha_evento timestamp, tipo_evento string, usuario string, producto_id bigint, "
    "ip_origen string, cantidad_anterior bigint, cantidad_nueva bigint, motivo string, "
    "stock_actual bigint, umbral_minimo bigint, alerta_enviada boolean, categoria string, "
    "etiquetas_extra array<string>, especificaciones_tecnicas map<string,string>, "
    "otros map<string,string>"
)
QUARANTINE_SCHEMA = "id_log bigint, motivo string, documento string"
_TEXT = ["_h", "_n"]


def with_new_texts(docs: DataFrame) -> DataFrame:
    """All streaming documents, and a row without a document for each text (``_h``, ``_n``) that never arrived before."""
    keyed = docs.select("id_log", "documento", F.sha2("documento", 256).alias("_h"), F.length("documento").alias("_n"))
    new = keyed.where("id_log IS NOT NULL AND documento IS NOT NULL").select(*_TEXT).dropDuplicates(_TEXT)
    # A micro-batch may be a single file: dealt out, its documents are parsed by all tasks.
    return (keyed.repartition("id_log").withColumn("nuevo", F.lit(False))
            .unionByName(new.withColumn("nuevo", F.lit(True)), allowMissingColumns=True))


def process_log_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write one micro-batch of :func:`with_new_texts`: events of new texts, all quarantined documents."""
    batch = batch.persist()
    try:
        every = batch.where(~F.col("nuevo"))
        fresh = (every.join(batch.where("nuevo").select(*_TEXT), _TEXT, "left_semi").groupBy(*_TEXT)
                 .agg(F.min_by("documento", "id_log").alias("documento"), F.min("id_log").alias("id_log")))
        write_batch(events.ingest_event_logs(fresh), out, "events", batch_id)
        write_batch(events.quarantine_log_documents(every), out, "quarantine", batch_id)
    finally:
        batch.unpersist()


def start_event_log_stream(docs: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a streaming DataFrame of documents (``id_log``, ``documento``) into ``out``."""
    writer = (with_new_texts(docs).writeStream
              .foreachBatch(lambda df, i: process_log_batch(df, i, out))
              .outputMode("append")
              .option("checkpointLocation", checkpoint))
    return start_with_state_on_disk(docs.sparkSession, writer.trigger(**(trigger or {"availableNow": True})))


def ingested_events(spark: SparkSession, out: str) -> DataFrame:
    df = read_batches(spark, out, "events", EVENT_SCHEMA)
    return df.drop("batch") if df is not None else spark.createDataFrame([], EVENT_SCHEMA)


def quarantined_documents(spark: SparkSession, out: str) -> DataFrame:
    df = read_batches(spark, out, "quarantine", QUARANTINE_SCHEMA)
    return df.drop("batch") if df is not None else spark.createDataFrame([], QUARANTINE_SCHEMA)


def hourly_event_counts_stream(parsed: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Streaming counts per UTC hour and type; events up to ``lateness`` late still count."""
    return (parsed.filter(F.col("fecha_evento").isNotNull())
            .withWatermark("fecha_evento", lateness)
            .groupBy(F.window("fecha_evento", "1 hour").alias("w"), "tipo_evento")
            .agg(F.count(F.lit(1)).alias("eventos"))
            .select(F.col("w.start").alias("hora_inicio"), "tipo_evento", "eventos"))
