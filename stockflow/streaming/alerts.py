"""Alerts at the moment when a posted movement brings a product down to its minimum stock.

The state store keeps each product's balances, as for continuous posting, so every
request is judged against the stock that earlier ones left, also after a restart.  An alert
belongs to the one request that takes a product's total from above its minimum to it or
below: a product that is already low raises none until it has recovered.  A micro-batch
writes its alerts to a folder of its own, so a repeated one replaces them.
"""

from __future__ import annotations

import sys

import pandas as pd
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from stockflow.functions.expressions import PRODUCT_ACTIVE
from stockflow.operators import ledger
from stockflow.session import stage
from stockflow.streaming.batches import read_batches, write_batch
from stockflow.streaming.movements import GROUP_STATE_SCHEMA, fold_new_requests, in_groups, opening_by_product

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = "id_movimiento bigint, id_producto bigint, ts timestamp_ntz, stock_actual bigint, umbral_minimo bigint"
_RAISED_SCHEMA = "id_movimiento bigint, id_producto bigint, ts_us bigint, stock_actual bigint, umbral_minimo bigint"


def _alerts_of_group(key, frames, state):
    """A row for each new request that takes its product's total to its minimum."""
    requests = pd.concat(list(frames), ignore_index=True)
    minima = dict(zip(requests["id_producto"].tolist(), requests["stock_minimo"].tolist()))
    slots, rows = fold_new_requests(requests, state)
    totals, raised = dict.fromkeys(minima, 0), []
    for product, stock in zip(slots["id_producto"].to_pylist(), slots["stock"].to_pylist()):
        totals[product] += stock or 0
    accepted = rows.filter(pc.and_(pc.equal(rows["fila"], "R"), rows["aceptado"]))
    names = ("id_evento", "id_producto", "ts", "saldo_antes", "saldo_despues", "saldo_destino_antes", "saldo_destino_despues")
    for number, product, ts, *balances in zip(*(accepted[name].to_pylist() for name in names)):
        before, after, before_there, after_there = (balance or 0 for balance in balances)
        total = totals[product]
        totals[product] += after - before + after_there - before_there
        if total > minima[product] >= totals[product]:
            raised.append((number, product, ts, totals[product], minima[product]))
    if raised:
        yield pd.DataFrame(raised, columns=[c.split()[0] for c in _RAISED_SCHEMA.split(", ")])


def start_low_stock_stream(requests: DataFrame, opening: DataFrame, productos: DataFrame, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start to watch a streaming DataFrame of movement requests, posted against ``opening`` stock.

    Only active products with a minimum are watched.
    """
    watched = productos.where((F.col("estado") == PRODUCT_ACTIVE) & F.col("stock_minimo").isNotNull()).select(
        "id_producto", "stock_minimo")
    watched = stage(watched.join(opening_by_product(opening), "id_producto", "left"), "watched-products")
    events = ledger.movement_events(requests.filter(ledger.valid_movement_filter())).join(watched, "id_producto")
    raised = in_groups(events).applyInPandasWithState(
        _alerts_of_group, _RAISED_SCHEMA, GROUP_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    time = F.timestamp_add("MICROSECOND", F.col("ts_us"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    alerts = raised.select("id_movimiento", "id_producto", time.alias("ts"), "stock_actual", "umbral_minimo")
    return (alerts.writeStream.foreachBatch(lambda batch, number: write_batch(batch, output, "alerts", number))
            .outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def low_stock_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts written so far, each once."""
    found = read_batches(spark, output, "alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found.drop("batch")
