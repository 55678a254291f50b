"""Continuous posting of movement requests, applied once each in arrival order.

Requests arrive in ascending ``id_movimiento``.  The balances live in Spark's
checkpointed state store: for each product the balance and last-change time of
each of its warehouses, and the largest request id already applied.  Products
are dealt to a fixed number of groups that share one state each, so a
micro-batch calls the fold once for a group and not for every product.  The new
requests of each product (ids above the applied one, so redeliveries are
ignored, also across restarts) are folded in arrival order by the same fold as
the batch replay (:mod:`stockflow.operators.ledger`), starting from the stored
balances, or from the opening stock the first time the product appears.

No micro-batch rereads earlier output: its cost depends on its own requests
and the stored balances of the groups they touch.  The opening stock is condensed once, at start,
to one row per product.  A batch writes the verdicts of its requests
(rejections with their codes included) and the new balances of the products it
touched; readers take each slot's latest balance.  For large state, use the
RocksDB state store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import json
import sys

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockflow.operators import ledger
from stockflow.operators.ledger import OPENING, PHASE_MOVEMENT, PHASE_OPENING, _fold_batches
from stockflow.session import stage
from stockflow.sources.tables import distinct_rows
from stockflow.streaming.batches import read_batches, write_batch

SLOT_SCHEMA = "id_producto bigint, id_bodega bigint, stock_actual bigint, ultima_actualizacion timestamp_ntz"
VERDICT_SCHEMA = ("id_movimiento bigint, tipo string, id_producto bigint, id_bodega bigint, "
                  "aceptado boolean, codigo_error int, saldo_antes bigint, saldo_despues bigint")
POSTED_SCHEMA = ("fila string, id_movimiento bigint, tipo string, id_producto bigint, id_bodega bigint, "
                 "aceptado boolean, codigo_error int, saldo_antes bigint, saldo_despues bigint, "
                 "ultima_us bigint")
GROUP_STATE_SCHEMA = "saldos binary, aplicados binary"
_POSTED_COLUMNS = [c.split()[0] for c in POSTED_SCHEMA.split(", ")]
#: Groups that the products are dealt to.  Stored state depends on it: a stream keeps the number it started with.
GROUPS = 512

_SLOTS = pa.schema([(name, pa.int64()) for name in ("id_producto", "id_bodega", "stock", "ultima")])
_EVENTS = pa.schema([("id_producto", pa.int64()), ("tramo", pa.int32()), ("id_bodega", pa.int64()), ("id_bodega_destino", pa.int64()),
                     ("cantidad", pa.int64()), ("stock", pa.int64()), ("tipo", pa.string()), ("fase", pa.int32()),
                     ("id_evento", pa.int64()), ("sub", pa.int64()), ("ts", pa.timestamp("us")), ("ultima", pa.timestamp("us"))])
# Times travel as microseconds, which pandas keeps exactly.
_FOLDED = pa.schema([(f.name, pa.int64() if pa.types.is_timestamp(f.type) else f.type) for f in ledger._OUT_SCHEMA])

# The fold runs in Python workers; ship this module's code with the
# task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def opening_by_product(inventario: DataFrame) -> DataFrame:
    """One row per product: its opening slots as JSON (warehouse, balance, last change in µs)."""
    slots = distinct_rows(inventario, "inventario_bodega").select(
        "id_producto", F.struct(
            F.col("id_bodega").alias("b"), F.col("stock_actual").alias("s"),
            F.timestamp_diff("MICROSECOND", _epoch(), F.col("ultima_actualizacion")).alias("t")).alias("slot"))
    return slots.groupBy("id_producto").agg(F.to_json(F.collect_list("slot")).alias("apertura"))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(bytes(data)).read_all()


def in_groups(events: DataFrame) -> GroupedData:
    """Events with their products dealt to :data:`GROUPS` groups, each with one state."""
    return events.withColumn("grupo", F.pmod(F.xxhash64("id_producto"), F.lit(GROUPS))).groupBy("grupo")


def fold_new_requests(requests: pd.DataFrame, state: GroupState) -> tuple[pa.Table, pa.Table]:
    """Fold the new requests of a group's products in this micro-batch onto their stored balances.

    Returns the slots that these products had before, and the fold's rows: "R" for each new request,
    "C" for every slot afterwards, with times in microseconds.  Stores the slots and each product's
    last applied id; without new requests there are no rows.
    """
    slots, applied = _SLOTS.empty_table(), {}
    if state.exists:
        stored, last = state.get
        slots, last = _unpacked(stored), _unpacked(last)
        applied = dict(zip(last["id_producto"].to_pylist(), last["aplicado"].to_pylist()))

    # Products that appear for the first time start from their opening stock.
    first = requests[~requests["id_producto"].isin(list(applied))].drop_duplicates("id_producto")
    opened = [(product, slot.get("b"), slot.get("s"), slot.get("t")) for product, text in zip(first["id_producto"].tolist(), first["apertura"])
              if isinstance(text, str) for slot in json.loads(text)]
    if opened:
        slots = pa.concat_tables([slots, pa.table([pa.array(values, pa.int64()) for values in zip(*opened)], schema=_SLOTS)])
    never = -(1 << 63)
    before = [applied.get(product, never) for product in requests["id_producto"].tolist()]
    fresh = requests[requests["id_evento"].to_numpy() > before].drop_duplicates(["id_producto", "id_evento"])
    if fresh.empty:
        return _SLOTS.empty_table(), _FOLDED.empty_table()

    touched = pc.is_in(slots["id_producto"], pa.array(fresh["id_producto"].unique(), pa.int64()))
    old, others = slots.filter(touched), slots.filter(pc.invert(touched))

    def events(size: int, phase: int, **columns) -> pa.Table:
        fixed = {"fase": phase, "sub": 0, "tramo": 0}
        return pa.table([pa.array(columns[f.name], f.type, from_pandas=True) if isinstance(columns.get(f.name), pd.Series)
                         else columns[f.name].cast(f.type) if f.name in columns
                         else pa.repeat(pa.scalar(fixed.get(f.name), f.type), size) for f in _EVENTS], schema=_EVENTS)

    opening = events(len(old), PHASE_OPENING, id_producto=old["id_producto"], id_bodega=old["id_bodega"], stock=old["stock"],
                     ultima=old["ultima"], tipo=pa.repeat(OPENING, len(old)), id_evento=pa.repeat(0, len(old)))
    asked = events(len(fresh), PHASE_MOVEMENT, ts=fresh["ts"].astype("datetime64[us]"),
                   **{name: fresh[name] for name in ("id_producto", "id_bodega", "id_bodega_destino", "cantidad", "tipo", "id_evento")})
    ordered = pa.concat_tables([opening, asked]).sort_by([(name, "ascending") for name in ("id_producto", "fase", "id_evento")])
    rows = pa.Table.from_batches(_fold_batches(ordered.combine_chunks().to_batches())).cast(_FOLDED)

    closing = rows.filter(pc.equal(rows["fila"], "C"))
    closing = pa.table([closing[name] for name in ("id_producto", "id_bodega", "saldo_despues", "ultima_actualizacion")], schema=_SLOTS)
    applied |= fresh.groupby("id_producto")["id_evento"].max().to_dict()
    last = pa.table({"id_producto": pa.array(applied.keys(), pa.int64()), "aplicado": pa.array(applied.values(), pa.int64())})
    state.update((_packed(pa.concat_tables([others, closing])), _packed(last)))
    return old, rows


def _post_group(key, frames, state):
    """One verdict per new request of a group's products and every slot of them afterwards."""
    _, rows = fold_new_requests(pd.concat(list(frames), ignore_index=True), state)
    if len(rows):
        rows = rows.append_column("id_movimiento", rows["id_evento"]).append_column("ultima_us", rows["ultima_actualizacion"])
        yield rows.select(_POSTED_COLUMNS).to_pandas(integer_object_nulls=True)


def posted_stream(requests: DataFrame, opening: DataFrame) -> DataFrame:
    """Streaming "R" and "C" rows of :func:`_post_group` for a stream of requests."""
    events = ledger.movement_events(requests.filter(ledger.valid_movement_filter()))
    return in_groups(events.join(opening, "id_producto", "left")).applyInPandasWithState(
        _post_group, POSTED_SCHEMA, GROUP_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def process_posted_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Write one micro-batch's verdicts and the new balances of the products it touched."""
    batch = batch.persist()
    try:
        write_batch(batch.filter(F.col("fila") == "R").select(
            "id_movimiento", "tipo", "id_producto", "id_bodega", "aceptado", "codigo_error",
            "saldo_antes", "saldo_despues"), state, "verdicts", batch_id)
        write_batch(batch.filter(F.col("fila") == "C").select(
            "id_producto", "id_bodega", F.col("saldo_despues").alias("stock_actual"),
            F.timestamp_add("MICROSECOND", F.col("ultima_us"), _epoch()).alias("ultima_actualizacion")),
            state, "slots", batch_id)
    finally:
        batch.unpersist()


def start_movement_stream(requests: DataFrame, opening: DataFrame, state: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start posting a streaming DataFrame of movement requests against ``opening`` stock."""
    condensed = stage(opening_by_product(opening), "opening-by-product")
    writer = (posted_stream(requests, condensed).writeStream
              .foreachBatch(lambda df, i: process_posted_batch(df, i, state))
              .outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_slots(spark: SparkSession, opening: DataFrame, state: str) -> DataFrame:
    """Balance of every slot after all written batches: its latest batch's row, else the opening."""
    base = distinct_rows(opening, "inventario_bodega").select(
        "id_producto", "id_bodega", "stock_actual", "ultima_actualizacion")
    changed = read_batches(spark, state, "slots", SLOT_SCHEMA)
    if changed is None:
        return base
    latest = (changed.groupBy("id_producto", "id_bodega")
              .agg(F.max_by(F.struct("stock_actual", "ultima_actualizacion"), F.col("batch")).alias("x"))
              .select("id_producto", "id_bodega", "x.stock_actual", "x.ultima_actualizacion"))
    return base.join(latest.select("id_producto", "id_bodega"), ["id_producto", "id_bodega"],
                     "left_anti").unionByName(latest)


def rejected_requests(spark: SparkSession, state: str) -> DataFrame:
    verdicts = read_batches(spark, state, "verdicts", VERDICT_SCHEMA)
    if verdicts is None:
        verdicts = spark.createDataFrame([], f"{VERDICT_SCHEMA}, batch bigint")
    return verdicts.filter(~F.col("aceptado")).drop("batch")


def posted_balances(spark: SparkSession, opening: DataFrame, state: str) -> DataFrame:
    """Every slot at the end with its balance and the requests that touched it as origin."""
    slots = current_slots(spark, opening, state)
    verdicts = read_batches(spark, state, "verdicts", VERDICT_SCHEMA)
    if verdicts is None:
        counts = spark.createDataFrame([], "id_producto bigint, id_bodega bigint, a bigint, r bigint")
    else:
        counts = verdicts.groupBy("id_producto", "id_bodega").agg(
            F.count_if("aceptado").alias("a"), F.count_if(~F.col("aceptado")).alias("r"))
    return slots.join(counts, ["id_producto", "id_bodega"], "left").select(
        "id_producto", "id_bodega", "stock_actual",
        F.coalesce("a", F.lit(0)).cast("bigint").alias("aceptadas"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("rechazadas"))
