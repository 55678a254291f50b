"""Ordered replay of stock events against per-warehouse balances.

Whether a sale or transfer is admitted depends on the balance left by every
earlier request, and a rejected request consumes nothing, so no running sum
or window can decide it.  The replay is therefore a fold, but a distributed
one: events never link two products (a transfer moves one product between
warehouses), so the events are hash-partitioned by product, sorted inside each
partition, and folded with ``mapInArrow``.  A task holds the balances of one
product at a time (one entry per warehouse), so memory does not grow with
history, and Arrow batches stream through without materialising a partition.

Event kinds, all keyed by ``(id_producto, id_bodega)``:

* ``APERTURA``: an opening balance row (sorted before all requests of a product).
* ``COMPRA``: adds ``cantidad``; creates a missing row.
* ``VENTA``: rejected (-20001) when the balance is below ``cantidad``; a
  missing row counts 0, a NULL balance never rejects; subtracting from a
  missing row does nothing.
* ``TRANSFERENCIA``: like a sale at the origin (-20002), then like a purchase
  at ``id_bodega_destino`` (which may equal the origin).
* ``ANULACION``: adds ``cantidad`` to an existing row only (returned stock).
* ``CONTEO``: sets an existing row to ``stock``; leaves its last-change time.

NULL balances stay NULL through every addition and subtraction.  Accepted
movements and cancellations stamp the row's last-change time with their ts.
"""

from __future__ import annotations

import sys
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import (
    ERR_SALE_SHORT,
    ERR_TRANSFER_SHORT,
    MOVE_PURCHASE,
    MOVE_SALE,
    MOVE_TRANSFER,
    MOVE_TYPES,
)
from stockflow.session import stage
from stockflow.sources.tables import distinct_rows

# The fold runs in Python workers; ship this module's code with the task so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPENING = "APERTURA"
CANCELLATION = "ANULACION"
COUNT = "CONTEO"

# Phase of an event at equal time: opening rows, movements, cancellations, counts.
PHASE_OPENING, PHASE_MOVEMENT, PHASE_CANCELLATION, PHASE_COUNT = 0, 1, 2, 3

EVENT_COLUMNS = ["id_producto", "id_bodega", "id_bodega_destino", "cantidad", "stock", "tipo",
                 "ts", "fase", "id_evento", "sub"]

# Output: one "R" row per event (verdict and balances) and one "C" row per slot
# that exists when the product's events are done (closing balance).
REPLAY_SCHEMA = (
    "fila string, id_evento bigint, sub bigint, fase int, tipo string, id_producto bigint, "
    "id_bodega bigint, id_bodega_destino bigint, cantidad bigint, ts timestamp_ntz, "
    "aceptado boolean, codigo_error int, saldo_antes bigint, saldo_despues bigint, "
    "origen_existia boolean, origen_existe boolean, saldo_destino_antes bigint, "
    "saldo_destino_despues bigint, destino_existia boolean, destino_existe boolean, "
    "ultima_actualizacion timestamp_ntz, tramo int, id_bodega_alternativa bigint, saldo_alternativo bigint"
)
_OUT_FIELDS = [
    ("fila", pa.string()), ("id_evento", pa.int64()), ("sub", pa.int64()), ("fase", pa.int32()),
    ("tipo", pa.string()), ("id_producto", pa.int64()), ("id_bodega", pa.int64()),
    ("id_bodega_destino", pa.int64()), ("cantidad", pa.int64()), ("ts", pa.timestamp("us")),
    ("aceptado", pa.bool_()), ("codigo_error", pa.int32()), ("saldo_antes", pa.int64()),
    ("saldo_despues", pa.int64()), ("origen_existia", pa.bool_()), ("origen_existe", pa.bool_()),
    ("saldo_destino_antes", pa.int64()), ("saldo_destino_despues", pa.int64()),
    ("destino_existia", pa.bool_()), ("destino_existe", pa.bool_()),
    ("ultima_actualizacion", pa.timestamp("us")), ("tramo", pa.int32()),
    ("id_bodega_alternativa", pa.int64()), ("saldo_alternativo", pa.int64()),
]
_OUT_SCHEMA = pa.schema(_OUT_FIELDS)
_VERDICT_COLUMNS = ["aceptado", "codigo_error", "saldo_antes", "saldo_despues", "origen_existia", "origen_existe",
                    "saldo_destino_antes", "saldo_destino_despues", "destino_existia", "destino_existe"]


def valid_movement_filter():
    """Requests that can be applied: known type, product, quantity, destination for transfers."""
    return (F.col("tipo").isin(MOVE_TYPES) & F.col("id_producto").isNotNull()
            & F.col("cantidad").isNotNull()
            & ((F.col("tipo") != MOVE_TRANSFER) | F.col("id_bodega_destino").isNotNull()))


def distinct_requests(movimientos: DataFrame) -> DataFrame:
    """Movement requests with delivery copies removed (rows sharing an id are one request)."""
    return distinct_rows(movimientos, "movimientos")


#: What a replay needs of a movement request.
REQUEST_COLUMNS = ["id_movimiento", "ts", "tipo", "id_producto", "id_bodega", "id_bodega_destino", "cantidad"]


def valid_requests(movimientos: DataFrame) -> DataFrame:
    return distinct_requests(movimientos).filter(valid_movement_filter())


def quarantined_requests(movimientos: DataFrame) -> DataFrame:
    """Requests that cannot be applied, with their quantity and the first reason that applies."""
    reason = (F.when(~F.coalesce(F.col("tipo").isin(MOVE_TYPES), F.lit(False)), F.lit("TIPO_DESCONOCIDO"))
              .when(F.col("id_producto").isNull(), F.lit("PRODUCTO_NULO"))
              .when(F.col("cantidad").isNull(), F.lit("CANTIDAD_NULA"))
              .when((F.col("tipo") == MOVE_TRANSFER) & F.col("id_bodega_destino").isNull(),
                    F.lit("DESTINO_NULO")))
    return (distinct_requests(movimientos.select(*REQUEST_COLUMNS))
            .select("id_movimiento", "tipo", reason.alias("motivo"), "cantidad")
            .filter(F.col("motivo").isNotNull()))


def validate_movements(movimientos: DataFrame) -> DataFrame:
    """Quarantined requests with their reason."""
    return quarantined_requests(movimientos).drop("cantidad")


VALIDATE_MOVEMENTS_SQL = """
SELECT id_movimiento, tipo,
       CASE WHEN tipo IS NULL OR tipo NOT IN ('COMPRA', 'VENTA', 'TRANSFERENCIA') THEN 'TIPO_DESCONOCIDO'
            WHEN id_producto IS NULL THEN 'PRODUCTO_NULO'
            WHEN cantidad IS NULL THEN 'CANTIDAD_NULA'
            ELSE 'DESTINO_NULO' END AS motivo
FROM (SELECT DISTINCT * FROM movimientos) m
WHERE tipo IS NULL OR tipo NOT IN ('COMPRA', 'VENTA', 'TRANSFERENCIA') OR id_producto IS NULL
   OR cantidad IS NULL OR (tipo = 'TRANSFERENCIA' AND id_bodega_destino IS NULL)
"""


def _events(df: DataFrame, **cols) -> DataFrame:
    exprs = []
    for name in EVENT_COLUMNS:
        value = cols.get(name, F.lit(None))
        typ = {"tipo": "string", "ts": "timestamp_ntz", "fase": "int"}.get(name, "bigint")
        exprs.append((value if not isinstance(value, str) else F.col(value)).cast(typ).alias(name))
    ultima = F.col(cols["ultima"]) if "ultima" in cols else F.lit(None)
    exprs.append(ultima.cast("timestamp_ntz").alias("ultima"))
    if "tramo" in cols:
        exprs.append(F.col(cols["tramo"]).cast("int").alias("tramo"))
    return df.select(*exprs)


def opening_events(inventario: DataFrame) -> DataFrame:
    """Opening balances (copies once) as events that sort before any request."""
    rows = distinct_rows(inventario, "inventario_bodega")
    return _events(rows, id_producto="id_producto", id_bodega="id_bodega", stock="stock_actual",
                   tipo=F.lit(OPENING), fase=F.lit(PHASE_OPENING), id_evento=F.lit(0),
                   sub=F.lit(0), ultima="ultima_actualizacion")


def movement_events(requests: DataFrame) -> DataFrame:
    """Valid movement requests as events."""
    return _events(requests, id_producto="id_producto", id_bodega="id_bodega",
                   id_bodega_destino="id_bodega_destino", cantidad="cantidad", tipo="tipo",
                   ts="ts", fase=F.lit(PHASE_MOVEMENT), id_evento="id_movimiento", sub=F.lit(0))


def cancellation_events(anulaciones: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """One event per line of each cancelled sale: its quantity goes back to stock."""
    lines = distinct_rows(detalle_ventas, "detalle_ventas").select(
        "id_venta", "id_detalle_venta", "id_producto", "id_bodega", "cantidad")
    joined = anulaciones.select("id_anulacion", "id_venta", "ts").join(lines, "id_venta")
    return _events(joined, id_producto="id_producto", id_bodega="id_bodega", cantidad="cantidad",
                   tipo=F.lit(CANCELLATION), ts="ts", fase=F.lit(PHASE_CANCELLATION),
                   id_evento="id_anulacion", sub="id_detalle_venta")


def count_events(conteos: DataFrame) -> DataFrame:
    """Physical counts with a value, as events that set a balance."""
    counted = conteos.filter(F.col("stock_contado").isNotNull())
    return _events(counted, id_producto="id_producto", id_bodega="id_bodega", stock="stock_contado",
                   tipo=F.lit(COUNT), ts="ts", fase=F.lit(PHASE_COUNT), id_evento="id_conteo",
                   sub=F.lit(0))


def _values(column: pa.Array) -> list:
    """Like ``to_pylist``, several times faster for strings with few distinct values and for integers."""
    if pa.types.is_string(column.type):
        coded = column.dictionary_encode()
        names = coded.dictionary.to_pylist()
        return [None if i is None else names[i] for i in _values(coded.indices)]
    if column.null_count == len(column):
        return [None] * len(column)
    found = column.fill_null(0).to_numpy(zero_copy_only=False).tolist()
    if column.null_count:
        for i in column.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist():
            found[i] = None
    return found


def _fold_batches(batches, alternatives=False):
    """Fold sorted events of whole products; yields Arrow batches of REPLAY_SCHEMA.

    With ``alternatives``, rejected sales name the warehouse that could have served them.
    What an "R" row repeats of its event is taken over as Arrow columns; only verdicts and balances are built row by row.
    """
    state: dict = {}  # Balance and last change of each existing slot of the current product.
    group, closed = None, []
    none = (None,) * 4

    def close_product():
        closed.extend((group[0], w, *state[w], group[1]) for w in sorted(state))
        state.clear()

    def table(size, **columns):
        return pa.RecordBatch.from_arrays([columns[name].cast(kind) if name in columns else pa.nulls(size, kind)
                                           for name, kind in _OUT_FIELDS], schema=_OUT_SCHEMA)

    def closing_rows():
        names = ("id_producto", "id_bodega", "saldo_despues", "ultima_actualizacion", "tramo")
        columns = {name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*closed))}
        size = len(closed)
        closed.clear()
        return table(size, fila=pa.repeat("C", size), origen_existe=pa.repeat(True, size), **columns)

    def change(w, quantity, ts, create):
        """Add to a slot; returns (before, after, existed, exists now)."""
        slot = state.get(w)
        if slot is not None:
            before = slot[0]
            after = None if before is None else before + quantity
            state[w] = (after, ts)
            return before, after, True, True
        if create:
            state[w] = (quantity, ts)
            return None, quantity, False, True
        return None, None, False, False

    def unchanged(w):
        slot = state.get(w)
        return (None, None, False, False) if slot is None else (slot[0], slot[0], True, True)

    def best_other(w, quantity):
        """Greatest balance of another warehouse that covers the quantity, and that warehouse; of equal ones the lowest id."""
        found = max(((slot[0], -other) for other, slot in state.items() if other is not None and other != w
                     and slot[0] is not None and slot[0] >= quantity), default=None) if w is not None else None
        return (None, None) if found is None else (-found[1], found[0])

    names = ("id_producto", "tramo", "id_bodega", "id_bodega_destino", "cantidad", "stock", "tipo")
    for batch in batches:
        others = {}  # Alternatives of rejected sales, by their place among the batch's requests.
        columns = [_values(batch.column(name)) for name in names]
        times = [_values(batch.column(name).cast(pa.int64())) for name in ("ts", "ultima")]
        verdicts, requests = [], []
        for row, (product, chunk, w, to, quantity, stock, kind, ts, last) in enumerate(zip(*columns, *times)):
            if (product, chunk) != group:
                if group is not None:
                    close_product()
                group = (product, chunk)
            if kind == OPENING:
                state[w] = (stock, last)
                continue
            requests.append(row)
            if kind == MOVE_PURCHASE or kind == CANCELLATION:
                verdicts.append((True, None, *change(w, quantity, ts, kind == MOVE_PURCHASE), *none))
            elif kind == MOVE_SALE or kind == MOVE_TRANSFER:
                available = state[w][0] if w in state else 0
                if available is None or available >= quantity:
                    origin = change(w, -quantity, ts, False)
                    verdicts.append((True, None, *origin, *(change(to, quantity, ts, True) if kind == MOVE_TRANSFER else none)))
                elif kind == MOVE_SALE:
                    if alternatives:
                        others[len(verdicts)] = best_other(w, quantity)
                    verdicts.append((False, ERR_SALE_SHORT, *unchanged(w), *none))
                else:
                    verdicts.append((False, ERR_TRANSFER_SHORT, *unchanged(w), *unchanged(to)))
            elif kind == COUNT and w in state:
                before, changed = state[w]
                state[w] = (stock, changed)
                verdicts.append((True, None, before, stock, True, True, *none))
            elif kind == COUNT:
                verdicts.append((False, None, None, None, False, False, *none))
            else:
                verdicts.append((None,) * 10)
        if requests:
            kept = batch if len(requests) == len(batch) else batch.take(pa.array(requests))
            own = {name: kept.column(name) for name in ("id_evento", "sub", "fase", "tipo", "id_producto", "id_bodega",
                                                        "id_bodega_destino", "cantidad", "ts", "tramo")}
            found = {name: pa.array(values, _OUT_SCHEMA.field(name).type) for name, values in zip(_VERDICT_COLUMNS, zip(*verdicts))}
            if others:
                pairs = zip(*(others.get(i, (None, None)) for i in range(len(verdicts))))
                found |= {name: pa.array(values, pa.int64()) for name, values in zip(("id_bodega_alternativa", "saldo_alternativo"), pairs)}
            yield table(len(kept), fila=pa.repeat("R", len(kept)), **own, **found)
        if len(closed) >= 8192:
            yield closing_rows()
    if group is not None:
        close_product()
    if closed:
        yield closing_rows()


#: Events that one task folds without a break; a product with more is spread over several.
CHUNK_EVENTS = 1_000_000

# How one chunk of a product's events changes a warehouse's balance, found by folding it from an assumed start.
# The outcome holds for every start balance between ``minimo`` and ``maximo`` (NULL: no limit).
_TRACE_SCHEMA = ("id_producto bigint, tramo int, id_bodega bigint, supuesto_existe boolean, supuesto bigint, minimo bigint, "
                 "maximo bigint, existe boolean, cierre bigint, fijo boolean, ultima timestamp_ntz, abierto boolean")
_TRACE_FIELDS = [("id_producto", pa.int64()), ("tramo", pa.int32()), ("id_bodega", pa.int64()), ("supuesto_existe", pa.bool_()),
                 ("supuesto", pa.int64()), ("minimo", pa.int64()), ("maximo", pa.int64()), ("existe", pa.bool_()),
                 ("cierre", pa.int64()), ("fijo", pa.bool_()), ("ultima", pa.timestamp("us")), ("abierto", pa.bool_())]
#: Start balance of a chunk of which nothing is known yet: no request is rejected.
_AMPLE = 1 << 60


def _order_keys(order: str) -> list:
    first = (F.col("fase") != PHASE_OPENING).cast("int")
    if order == "time":
        return [first, F.col("ts"), F.col("fase"), F.col("id_evento"), F.col("sub")]
    if order == "arrival":
        return [first, F.col("id_evento"), F.col("sub")]
    raise ValueError(f"unknown order {order!r}")


def _replay_partitioned(opening: DataFrame, events: DataFrame, order: str, n: int, alternatives: bool) -> DataFrame:
    both = opening.unionByName(events)
    if "tramo" not in both.columns:
        both = both.withColumn("tramo", F.lit(0))
    sorted_events = (both.repartition(n, "id_producto", "tramo")
                     .sortWithinPartitions("id_producto", "tramo", *_order_keys(order)))
    return sorted_events.mapInArrow(partial(_fold_batches, alternatives=alternatives), REPLAY_SCHEMA)


class _Slot:
    """A warehouse's balance while a chunk is folded, and the start balances that give the same decisions."""

    __slots__ = ("start_exists", "start", "exists", "value", "fixed", "low", "high", "last")

    def __init__(self, exists: bool, value: int | None):
        self.start_exists, self.start = exists, value
        self.exists, self.value = exists, value
        self.fixed = not exists  # Whether the balance no longer depends on the start.
        self.low = self.high = self.last = None

    def covers(self, quantity: int) -> bool:
        """Whether a request of this quantity is accepted."""
        if self.exists and self.value is None:
            return True
        spare = (self.value if self.exists else 0) - quantity
        if not self.fixed and spare >= 0:
            self.low = max(self.start - spare, self.start - spare if self.low is None else self.low)
        elif not self.fixed:
            self.high = min(self.start - spare - 1, self.start - spare - 1 if self.high is None else self.high)
        return spare >= 0

    def change(self, quantity: int, ts: int | None, create: bool) -> None:
        if self.exists:
            self.value = None if self.value is None else self.value + quantity
            self.last = ts
        elif create:
            self.exists, self.value, self.last = True, quantity, ts

    def count(self, value: int) -> None:
        if self.exists:
            self.value, self.fixed = value, True


def _trace_chunks(batches):
    """Outcome of each chunk, from its assumed start balances if it has opening rows, else from ample ones."""
    out = []
    group, slots, given = None, {}, False

    def close():
        out.extend((*group, w, s.start_exists, s.start, s.low, s.high, s.exists, s.value, s.fixed, s.last, not given)
                   for w, s in slots.items() if w is not None)

    def flush():
        columns = [pa.array(list(c), kind) for c, (_, kind) in zip(zip(*out), _TRACE_FIELDS)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, schema=pa.schema(_TRACE_FIELDS))

    def slot(w):
        if w not in slots:
            slots[w] = _Slot(False, None) if given else _Slot(True, _AMPLE)
        return slots[w]

    names = ("id_producto", "tramo", "id_bodega", "id_bodega_destino", "cantidad", "stock", "tipo")
    for batch in batches:
        times = _values(batch.column("ts").cast(pa.int64()))
        columns = [_values(batch.column(name)) for name in names]
        for product, chunk, w, to, quantity, stock, kind, ts in zip(*columns, times):
            if (product, chunk) != group:
                if group is not None:
                    close()
                group, slots, given = (product, chunk), {}, False
            if kind == OPENING:
                given = True
                slots[w] = _Slot(w is not None, stock)
            elif kind == MOVE_PURCHASE or kind == CANCELLATION:
                slot(w).change(quantity, ts, create=kind == MOVE_PURCHASE)
            elif kind == COUNT:
                slot(w).count(stock)
            elif slot(w).covers(quantity):
                slot(w).change(-quantity, ts, create=False)
                if kind == MOVE_TRANSFER:
                    slot(to).change(quantity, ts, create=True)
        if len(out) >= 8192:
            yield flush()
    if group is not None:
        close()
    if out:
        yield flush()


_START_SCHEMA = ("id_producto bigint, tramo int, id_bodega bigint, stock bigint, ultima timestamp_ntz, "
                 "incierto boolean")
_START_FIELDS = [("id_producto", pa.int64()), ("tramo", pa.int32()), ("id_bodega", pa.int64()),
                 ("stock", pa.int64()), ("ultima", pa.timestamp("us")), ("incierto", pa.bool_())]


def _after_chunk(start: tuple | None, trace: dict) -> tuple[bool, tuple | None]:
    """Whether a chunk's outcome holds for a warehouse's start ``(stock, last change)``, and the balance it leaves."""
    exists, stock = start is not None, start[0] if start else None
    if stock is None and exists:
        holds = trace["supuesto_existe"] and trace["maximo"] is None
    else:
        holds = exists == trace["supuesto_existe"] and (not exists or trace["supuesto"] is not None and (
            (trace["minimo"] is None or stock >= trace["minimo"]) and (trace["maximo"] is None or stock <= trace["maximo"])))
    last = trace["ultima"] if trace["ultima"] is not None else start[1] if start else None
    if trace["fijo"]:
        return holds, (trace["cierre"], last) if trace["existe"] else None
    if exists and stock is None or trace["cierre"] is None:
        return holds, (None, last)
    moved = (stock or 0) + trace["cierre"] - trace["supuesto"]
    if holds:
        return True, (moved, last)
    # The best guess: balances never fall below zero, and those of different starts tend to meet.
    guess = max(moved, 0) if trace["abierto"] else trace["cierre"]
    return False, (guess, last) if exists or guess else None


def _chain_chunks(opening: pa.Table, traces: pa.Table) -> pa.Table:
    """Start balances of one product's chunks, one after the other.

    A chunk whose outcome does not hold for its start is marked ``incierto``; later starts then are guesses.
    Every chunk has a row without a warehouse, also when no slot exists yet.
    """
    slots = {r["id_bodega"]: (r["stock"], r["ultima"]) for r in opening.to_pylist()}
    chunks: dict = {}
    for r in traces.to_pylist():
        chunks.setdefault(r["tramo"], []).append(r)
    out = []
    for chunk in sorted(chunks):
        after = {r["id_bodega"]: _after_chunk(slots.get(r["id_bodega"]), r) for r in chunks[chunk]}
        # Nothing depends on how the last chunk ends.
        unsure = chunk != max(chunks) and not all(holds for holds, _ in after.values())
        product = chunks[chunk][0]["id_producto"]
        out.append((product, chunk, None, None, None, unsure))
        out.extend((product, chunk, w, *slot, unsure) for w, slot in slots.items())
        slots = {w: slot for w, slot in (slots | {w: slot for w, (_, slot) in after.items()}).items() if slot is not None}
    columns = zip(*out) if out else [[]] * len(_START_FIELDS)
    return pa.Table.from_arrays([pa.array(list(c), kind) for c, (_, kind) in zip(columns, _START_FIELDS)],
                                schema=pa.schema(_START_FIELDS))


def _chunk_starts(opening: DataFrame, events: DataFrame, spans: DataFrame, order: str, n: int) -> DataFrame:
    """Opening rows for every chunk of the products in ``spans``, whose events lie in several chunks.

    All chunks are folded in parallel from assumed starts, and their outcomes are chained per product.  An outcome
    holds for all starts that lead to the same decisions, so most chunks are right at once.  The others are
    folded again, all in parallel, from the starts that the chain gives.  Each round settles at least the first
    of them; the guesses for the rest are mostly right too, as a shortage brings different balances together.
    """
    def trace(rows: DataFrame) -> DataFrame:
        return (rows.repartition(n, "id_producto", "tramo")
                .sortWithinPartitions("id_producto", "tramo", *_order_keys(order)).mapInArrow(_trace_chunks, _TRACE_SCHEMA))

    own = events.join(F.broadcast(spans.select("id_producto")), "id_producto", "left_semi")
    first = opening.join(F.broadcast(spans.select("id_producto")), "id_producto", "left_semi")
    traces = stage(trace(own), "chunk-traces")
    while True:
        chained = stage(first.groupBy("id_producto").cogroup(traces.groupBy("id_producto"))
                        .applyInArrow(_chain_chunks, _START_SCHEMA), "chunk-starts")
        starts = _events(chained, id_producto="id_producto", id_bodega="id_bodega", stock="stock", tipo=F.lit(OPENING),
                         fase=F.lit(PHASE_OPENING), id_evento=F.lit(0), sub=F.lit(0), ultima="ultima", tramo="tramo")
        unsure = chained.where("incierto AND id_bodega IS NULL").select("id_producto", "tramo")
        # Numbers of chunks, so that the scan skips the files of all others.
        chunks = [r["tramo"] for r in unsure.select("tramo").distinct().collect()]
        if not chunks:
            return starts.where("id_bodega IS NOT NULL")
        keys = ["id_producto", "tramo"]
        again = trace(own.where(F.col("tramo").isin(chunks)).unionByName(starts).join(unsure, keys, "left_semi"))
        traces = stage(traces.join(unsure, keys, "left_anti").unionByName(again), "chunk-traces")


def replay(opening: DataFrame, events: DataFrame, order: str = "time",
           partitions: int | None = None, alternatives: bool = False) -> DataFrame:
    """Fold ``events`` over ``opening`` balances, product by product.

    ``order="time"`` applies events by ``(ts, fase, id_evento, sub)``;
    ``order="arrival"`` by ``id_evento`` alone (requests as they arrived).
    Returns "R" rows (one per event) and "C" rows (closing balance per slot).
    Only products with events or opening rows appear.  With ``alternatives``, the
    row of a rejected sale names the other warehouse with the greatest balance at
    that moment, if it covers the sale (else, and without the option, NULL).

    Products with more than ``CHUNK_EVENTS`` events are sorted by order and cut
    into chunks of about that many (with ``partitions``, all products together
    into that many chunks), so a product of any size, and a burst of requests at
    one time, is spread over as many tasks as it fills.  Every chunk is folded
    from its exact start balances: see :func:`_chunk_starts`.  All other products
    are folded whole.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = stage(events, "replay-events")
    long, rest, chunks = events, None, partitions
    if partitions is None:
        # At most one product for every CHUNK_EVENTS events.
        sizes = (events.groupBy("id_producto").count()
                 .where((F.col("count") > CHUNK_EVENTS) & F.col("id_producto").isNotNull()).collect())
        is_long = F.coalesce(F.col("id_producto").isin([r["id_producto"] for r in sizes]), F.lit(False))
        long, rest = events.where(is_long), events.where(~is_long)
        chunks = -(-sum(r["count"] for r in sizes) // CHUNK_EVENTS)
    if chunks <= 1:
        return _replay_partitioned(opening, events, order, n, alternatives).drop("tramo")
    long = stage(long.repartitionByRange(chunks, "id_producto", *_order_keys(order))
                 .withColumn("tramo", F.spark_partition_id()), "replay-chunks")
    events = long if rest is None else long.unionByName(rest.withColumn("tramo", F.lit(0)))
    # Each border between two chunks parts one product at most, so these are fewer than the chunks.
    rows = (long.groupBy("id_producto").agg(F.min("tramo").alias("desde"), F.max("tramo").alias("hasta"))
            .filter("desde < hasta AND id_producto IS NOT NULL").select("id_producto", "hasta").collect())
    if not rows:
        return _replay_partitioned(opening, events.drop("tramo"), order, n, alternatives).drop("tramo")
    spans = events.sparkSession.createDataFrame(rows, "id_producto bigint, hasta int")
    starts = _chunk_starts(opening, long, spans, order, n)
    whole = opening.join(F.broadcast(spans), "id_producto", "left_anti").withColumn("tramo", F.lit(0))
    chunked = (events.join(F.broadcast(spans), "id_producto", "left")
               .withColumn("tramo", F.when(F.col("hasta").isNull(), 0).otherwise(F.col("tramo"))).drop("hasta"))
    folded = _replay_partitioned(whole.unionByName(starts), chunked, order, n, alternatives)
    # A product's closing balances are those of its last chunk.
    return (folded.join(F.broadcast(spans), "id_producto", "left")
            .filter((F.col("fila") == "R") | F.col("hasta").isNull() | (F.col("tramo") == F.col("hasta")))
            .select(*[c for c in folded.columns if c != "tramo"]))


def replay_movements_detail(inventario: DataFrame, movimientos: DataFrame,
                            order: str = "time", alternatives: bool = False) -> DataFrame:
    """Replay of the valid movement requests against opening stock (R and C rows)."""
    return replay(opening_events(inventario), movement_events(valid_requests(movimientos.select(*REQUEST_COLUMNS))), order,
                  alternatives=alternatives)


REPLAY_COLUMNS = ["id_movimiento", "tipo", "aceptado", "codigo_error", "saldo_antes",
                  "saldo_despues", "saldo_destino_antes", "saldo_destino_despues"]


def request_verdicts(detail: DataFrame) -> DataFrame:
    """Per-request verdicts and balances from a replay's R rows."""
    return (detail.filter(F.col("fila") == "R")
            .select(F.col("id_evento").alias("id_movimiento"), "tipo", "aceptado", "codigo_error",
                    "saldo_antes", "saldo_despues", "saldo_destino_antes", "saldo_destino_despues"))


def closing_stock(detail: DataFrame, inventario: DataFrame) -> DataFrame:
    """Closing snapshot: replayed slots plus opening slots of products without events."""
    closing = detail.filter(F.col("fila") == "C").select(
        "id_producto", "id_bodega", F.col("saldo_despues").alias("stock_actual"),
        "ultima_actualizacion")
    return closing


def _steps(rows: DataFrame, keep: list, origin_when: Column, origin: dict, dest_when: Column,
           dest: dict) -> DataFrame:
    """Up to two rows per replayed event (origin step 1, destination step 2) in one pass.

    Building both steps as an array and exploding it keeps the replay a single
    branch of the plan; a union of two filters would run the fold twice.
    """
    def step(cond: Column, number: int, fields: dict) -> Column:
        return F.when(cond, F.struct(F.lit(number).alias("paso"),
                                     *[col.alias(name) for name, col in fields.items()]))

    steps = F.array(step(origin_when, 1, origin), step(dest_when, 2, dest))
    return rows.select(*keep, F.inline(F.filter(steps, lambda x: x.isNotNull())))


def audit_rows(detail: DataFrame) -> DataFrame:
    """One audit row per update of an existing slot whose value really changed."""
    r = detail.filter((F.col("fila") == "R") & F.col("aceptado") & (F.col("fase") != PHASE_COUNT))
    both = _steps(
        r, ["id_evento", "sub", "id_producto", "ts"],
        F.col("origen_existia"),
        {"id_bodega": F.col("id_bodega"), "stock_anterior": F.col("saldo_antes"),
         "stock_nuevo": F.col("saldo_despues")},
        (F.col("tipo") == MOVE_TRANSFER) & F.col("destino_existia"),
        {"id_bodega": F.col("id_bodega_destino"), "stock_anterior": F.col("saldo_destino_antes"),
         "stock_nuevo": F.col("saldo_destino_despues")})
    return both.filter(F.col("stock_anterior").isNotNull() & F.col("stock_nuevo").isNotNull()
                       & (F.col("stock_anterior") != F.col("stock_nuevo")))


def stock_audit(detail: DataFrame) -> DataFrame:
    """Audit trail of the movement replay (ACTUALIZACION_STOCK rows)."""
    from stockflow.functions.expressions import AUDIT_STOCK_UPDATE

    return audit_rows(detail.filter(F.col("fase") == PHASE_MOVEMENT)).select(
        F.col("id_evento").alias("id_movimiento"), F.col("paso").cast("int"), "id_producto",
        "id_bodega", F.lit(AUDIT_STOCK_UPDATE).alias("accion"), "stock_anterior", "stock_nuevo", "ts")


def slot_touches(detail: DataFrame) -> DataFrame:
    """Every update or creation of a slot by an accepted event, with its order and new value."""
    r = detail.filter((F.col("fila") == "R") & F.col("aceptado"))
    return _steps(
        r, ["id_producto", "ts", "fase", "id_evento", "sub"],
        F.col("origen_existia") | F.col("origen_existe"),
        {"id_bodega": F.col("id_bodega"), "saldo": F.col("saldo_despues")},
        F.col("tipo") == MOVE_TRANSFER,
        {"id_bodega": F.col("id_bodega_destino"), "saldo": F.col("saldo_destino_despues")})


def closing_stock_by_day(detail: DataFrame) -> DataFrame:
    """Balance of each slot after the last accepted event of each day that touched it."""
    touches = slot_touches(detail.filter(F.col("fase") == PHASE_MOVEMENT))
    return (touches.groupBy("id_producto", "id_bodega", F.to_date("ts").alias("fecha"))
            .agg(F.max_by(F.col("saldo"), F.struct("ts", "fase", "id_evento", "sub", "paso"))
                 .alias("stock_cierre")))


def stock_valuation_history(detail: DataFrame, inventario: DataFrame,
                            productos: DataFrame) -> DataFrame:
    """Units and value at purchase cost of each warehouse at every month end.

    Months run from the first to the last month in which an accepted movement
    changed a slot.  A slot's balance at a month end is the one left by its
    last accepted movement up to then, else its opening balance; slots created
    by a movement count from the month of their creation.  As in the inventory
    value, stock of unknown products and NULL balances add nothing.  A
    warehouse is listed from the first month it holds a slot of a known
    product.

    The work grows with the changes, not with slots times months: each slot
    gives one row per month in which it changed, holding the change of its
    month-end balance; a warehouse's month-end totals are its opening totals
    plus a running sum of those changes (a window per warehouse over at most
    the number of months).  The per-slot monthly balances are written once to
    the shared folder, so the replay runs once; only the first and last month
    reach the driver.
    """
    moves = detail.filter(F.col("fase") == PHASE_MOVEMENT)
    month = F.trunc(F.col("ts").cast("date"), "month")
    slot = ["id_producto", "id_bodega"]
    # Undated movements sort before all dated ones: they are grouped under month
    # NULL and count in the first month, before any dated change of that month.
    touched = stage(slot_touches(moves)
                    .groupBy(*slot, month.alias("mes"))
                    .agg(F.max_by(F.col("saldo"), F.struct("ts", "fase", "id_evento", "sub", "paso"))
                         .alias("saldo")), "valuation-months")
    first, last = touched.agg(F.min("mes"), F.max("mes")).first()
    if first is None:
        return detail.sparkSession.createDataFrame(
            [], "id_bodega bigint, fin_mes date, unidades bigint, valor_costo decimal(24,2)")
    prices = productos.select("id_producto", "precio_compra")
    opening = (distinct_rows(inventario, "inventario_bodega")
               .select(*slot, F.col("stock_actual").alias("apertura"), F.lit(True).alias("_abierto"))
               .join(prices, "id_producto"))
    # Month-end balance after each month with changes, and the one before it.
    order = F.coalesce(F.col("mes"), F.lit(first) - F.expr("INTERVAL 1 DAY"))
    w = Window.partitionBy(*slot).orderBy(order)
    changes = (touched.join(prices, "id_producto")
               .join(opening.drop("precio_compra"), slot, "left")
               .select(*slot, "precio_compra",
                       F.coalesce(F.col("mes"), F.lit(first)).alias("mes"), F.col("saldo"),
                       F.when(F.row_number().over(w) == 1,
                              F.when(F.col("_abierto"), F.struct(F.col("apertura").alias("v")))
                              .otherwise(F.struct(F.lit(0).cast("bigint").alias("v"))))
                       .otherwise(F.struct(F.lag("saldo").over(w).alias("v"))).getField("v").alias("antes"),
                       F.coalesce(F.col("_abierto"), F.lit(False)).alias("_abierto")))
    delta_u = F.coalesce(F.col("saldo"), F.lit(0)) - F.coalesce(F.col("antes"), F.lit(0))
    delta_v = (F.coalesce(F.col("saldo") * F.col("precio_compra"), F.lit(0))
               - F.coalesce(F.col("antes") * F.col("precio_compra"), F.lit(0)))
    monthly = changes.groupBy("id_bodega", "mes").agg(
        F.sum(delta_u).alias("du"), F.sum(delta_v).alias("dv"))
    base = opening.groupBy("id_bodega").agg(
        F.coalesce(F.sum("apertura"), F.lit(0)).alias("u0"),
        F.coalesce(F.sum(F.col("apertura") * F.col("precio_compra")), F.lit(0)).alias("v0"))
    starts = (opening.select("id_bodega", F.lit(first).alias("desde"))
              .unionByName(changes.filter(~F.col("_abierto")).select("id_bodega", F.col("mes").alias("desde")))
              .groupBy("id_bodega").agg(F.min("desde").alias("desde")))
    calendar = starts.select("id_bodega", F.explode(
        F.sequence(F.col("desde"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    running = (Window.partitionBy("id_bodega").orderBy("mes")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = (calendar.join(monthly, ["id_bodega", "mes"], "left").join(base, "id_bodega", "left")
              .select("id_bodega", F.last_day("mes").alias("fin_mes"),
                      (F.coalesce(F.col("u0"), F.lit(0))
                       + F.coalesce(F.sum("du").over(running), F.lit(0))).alias("u"),
                      (F.coalesce(F.col("v0"), F.lit(0))
                       + F.coalesce(F.sum("dv").over(running), F.lit(0))).alias("v")))
    return totals.select("id_bodega", "fin_mes", F.col("u").cast("bigint").alias("unidades"),
                         F.col("v").cast("decimal(24,2)").alias("valor_costo"))


def transfer_flows(detail: DataFrame) -> DataFrame:
    """Accepted transfers per (origin, destination, year, month) with their units."""
    r = detail.filter((F.col("fila") == "R") & F.col("aceptado") & (F.col("tipo") == MOVE_TRANSFER))
    return (r.groupBy(F.col("id_bodega").alias("id_bodega_origen"), "id_bodega_destino",
                      F.year("ts").alias("anio"), F.month("ts").alias("mes"))
            .agg(F.count(F.lit(1)).alias("transferencias"),
                 F.sum("cantidad").cast("bigint").alias("unidades")))
