"""Ordered stock replay checked against a plain sequential model."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import sequential_model as model
from compare import data_dir
from stockflow.operators import ledger
from stockflow.session import stage
from stockflow.sources.tables import SCHEMAS, Tables
from stockflow.streaming.movements import rejected_requests

DATASETS = ["odd", "sf0.001"]


@pytest.mark.parametrize("name", DATASETS)
def test_replay_matches_sequential_model(spark, name):
    base = data_dir(name)
    t = Tables(spark, base)
    detail = ledger.replay_movements_detail(t.inventario_bodega, t.movimientos).cache()
    got = {r["id_movimiento"]: (r["aceptado"], r["codigo_error"], r["saldo_antes"], r["saldo_despues"],
                                r["saldo_destino_antes"], r["saldo_destino_despues"])
           for r in ledger.request_verdicts(detail).collect()}
    verdicts, stock, audit, _ = model.run(base)
    assert got == verdicts
    closing = {(r["id_producto"], r["id_bodega"]): [r["stock_actual"], r["ultima_actualizacion"]]
               for r in ledger.closing_stock(detail, t.inventario_bodega).collect()}
    assert closing == stock
    got_audit = sorted((r["id_movimiento"], r["paso"], r["id_producto"], r["id_bodega"],
                        r["stock_anterior"], r["stock_nuevo"])
                       for r in ledger.stock_audit(detail).collect())
    assert got_audit == sorted(audit)


@pytest.mark.parametrize("order", ["time", "arrival"])
def test_replay_does_not_depend_on_partitioning(spark, order):
    t = Tables(spark, data_dir("odd"))
    opening = ledger.opening_events(t.inventario_bodega)
    events = ledger.movement_events(ledger.valid_requests(t.movimientos))
    a = ledger.replay(opening, events, order, partitions=1).collect()
    b = ledger.replay(opening, events, order, partitions=7).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_arrival_order_matches_model(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    detail = ledger.replay_movements_detail(t.inventario_bodega, t.movimientos, order="arrival")
    got = {r["id_movimiento"]: (r["aceptado"], r["codigo_error"], r["saldo_antes"], r["saldo_despues"],
                                r["saldo_destino_antes"], r["saldo_destino_despues"])
           for r in ledger.request_verdicts(detail).collect()}
    verdicts, _, _, _ = model.run(base, order="arrival")
    assert got == verdicts


def test_closing_by_day_last_value_equals_closing(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    detail = ledger.replay_movements_detail(t.inventario_bodega, t.movimientos).cache()
    by_day = ledger.closing_stock_by_day(detail).collect()
    last = {}
    for r in by_day:
        key = (r["id_producto"], r["id_bodega"])
        if key not in last or r["fecha"] > last[key][0]:
            last[key] = (r["fecha"], r["stock_cierre"])
    closing = {(r["id_producto"], r["id_bodega"]): r["stock_actual"]
               for r in ledger.closing_stock(detail, t.inventario_bodega).collect()}
    for key, (_, value) in last.items():
        assert closing[key] == value
    _, _, _, touches = model.run(base)
    expected = {}
    for key, ts, new in touches:
        expected[(key[0], key[1], ts.date())] = new
    assert {(r["id_producto"], r["id_bodega"], r["fecha"]): r["stock_cierre"] for r in by_day} == expected


def test_admission_is_ordered_and_rejections_consume_nothing(spark):
    # Made-up requests: 10 units in stock, then sales of 8, 5 and 2.
    inv = spark.createDataFrame(
        [(1, 1, 10, dt.datetime(2026, 1, 1))],
        "id_producto bigint, id_bodega bigint, stock_actual bigint, ultima_actualizacion timestamp_ntz")
    rows = [(i, dt.datetime(2026, 2, i), "VENTA", 1, 1, None, q, None, None, None, None, None)
            for i, q in ((1, 8), (2, 5), (3, 2))]
    moves = spark.createDataFrame(rows, SCHEMAS["movimientos"])
    out = sorted(ledger.request_verdicts(ledger.replay_movements_detail(inv, moves)).collect())
    assert [(r["aceptado"], r["saldo_despues"]) for r in out] == [(True, 2), (False, 2), (True, 0)]
    assert out[1]["codigo_error"] == -20001


def _verdicts(detail):
    return {r["id_movimiento"]: (r["aceptado"], r["codigo_error"], r["saldo_antes"], r["saldo_despues"],
                                 r["saldo_destino_antes"], r["saldo_destino_despues"])
            for r in ledger.request_verdicts(detail).collect()}


def _closing(detail, inv):
    return {(r["id_producto"], r["id_bodega"]): [r["stock_actual"], r["ultima_actualizacion"]]
            for r in ledger.closing_stock(detail, inv).collect()}


@pytest.mark.parametrize("order", ["time", "arrival"])
def test_products_in_many_chunks_match_model(spark, order):
    base = data_dir("odd")
    t = Tables(spark, base)
    opening = ledger.opening_events(t.inventario_bodega)
    events = ledger.movement_events(ledger.valid_requests(t.movimientos))
    detail = ledger.replay(opening, events, order, partitions=25).cache()
    verdicts, stock, _, _ = model.run(base, order=order)
    assert _verdicts(detail) == verdicts
    assert _closing(detail, t.inventario_bodega) == stock


def test_chunks_with_counts_and_cancellations_match_model(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    events = (ledger.movement_events(ledger.valid_requests(t.movimientos))
              .unionByName(ledger.cancellation_events(t.anulaciones, t.detalle_ventas))
              .unionByName(ledger.count_events(t.conteos_stock)))
    detail = ledger.replay(ledger.opening_events(t.inventario_bodega), events, partitions=12)
    _, stock, _, _ = model.run(base, with_cancellations=True, with_counts=True)
    assert _closing(detail, t.inventario_bodega) == stock


def test_burst_of_requests_at_one_time_is_spread_and_applied_in_order(spark):
    # Made-up requests: product 1 starts without a slot; every twentieth request buys 50, all others sell 2, all at once.
    rows = [(i, "COMPRA" if i % 20 == 5 else "VENTA", 1, 7, None, 50 if i % 20 == 5 else 2) for i in range(60)]
    requests = spark.createDataFrame(rows, "id_movimiento long, tipo string, id_producto long, id_bodega long, "
                                           "id_bodega_destino long, cantidad long").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-05-01 10:00:00' AS ts")
    opening = ledger.opening_events(spark.createDataFrame(
        [], "id_producto long, id_bodega long, stock_actual long, ultima_actualizacion timestamp_ntz"))
    detail = ledger.replay(opening, ledger.movement_events(requests), partitions=6).collect()
    balance, expected = 0, {}
    for number, kind, _, _, _, units in rows:
        accepted = kind == "COMPRA" or balance >= units
        balance += (units if kind == "COMPRA" else -units) if accepted else 0
        expected[number] = accepted
    assert {r["id_evento"]: r["aceptado"] for r in detail if r["fila"] == "R"} == expected
    assert not all(expected.values())
    assert [r["saldo_despues"] for r in detail if r["fila"] == "C"] == [balance]


def test_no_rejected_requests_before_the_first_batch(spark, tmp_path):
    assert rejected_requests(spark, str(tmp_path)).count() == 0


def test_month_end_valuation_equals_replay_of_each_prefix(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    got = {(r["id_bodega"], r["fin_mes"]): (r["unidades"], r["valor_costo"])
           for r in ledger.stock_valuation_history(
               ledger.replay_movements_detail(t.inventario_bodega, t.movimientos),
               t.inventario_bodega, t.productos).collect()}
    month_ends = sorted({k[1] for k in got})
    assert len(month_ends) > 3
    prices = t.productos.select("id_producto", "precio_compra")
    # Brute force: replay only the requests up to each month end, then value the closing stock.
    for end in [month_ends[0], month_ends[len(month_ends) // 2], month_ends[-1]]:
        limit = F.lit(end.isoformat() + " 23:59:59.999999").cast("timestamp_ntz")
        prefix = t.movimientos.filter(F.col("ts").isNull() | (F.col("ts") <= limit))
        closing = ledger.closing_stock(ledger.replay_movements_detail(t.inventario_bodega, prefix),
                                       t.inventario_bodega)
        expected = {r["id_bodega"]: (r["u"], r["v"]) for r in closing.join(prices, "id_producto")
                    .groupBy("id_bodega")
                    .agg(F.coalesce(F.sum("stock_actual"), F.lit(0)).cast("bigint").alias("u"),
                         F.coalesce(F.sum(F.col("stock_actual") * F.col("precio_compra")), F.lit(0))
                         .cast("decimal(24,2)").alias("v")).collect()}
        assert {w: v for (w, e), v in got.items() if e == end} == expected


def test_transfer_flows_group_accepted_transfers(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    verdicts, _, _, _ = model.run(base)
    moves = {r["id_movimiento"]: r for r in model.load(base, "movimientos")}
    expected = {}
    for ident, v in verdicts.items():
        r = moves[ident]
        if v[0] and r["tipo"] == "TRANSFERENCIA":
            key = (r["id_bodega"], r["id_bodega_destino"], r["ts"].year, r["ts"].month)
            n, units = expected.get(key, (0, 0))
            expected[key] = (n + 1, units + r["cantidad"])
    detail = ledger.replay_movements_detail(t.inventario_bodega, t.movimientos)
    got = {(r["id_bodega_origen"], r["id_bodega_destino"], r["anio"], r["mes"]):
           (r["transferencias"], r["unidades"]) for r in ledger.transfer_flows(detail).collect()}
    assert got == expected


@pytest.mark.parametrize("scarce", [True, False])
def test_rejections_in_every_chunk_take_few_rounds(spark, monkeypatch, scarce):
    # Made-up requests for one product: a huge sale is always refused; with scarce stock so are many others.
    draw = random.Random(5)
    rows = []
    for i in range(30_000):
        kind = "VENTA" if i % 50 == 3 else draw.choice(["COMPRA", "VENTA", "VENTA", "TRANSFERENCIA"] if scarce else ["COMPRA", "VENTA"])
        units = 10**6 if i % 50 == 3 else draw.randint(1, 9 if kind != "COMPRA" or scarce else 30)
        rows.append((i, kind, 1, draw.randint(1, 3), draw.randint(1, 3), units))
    requests = spark.createDataFrame(rows, "id_movimiento long, tipo string, id_producto long, id_bodega long, "
                                           "id_bodega_destino long, cantidad long").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-05-01 10:00:00' AS ts")
    stock = spark.createDataFrame([(1, 1, 40, None), (1, 2, None, None)], SCHEMAS["inventario_bodega"])
    rounds = []
    monkeypatch.setattr(ledger, "stage", lambda df, purpose: rounds.append(purpose) or stage(df, purpose))
    spread = ledger.replay(ledger.opening_events(stock), ledger.movement_events(requests), partitions=15)
    whole = ledger.replay(ledger.opening_events(stock), ledger.movement_events(requests), partitions=1)
    found = _verdicts(spread)
    assert found == _verdicts(whole) and _closing(spread, stock) == _closing(whole, stock)
    assert sum(not v[0] for v in found.values()) > (4000 if scarce else 300)
    assert rounds.count("chunk-starts") <= 3


def test_only_long_products_are_cut_into_chunks(spark, monkeypatch):
    base = data_dir("odd")
    t = Tables(spark, base)
    opening = ledger.opening_events(t.inventario_bodega)
    events = ledger.movement_events(ledger.valid_requests(t.movimientos))
    sizes = sorted(r["count"] for r in events.groupBy("id_producto").count().collect())
    assert sum(sizes) > 2 * sizes[-1] and sizes[0] < sizes[-1]
    staged = []
    monkeypatch.setattr(ledger, "stage", lambda df, purpose: staged.append(purpose) or stage(df, purpose))
    verdicts, stock, _, _ = model.run(base)
    for limit, cut in ((sizes[-1], False), (sizes[-1] // 2, True)):
        staged.clear()
        monkeypatch.setattr(ledger, "CHUNK_EVENTS", limit)
        detail = ledger.replay(opening, events)
        assert ("replay-chunks" in staged) == cut
        assert _verdicts(detail) == verdicts and _closing(detail, t.inventario_bodega) == stock


def test_fold_takes_columns_over_as_they_are():
    columns = [pa.array(values, kind) for values, kind in (
        ([5, None, -(1 << 60)], pa.int64()), ([None, None, None], pa.int64()), (["VENTA", None, "VENTA"], pa.string()))]
    assert [ledger._values(column) for column in columns] == [column.to_pylist() for column in columns]
