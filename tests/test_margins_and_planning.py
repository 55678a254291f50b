"""First-in-first-out margins against a queue of single units, and plans against what happened."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
import sequential_model as model
from compare import data_dir
from pyspark.sql import functions as F

from stockflow.functions.running import running_maxima, running_sums
from stockflow.operators import assortment, margins, supply
from stockflow.plans import jobs
from stockflow.sources.tables import SCHEMAS, Tables


def plain_margins(base):
    """Every accepted sale's amount, cost and margin, by lists with one entry for each unit."""
    verdicts, *_ = model.run(base)
    prices = {r["id_producto"]: r["precio_compra"] for r in model.load(base, "productos")}
    queue, taken, found = defaultdict(list), defaultdict(int), {}
    for (product, _), (stock, _) in model.opening(base).items():
        queue[product] += [prices.get(product)] * max(stock or 0, 0)
    moves = [r for r in model.unique_by(model.load(base, "movimientos"), lambda r: r["id_movimiento"])
             if r["id_movimiento"] in verdicts and verdicts[r["id_movimiento"]][0] and r["cantidad"] > 0]
    moves.sort(key=lambda r: (r["ts"], r["id_movimiento"]))
    for r in moves:
        if r["tipo"] == "COMPRA":
            queue[r["id_producto"]] += [r["precio_unitario"]] * r["cantidad"]
    for r in moves:
        if r["tipo"] == "VENTA":
            product, start = r["id_producto"], taken[r["id_producto"]]
            taken[product] += r["cantidad"]
            units = queue[product][start:taken[product]]
            cost = None if len(units) < r["cantidad"] or None in units else sum(units, Decimal(0))
            amount = None if r["precio_unitario"] is None else r["precio_unitario"] * r["cantidad"]
            found[r["id_movimiento"]] = (product, r["cantidad"], amount, cost,
                                         None if amount is None or cost is None else amount - cost)
    return found


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_margins_equal_a_queue_of_units(spark, data):
    base = data_dir(data)
    rows = jobs.fifo_sales_margin(spark, base).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows) and found == plain_margins(base)
    assert data != "odd" or {r[3] is None for r in found.values()} == {True, False}


def test_splitting_a_purchase_changes_no_margin(spark):
    when = datetime(2025, 1, 1)
    stock = spark.createDataFrame([(1, 1, 3, when)], SCHEMAS["inventario_bodega"])
    products = spark.createDataFrame([(1, "a", 1, Decimal(2), Decimal(9), 0, "ACTIVO")], SCHEMAS["productos"])

    def moves(*rows):
        return spark.createDataFrame([(i, when, kind, 1, 1, None, units, Decimal(price), None, None, None, None)
                                      for i, kind, units, price in rows], SCHEMAS["movimientos"])

    sales = [(5, "VENTA", 4, 10), (6, "VENTA", 5, 10), (7, "VENTA", 1, 10)]
    whole = margins.fifo_sales_margin(stock, moves((1, "COMPRA", 6, 5), *sales), products).orderBy("id_movimiento").collect()
    parts = margins.fifo_sales_margin(stock, moves((1, "COMPRA", 2, 5), (2, "COMPRA", 4, 5), *sales), products)
    # Three units of opening stock at 2, then six at 5; the tenth unit is not there to be sold.
    assert [(r.costo, r.margen) for r in whole] == [(11, 29), (25, 25)]
    assert parts.orderBy("id_movimiento").collect() == whole


def test_running_totals_over_one_large_group(spark):
    rows = spark.range(3000).select((F.col("id") % 3 == 0).cast("int").alias("grupo"), "id",
                                    F.when(F.col("id") % 7 != 0, F.col("id") % 11).alias("valor")).repartition(7)
    rows = rows.withColumn("grupo", F.when(F.col("grupo") == 1, 1))  # Two thirds of the rows have no key.
    sums = {r.id: r.suma for r in running_sums(rows, ["grupo"], ["id"], {"suma": "valor"}).collect()}
    best = {r.id: r.mayor for r in running_maxima(rows, [], ["id"], {"mayor": "valor"}).collect()}
    total, most = {True: 0, False: 0}, None
    for i in range(3000):
        value = i % 11 if i % 7 else None
        total[i % 3 == 0] += value or 0
        most = value if most is None else max(most, value or 0)
        assert (sums[i], best[i]) == (total[i % 3 == 0], most)


def test_pairs_of_a_very_large_sale(spark, monkeypatch):
    monkeypatch.setattr(assortment, "BASKET_BLOCK", 7)
    t = Tables(spark, data_dir("sf0.001"))
    lines = t.detalle_ventas.unionByName(spark.range(60).join(t.ventas.where("estado = 'COMPLETADA' AND fecha_venta IS NOT NULL")
                                                              .select("id_venta").orderBy("id_venta").limit(2)).select(
        (F.lit(10**9) + F.col("id_venta") * 100 + F.col("id")).alias("id_detalle_venta"), "id_venta",
        (F.col("id") + 1).alias("id_producto"), F.lit(1).cast("bigint").alias("id_bodega"), F.lit(1).cast("bigint").alias("cantidad"),
        F.lit(1).cast("decimal(10,2)").alias("precio_unitario"), F.lit(1).cast("decimal(12,2)").alias("subtotal")))
    split = sorted(map(tuple, assortment.products_bought_together(t.ventas, lines).collect()))
    monkeypatch.setattr(assortment, "BASKET_BLOCK", 500)
    assert split == sorted(map(tuple, assortment.products_bought_together(t.ventas, lines).collect())) and len(split) >= 1770


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_transfers_leave_no_origin_short(spark, data):
    t = Tables(spark, data_dir(data))
    plan = jobs.plan_stock_transfers(spark, data_dir(data)).collect()
    assert plan
    sold = {(r.id_producto, r.id_bodega): r.n for r in supply._recent_lines(t.ventas, t.detalle_ventas, supply.DEFAULT_AS_OF)
            .groupBy("id_producto", "id_bodega").agg(F.sum("cantidad").alias("n")).collect()}
    active = {r["id_producto"] for r in model.load(data_dir(data), "productos") if r["estado"] == "ACTIVO"}
    stock = {slot: s for slot, (s, _) in model.opening(data_dir(data)).items() if slot[0] in active}
    known = {slot: s for slot, s in (stock | {s: 0 for s in sold if s not in stock and s[0] in active}).items() if s is not None}
    daily = {slot: max(sold.get(slot, 0), 0) / supply.DEMAND_DAYS for slot in known}
    spare, need = defaultdict(int), defaultdict(int)
    for slot, units in known.items():
        spare[slot[0]] += max(0, units - -int(-daily[slot] * 60 // 1))
        need[slot[0]] += max(0, -int(-daily[slot] * 30 // 1) - units)
    out, into, per_product = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in plan:
        out[r.id_producto, r.id_bodega_origen] += r.cantidad
        into[r.id_producto, r.id_bodega_destino] += r.cantidad
        per_product[r.id_producto] += r.cantidad
    assert all(known[slot] - units >= daily[slot] * 60 for slot, units in out.items())
    assert all(known[slot] + units < daily[slot] * 30 + 1 for slot, units in into.items())
    assert per_product == {p: min(spare[p], need[p]) for p in {product for product, _ in known} if min(spare[p], need[p])}


def test_transfers_fill_negative_balances_of_warehouses_without_sales(spark):
    products = spark.createDataFrame([(1, "ACTIVO")], "id_producto long, estado string")
    stock = spark.createDataFrame([(1, 1, 40), (1, 2, -5), (1, 3, 0)], "id_producto long, id_bodega long, stock_actual long").withColumn(
        "ultima_actualizacion", F.lit(None).cast("timestamp_ntz"))
    sold = supply.DEFAULT_AS_OF - timedelta(days=1)
    sales = spark.createDataFrame([(1, sold, "COMPLETADA")], "id_venta long, fecha_venta timestamp_ntz, estado string")
    lines = spark.createDataFrame([(1, 1, 1, 3, supply.DEMAND_DAYS)],
                                  "id_detalle_venta long, id_venta long, id_producto long, id_bodega long, cantidad long")
    lines = lines.select("*", *[F.lit(1).cast("decimal(12,2)").alias(c) for c in ("precio_unitario", "subtotal")])
    plan = supply.plan_stock_transfers(products, stock, sales, lines).orderBy("id_bodega_destino").collect()
    assert [(r.id_bodega_origen, r.id_bodega_destino, r.cantidad, r.dias_hasta_agotarse) for r in plan] == [(1, 2, 5, None), (1, 3, 30, 0.0)]


def test_orders_prevent_shortages_in_the_weeks_held_out(spark):
    base, as_of = data_dir("sf0.01"), datetime(2026, 5, 1)
    t = Tables(spark, base)
    orders = {r.id_producto: r for r in jobs.plan_purchase_orders(spark, base, as_of).collect()}
    assert orders and all(r.cantidad > 0 and r.fecha_pedido >= as_of.date() for r in orders.values())
    stock = defaultdict(int)
    for (product, _), (units, _) in model.opening(base).items():
        stock[product] += units or 0
    later = t.ventas.where((F.col("fecha_venta") >= F.lit(as_of)) & (F.col("fecha_venta") < F.lit(datetime(2026, 8, 1))))
    sales = supply.counted_lines(later, t.detalle_ventas, ("fecha_venta",)).orderBy("fecha_venta").collect()

    def lost(with_orders):
        left, short, arrived = dict(stock), 0, set()
        for r in sales:
            order = orders.get(r.id_producto)
            if with_orders and order and r.id_producto not in arrived:
                if (r.fecha_venta.date() - order.fecha_pedido).days >= order.plazo_dias:
                    left[r.id_producto] = left.get(r.id_producto, 0) + order.cantidad
                    arrived.add(r.id_producto)
            served = max(min(left.get(r.id_producto, 0), r.cantidad), 0)
            left[r.id_producto] = left.get(r.id_producto, 0) - served
            short += r.cantidad - served
        return short

    assert lost(True) < lost(False)
