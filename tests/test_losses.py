"""Lost sales, shrinkage, receipts and control totals against plain Python over the same requests."""

from collections import defaultdict

import pytest
import sequential_model as model
from compare import data_dir
from pyspark.sql import functions as F

from stockflow.functions.running import running_sums
from stockflow.operators import ledger, losses, margins
from stockflow.plans import jobs
from stockflow.plans.stock_posting import PostingBook
from stockflow.sources.tables import Tables

DATA = ["odd", "sf0.001"]


def accepted_moves(base):
    """``(request, verdict)`` of all valid requests in time order."""
    verdicts, *_ = model.run(base)
    moves = [r for r in model.unique_by(model.load(base, "movimientos"), lambda r: r["id_movimiento"]) if r["id_movimiento"] in verdicts]
    return [(r, verdicts[r["id_movimiento"]]) for r in sorted(moves, key=lambda r: (r["ts"], r["id_movimiento"]))]


@pytest.mark.parametrize("data", DATA)
def test_lost_sales_name_the_fullest_warehouse_of_that_moment(spark, data):
    base = data_dir(data)
    stock = defaultdict(dict)
    for (product, warehouse), (units, _) in model.opening(base).items():
        stock[product][warehouse] = units
    want = {}
    for r, (accepted, _, before, after, _, target) in accepted_moves(base):
        own = stock[r["id_producto"]]
        if accepted:
            if r["tipo"] == "COMPRA" or r["id_bodega"] in own:
                own[r["id_bodega"]] = after
            if r["tipo"] == "TRANSFERENCIA":
                own[r["id_bodega_destino"]] = target
        elif r["tipo"] == "VENTA":
            able = [(-units, w) for w, units in own.items() if w != r["id_bodega"] and units is not None and units >= r["cantidad"]]
            units, other = min(able, default=(None, None))
            price = r["precio_unitario"]
            want[r["id_movimiento"]] = (r["id_producto"], r["id_bodega"], r["cantidad"], r["cantidad"] - (before or 0),
                                        None if price is None else price * r["cantidad"], other, None if units is None else -units)
    rows = jobs.lost_sales(spark, base).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("data", DATA)
def test_shrinkage_is_what_movements_do_not_explain(spark, data):
    base = data_dir(data)
    cost = {r["id_producto"]: r["precio_compra"] for r in model.load(base, "productos")}
    moves = defaultdict(list)
    for r, verdict in accepted_moves(base):
        if verdict[0]:
            moves[r["id_producto"], r["id_bodega"]].append((r["ts"], r["cantidad"] if r["tipo"] == "COMPRA" else -r["cantidad"]))
            if r["tipo"] == "TRANSFERENCIA":
                moves[r["id_producto"], r["id_bodega_destino"]].append((r["ts"], r["cantidad"]))
    counts = defaultdict(dict)
    for c in sorted(model.load(base, "conteos_stock"), key=lambda c: c["id_conteo"]):
        if c["stock_contado"] is not None:
            counts[c["id_producto"], c["id_bodega"]][c["ts"]] = c
    want = {}
    for slot, own in counts.items():
        times = sorted(own)
        for start, end in zip(times, times[1:]):
            moved = sum(units for ts, units in moves[slot] if start < ts <= end)
            expected, found = own[start]["stock_contado"] + moved, own[end]["stock_contado"]
            price = cost.get(slot[0])
            want[own[end]["id_conteo"]] = (*slot, start, end, moved, expected, found, found - expected,
                                           None if price is None else (found - expected) * price)
    rows = jobs.count_shrinkage(spark, base).collect()
    assert want and {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("data", DATA)
def test_every_receipt_is_a_delivery_or_set_aside(spark, tmp_path, data):
    rows = jobs.reconcile_receipts(spark, data_dir(data), str(tmp_path)).collect()
    aside = PostingBook(spark, str(tmp_path)).output("cuarentena").collect()
    receipts = model.load(data_dir(data), "recepciones")
    requests = {r.id_movimiento for r in rows}
    assert sum(r.entregas for r in rows) + len(aside) == len(receipts)
    assert {r.id_recepcion for r in aside if r.motivo == "SIN_PEDIDO"} == {
        r["id_recepcion"] for r in receipts if r["id_movimiento"] not in requests}


@pytest.mark.parametrize("data", DATA)
def test_control_totals_account_for_every_request(spark, tmp_path, data):
    base = data_dir(data)
    totals = {r.tabla: (r.filas, r.unidades) for r in jobs.posting_control_totals(spark, base, str(tmp_path)).collect()}
    requests = model.unique_by(model.load(base, "movimientos"), lambda r: r["id_movimiento"])
    verdicts, stock, *_ = model.run(base, with_cancellations=True, with_counts=True)
    groups = defaultdict(list)
    for r in requests:
        verdict = verdicts.get(r["id_movimiento"])
        name = "cuarentena" if verdict is None else "rechazadas" if not verdict[0] else r["tipo"]
        groups[name].append(r["cantidad"] or 0)
    for table, name in {"detalle_compras": "COMPRA", "detalle_ventas": "VENTA", "rechazadas": "rechazadas", "cuarentena": "cuarentena"}.items():
        assert totals[table] == (len(groups[name]), sum(groups[name]))
    assert totals["inventario_bodega"] == (len(stock), sum(units or 0 for units, _ in stock.values()))
    lines = defaultdict(int)
    for line in model.unique_by(model.load(base, "detalle_ventas"), lambda r: r["id_detalle_venta"]):
        lines[line["id_venta"]] += line["cantidad"]
    named = {a["id_venta"] for a in model.load(base, "anulaciones")} & {v["id_venta"] for v in model.load(base, "ventas")}
    assert totals["ventas_anuladas"] == (len(named), sum(lines[sale] for sale in named))
    trail = PostingBook(spark, str(tmp_path)).output("auditoria").agg(F.count("*"), F.sum(F.expr("stock_nuevo - stock_anterior"))).first()
    assert totals["auditoria_inventario"] == tuple(trail) and len(totals) == 7


@pytest.mark.parametrize("module, job", [(losses, jobs.count_shrinkage), (margins, jobs.fifo_sales_margin)])
def test_the_replay_is_written_before_its_moves_are_put_in_order(spark, monkeypatch, module, job):
    plans = []
    monkeypatch.setattr(module, "running_sums", lambda df, *how: plans.append(df._jdf.queryExecution().toString()) or running_sums(df, *how))
    job(spark, data_dir("odd"))
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_alternatives_are_the_same_when_a_product_is_folded_in_chunks(spark):
    t = Tables(spark, data_dir("odd"))
    opening, requests = ledger.opening_events(t.inventario_bodega), ledger.movement_events(ledger.valid_requests(t.movimientos))

    def named(**options):
        found = ledger.replay(opening, requests, alternatives=True, **options).where("saldo_alternativo IS NOT NULL")
        return sorted(tuple(r) for r in found.select("id_evento", "id_bodega_alternativa", "saldo_alternativo").collect())

    whole = named()
    assert whole and named(partitions=12) == whole
