"""The whole posting job: published outputs against the sequential model, repeat runs
and a stop midway."""

import tempfile

import pytest

import sequential_model as model
from compare import data_dir
from stockflow.plans import stock_posting
from stockflow.sources.tables import Tables


def _run(spark, t, path, on_step=None):
    return stock_posting.run_posting(spark, t.inventario_bodega, t.movimientos, t.anulaciones,
                                     t.conteos_stock, t.compras, t.detalle_compras, t.ventas,
                                     t.detalle_ventas, path, on_step=on_step)


def _snapshot(book, run=None):
    return {(r["id_producto"], r["id_bodega"]): [r["stock_actual"], r["ultima_actualizacion"]]
            for r in book.output("inventario", run).collect()}


class Stop(Exception):
    pass


def test_posting_publishes_model_results_once(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    path = tempfile.mkdtemp(prefix="posting-")
    book = stock_posting.PostingBook(spark, path)

    def stop(step):
        if step == "auditoria":
            raise Stop(step)

    with pytest.raises(Stop):
        _run(spark, t, path, on_step=stop)
    assert book.current_run() is None

    counts = _run(spark, t, path)
    verdicts, stock, audit, _ = model.run(base, with_cancellations=True, with_counts=True)
    assert _snapshot(book) == stock
    rejected = {r["id_movimiento"]: r["codigo_error"] for r in book.output("rechazadas").collect()}
    assert rejected == {i: v[1] for i, v in verdicts.items() if not v[0]}
    moves = {r["id_movimiento"]: r for r in model.load(base, "movimientos")}
    sold = sorted(i for i, v in verdicts.items() if v[0] and moves[i]["tipo"] == "VENTA")
    bought = sorted(i for i, v in verdicts.items() if moves[i]["tipo"] == "COMPRA")
    assert counts["ventas"] == counts["detalle_ventas"] == len(sold)
    assert counts["compras"] == counts["detalle_compras"] == len(bought)
    new_sales = book.output("ventas").select("id_venta").collect()
    existing = {r["id_venta"] for r in t.ventas.select("id_venta").collect()}
    assert len({r[0] for r in new_sales}) == len(sold) and not existing & {r[0] for r in new_sales}
    movement_audit = sorted((r["id"], r["paso"], r["id_producto"], r["id_bodega"], r["stock_anterior"],
                             r["stock_nuevo"])
                            for r in book.output("auditoria").filter("clase = 'MOVIMIENTO'").collect())
    assert movement_audit == sorted(audit)

    # A repeated run finds every request processed: nothing changes.
    again = _run(spark, t, path)
    assert again["aplicadas"] == 0 and again["rechazadas"] == 0 and again["ventas"] == 0
    assert _snapshot(book) == stock


@pytest.mark.parametrize("kind", ["COMPRA", "VENTA", "TRANSFERENCIA"])
def test_posting_one_kind_of_request(spark, kind):
    base = data_dir("odd")
    t = Tables(spark, base)
    path = tempfile.mkdtemp(prefix="posting-one-kind-")
    counts = stock_posting.run_posting(
        spark, t.inventario_bodega, t.movimientos, t.anulaciones, t.conteos_stock, t.compras,
        t.detalle_compras, t.ventas, t.detalle_ventas, path, movement_types=[kind],
        with_cancellations=False, with_counts=False)
    verdicts, stock, audit, _ = model.run(base, types=[kind])
    book = stock_posting.PostingBook(spark, path)
    assert _snapshot(book) == stock
    assert counts["ventas_anuladas"] == 0
    got_audit = sorted((r["id"], r["paso"], r["id_producto"], r["id_bodega"], r["stock_anterior"],
                        r["stock_nuevo"]) for r in book.output("auditoria").collect())
    assert got_audit == sorted(audit)


@pytest.mark.parametrize("cancellations, counts", [(True, False), (False, True)])
def test_posting_only_cancellations_or_counts(spark, cancellations, counts):
    base = data_dir("odd")
    t = Tables(spark, base)
    path = tempfile.mkdtemp(prefix="posting-no-moves-")
    out = stock_posting.run_posting(
        spark, t.inventario_bodega, t.movimientos, t.anulaciones, t.conteos_stock, t.compras,
        t.detalle_compras, t.ventas, t.detalle_ventas, path, movement_types=[],
        with_cancellations=cancellations, with_counts=counts)
    _, stock, _, _ = model.run(base, types=[], with_cancellations=cancellations, with_counts=counts)
    assert _snapshot(stock_posting.PostingBook(spark, path)) == stock
    assert out["compras"] == out["ventas"] == out["rechazadas"] == 0
    assert (out["ventas_anuladas"] > 0) == cancellations


def test_a_later_run_cancels_a_sale_that_an_earlier_run_posted(spark):
    """Made-up sale of four units from the first slot that has enough."""
    t = Tables(spark, data_dir("odd"))
    slot = (t.inventario_bodega.where("stock_actual > 10").orderBy("id_producto", "id_bodega")
            .select("id_producto", "id_bodega", "stock_actual").first())
    values = {"id_movimiento": 1, "ts": "timestamp_ntz'2026-09-01 10:00:00'", "tipo": "'VENTA'", "id_producto": slot[0],
              "id_bodega": slot[1], "cantidad": 4, "precio_unitario": 5, "numero_factura": "'FV-TEST'"}
    sale = spark.range(1).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                                       for f in t.movimientos.schema])
    path = tempfile.mkdtemp(prefix="posting-cancel-")
    book = stock_posting.PostingBook(spark, path)

    def post(cancellations):
        stock_posting.run_posting(spark, t.inventario_bodega, sale, cancellations, t.conteos_stock, t.compras,
                                  t.detalle_compras, t.ventas, t.detalle_ventas, path, with_counts=False)
        return _snapshot(book)[slot[0], slot[1]][0]

    assert post(t.anulaciones.limit(0)) == slot[2] - 4
    number = book.output("ventas").first()["id_venta"]
    cancel = spark.range(1).selectExpr("1L AS id_anulacion", f"{number}L AS id_venta",
                                       f"CAST('2026-09-02' AS {t.anulaciones.schema['ts'].dataType.simpleString()}) AS ts")
    assert post(cancel) == slot[2]
    assert [r["id_venta"] for r in book.output("ventas_anuladas").collect()] == [number]
