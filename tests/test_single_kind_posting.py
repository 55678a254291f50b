"""Each job that posts one kind of request writes everything it says, all together."""

import pytest
import sequential_model as model
from compare import data_dir

from stockflow.plans import jobs, storage
from stockflow.plans.stock_posting import PostingBook, publish_tables

BASE = data_dir("odd")


def run(spark, tmp_path, job):
    result = job(spark, BASE, output=str(tmp_path)).collect()
    book = PostingBook(spark, str(tmp_path))
    names = storage.list_names(spark, f"{tmp_path}/runs/run=1")
    written = {name: book.output(name).collect() for name in names}
    assert book.report()["counts"] == {name: len(rows) for name, rows in written.items()}
    return result, written


def stock_of(rows):
    return {(r.id_producto, r.id_bodega): r.stock_actual for r in rows}


@pytest.mark.parametrize("job, kinds", [
    (jobs.replay_movements, model.MOVE_TYPES), (jobs.post_sales, ("VENTA",)), (jobs.transfer_stock, ("TRANSFERENCIA",))])
def test_ordered_postings_write_stock_rejections_and_audit(spark, tmp_path, job, kinds):
    result, written = run(spark, tmp_path, job)
    verdicts, stock, audit, _ = model.run(BASE, types=kinds)
    assert {r.id_movimiento: r.aceptado for r in result} == {i: v[0] for i, v in verdicts.items()}
    assert stock_of(written["inventario"]) == {slot: units for slot, (units, _) in stock.items()}
    assert {(r.id_movimiento, r.codigo_error) for r in written["rechazadas"]} == {(i, v[1]) for i, v in verdicts.items() if not v[0]}
    assert sorted((r.id, r.paso, r.id_producto, r.id_bodega, r.stock_anterior, r.stock_nuevo) for r in written["auditoria"]) == sorted(audit)


def test_sales_get_headers_and_lines(spark, tmp_path):
    result, written = run(spark, tmp_path, jobs.post_sales)
    accepted = {r.id_venta: r for r in result if r.aceptado}
    requests = {r["id_movimiento"]: r for r in model.load(BASE, "movimientos")}
    old = {r["id_detalle_venta"] for r in model.load(BASE, "detalle_ventas")}
    headers = {r.id_venta: r for r in written["ventas"]}
    assert headers.keys() == accepted.keys() == {r.id_venta for r in written["detalle_ventas"]}
    assert not old & {r.id_detalle_venta for r in written["detalle_ventas"]}
    for line in written["detalle_ventas"]:
        request, header = requests[accepted[line.id_venta].id_movimiento], headers[line.id_venta]
        assert (line.id_producto, line.cantidad, line.subtotal) == (request["id_producto"], request["cantidad"], header.total)
        assert (header.id_cliente, header.fecha_venta, header.estado) == (request["id_cliente"], request["ts"], "COMPLETADA")


def changes(after):
    before = {slot: units for slot, (units, _) in model.opening(BASE).items()}
    return {(*slot, before[slot], units) for slot, units in after.items()
            if before.get(slot) is not None and units is not None and before[slot] != units}


def test_purchases_write_headers_lines_stock_and_changes(spark, tmp_path):
    result, written = run(spark, tmp_path, jobs.post_purchases)
    _, stock, _, _ = model.run(BASE, types=("COMPRA",))
    assert stock_of(written["inventario"]) == {slot: units for slot, (units, _) in stock.items()}
    assert {r.id_compra for r in written["compras"]} == {r.id_compra for r in result} == {r.id_compra for r in written["detalle_compras"]}
    found = {(r.id_producto, r.id_bodega, r.stock_anterior, r.stock_nuevo) for r in written["auditoria"]}
    assert found == changes(stock_of(written["inventario"]))


def test_cancellations_and_counts_write_states_and_changes(spark, tmp_path):
    _, written = run(spark, tmp_path / "cancel", jobs.cancel_sales)
    named = {r["id_venta"] for r in model.load(BASE, "anulaciones")}
    want = {r["id_venta"]: "ANULADA" if r["id_venta"] in named else r["estado"] for r in model.load(BASE, "ventas")}
    assert {r.id_venta: r.estado for r in written["ventas"]} == want
    for rows in (written, run(spark, tmp_path / "count", jobs.adjust_stock)[1]):
        found = {(r.id_producto, r.id_bodega, r.stock_anterior, r.stock_nuevo) for r in rows["auditoria"]}
        assert found and found == changes(stock_of(rows["inventario"]))


def test_a_stop_between_two_tables_shows_neither(spark, tmp_path):
    book = PostingBook(spark, str(tmp_path))
    publish_tables(book, {"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(5).selectExpr("raise_error('stopped')")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(book, {"a": spark.range(9), "b": broken})
    assert (book.current_run(), book.output("a").count(), book.output("b").count()) == (1, 3, 4)
    assert publish_tables(book, {"a": spark.range(9), "b": spark.range(1)}) == 3
    assert (book.output("a").count(), book.report()["counts"]["b"]) == (9, 1)


def test_merged_customers_keep_every_sale(spark, tmp_path):
    result, written = run(spark, tmp_path, jobs.merge_duplicate_customers)
    principal = {r.id_cliente: r.id_principal for r in result}
    assert {r.id_cliente for r in written["clientes"]} == set(principal.values())
    want = {r["id_venta"]: principal.get(r["id_cliente"], r["id_cliente"]) for r in model.load(BASE, "ventas")}
    assert {r.id_venta: r.id_cliente for r in written["ventas"]} == want
