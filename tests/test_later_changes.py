"""Reports on what changed after a sale: its product's category, or its own state."""

from collections import defaultdict
from decimal import Decimal

import pytest
import sequential_model as model
from compare import data_dir
from stockflow.plans import jobs


def counted_lines(base, cancelled=frozenset()):
    """``(sale, line, amount)`` of the lines that count."""
    sales = {v["id_venta"]: v for v in model.load(base, "ventas")
             if v["fecha_venta"] and v["estado"] not in (None, "ANULADA") and v["id_venta"] not in cancelled}
    for line in model.unique_by(model.load(base, "detalle_ventas"), lambda r: r["id_detalle_venta"]):
        if line["id_venta"] in sales:
            amount = line["subtotal"] if line["subtotal"] is not None else line["cantidad"] * line["precio_unitario"]
            yield sales[line["id_venta"]], line, amount


def test_drift_is_the_revenue_of_cancelled_sales(spark):
    base = data_dir("odd")
    active = {p["id_producto"] for p in model.load(base, "productos") if p["estado"] == "ACTIVO"}
    customers = {c["id_cliente"] for c in model.load(base, "clientes")}
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for place, cancelled in ((0, frozenset()), (2, {a["id_venta"] for a in model.load(base, "anulaciones")})):
        for sale, line, amount in counted_lines(base, cancelled):
            if line["id_producto"] in active and sale["id_cliente"] in customers:
                month = want[sale["fecha_venta"].year, sale["fecha_venta"].month]
                month[place] += 1
                month[place + 1] += amount
    rows = jobs.warehouse_drift(spark, base).collect()
    assert {(r.anio, r.mes): [r.hechos, r.importe, r.hechos_vigentes, r.importe_vigente] for r in rows} == want
    assert all(r.diferencia == r.importe - r.importe_vigente for r in rows) and any(r.diferencia for r in rows)


class Stopped(Exception):
    """Ends a correction midway."""
