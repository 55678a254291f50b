"""Planning analytics checked against brute-force versions over plain Python rows."""

import datetime as dt
import math

import numpy as np
import pytest

from compare import data_dir, duck_connection
from stockflow.operators import analytics
from stockflow.sources.tables import Tables

AS_OF = dt.datetime(2026, 9, 1)
COUNTED = """
SELECT l.id_producto, l.id_bodega, l.cantidad, v.id_cliente, v.fecha_venta, v.id_venta,
       COALESCE(l.subtotal, CAST(l.cantidad * l.precio_unitario AS DECIMAL(12,2))) AS importe
FROM (SELECT DISTINCT * FROM detalle_ventas) l JOIN ventas v USING (id_venta)
WHERE v.fecha_venta IS NOT NULL AND v.estado IS NOT NULL AND v.estado <> 'ANULADA'
"""


def exact_quantile(values, q):
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_forecast_equals_level_of_zero_filled_weeks(spark, base):
    con = duck_connection(base)
    products = {r[0] for r in con.execute("SELECT id_producto FROM productos").fetchall()}
    this_week = dt.date(2026, 8, 31)
    start = this_week - dt.timedelta(weeks=12)
    series = {}
    for p, w, q, _, ts, _, _ in con.execute(COUNTED).fetchall():
        week = ts.date() - dt.timedelta(days=ts.weekday())
        if p in products and week < this_week:
            y = series.setdefault((p, w), np.zeros(12))
            if week >= start:
                y[(week - start).days // 7] += q
    t = Tables(spark, base)
    got = {(r["id_producto"], r["id_bodega"], r["horizonte"]): r["unidades_previstas"]
           for r in analytics.forecast_product_demand(t.ventas, t.detalle_ventas, t.productos).collect()}
    assert {(p, w) for p, w, _ in got} == set(series)
    x = np.arange(12)
    for (p, w), y in series.items():
        for h in range(1, 5):
            assert got[(p, w, h)] == pytest.approx(y.mean(), abs=1e-6)
    trend = {(r["id_producto"], r["id_bodega"]): r["tendencia_semanal"] for r in
             analytics.forecast_product_demand(t.ventas, t.detalle_ventas, t.productos).collect()}
    for (p, w), y in series.items():
        assert trend[(p, w)] == pytest.approx(np.polyfit(x, y, 1)[0], abs=1e-6)


def test_forecast_beats_zero_on_held_out_weeks(spark, base):
    """Squared error on the four weeks after a past cutoff, against forecasting nothing."""
    t = Tables(spark, base)
    cutoff = dt.datetime(2026, 6, 1)
    forecast = analytics.forecast_product_demand(t.ventas, t.detalle_ventas, t.productos, as_of=cutoff)
    con = duck_connection(base)
    actual = {}
    for p, w, q, _, ts, _, _ in con.execute(COUNTED).fetchall():
        week = ts.date() - dt.timedelta(days=ts.weekday())
        h = (week - dt.date(2026, 6, 1)).days // 7 + 1
        if 1 <= h <= 4:
            actual[(p, w, h)] = actual.get((p, w, h), 0) + q
    rows = forecast.collect()
    err_model = sum((r["unidades_previstas"] - actual.get((r["id_producto"], r["id_bodega"], r["horizonte"]), 0)) ** 2
                    for r in rows)
    err_zero = sum(actual.get((r["id_producto"], r["id_bodega"], r["horizonte"]), 0) ** 2 for r in rows)
    assert err_model < err_zero


def test_segments_follow_quintile_rules(spark, base):
    con = duck_connection(base)
    customers = [r[0] for r in con.execute("SELECT id_cliente FROM clientes").fetchall()]
    per = {}
    for _, _, _, c, ts, sale, amount in con.execute(COUNTED).fetchall():
        if ts < AS_OF:
            d = per.setdefault(c, {"last": ts, "sales": set(), "value": 0})
            d["last"] = max(d["last"], ts)
            d["sales"].add(sale)
            d["value"] += amount
    buyers = {c: d for c, d in per.items() if c in set(customers)}
    rec = {c: (AS_OF.date() - d["last"].date()).days for c, d in buyers.items()}
    freq = {c: len(d["sales"]) for c, d in buyers.items()}
    val = {c: float(d["value"]) for c, d in buyers.items()}
    cuts = {k: [exact_quantile(list(m.values()), q) for q in (0.2, 0.4, 0.6, 0.8)]
            for k, m in (("r", rec), ("f", freq), ("m", val))}

    def score(x, c):
        return next((i + 1 for i in range(4) if x <= c[i]), 5)

    t = Tables(spark, base)
    got = {r["id_cliente"]: r for r in
           analytics.customer_segments(t.clientes, t.ventas, t.detalle_ventas).collect()}
    assert set(got) == set(customers)
    for c in customers:
        r = got[c]
        if c not in buyers:
            assert r["segmento"] == "SIN_COMPRAS" and r["frecuencia"] == 0
            continue
        assert (r["puntaje_r"], r["puntaje_f"], r["puntaje_m"]) == (
            6 - score(rec[c], cuts["r"]), score(freq[c], cuts["f"]), score(val[c], cuts["m"]))


def test_stockout_risk_matches_normal_model(spark, base):
    con = duck_connection(base)
    daily = {}
    rows = con.execute("""
        SELECT id_producto, id_bodega, CAST(ts AS DATE), SUM(cantidad) FROM (SELECT DISTINCT * FROM movimientos)
        WHERE tipo IN ('VENTA', 'TRANSFERENCIA') AND id_producto IS NOT NULL AND cantidad IS NOT NULL
          AND (tipo <> 'TRANSFERENCIA' OR id_bodega_destino <> id_bodega)
          AND ts >= TIMESTAMP '2026-06-03' AND ts < TIMESTAMP '2026-09-01'
        GROUP BY 1, 2, 3""").fetchall()
    for p, w, _, q in rows:
        daily.setdefault((p, w), []).append(float(q))
    t = Tables(spark, base)
    for r in analytics.stockout_risk_scores(t.inventario_bodega, t.movimientos, t.productos).collect():
        qs = daily.get((r["id_producto"], r["id_bodega"]), [])
        mean = sum(qs) / 90
        var = max(0.0, sum(q * q for q in qs) / 90 - mean * mean)
        stock = r["stock_actual"]
        if stock is None:
            assert r["prob_quiebre"] is None
            continue
        if stock <= 0:
            expected = 1.0
        elif var == 0:
            expected = 1.0 if 14 * mean > stock else 0.0
        else:
            z = (stock - 14 * mean) / math.sqrt(14 * var)
            expected = 1 - 0.5 * (1 + math.erf(z / math.sqrt(2)))
        assert r["prob_quiebre"] == pytest.approx(expected, abs=2e-4)
        assert r["demanda_diaria"] == pytest.approx(mean)
