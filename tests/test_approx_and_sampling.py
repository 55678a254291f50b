"""Approximate aggregates within their stated error; sampling reproducible and unbiased."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck_connection
from stockflow.operators import approx


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_distinct_customers_within_five_percent(spark, name):
    base = data_dir(name)
    ventas = spark.read.parquet(f"{base}/ventas.parquet")
    lines = spark.read.parquet(f"{base}/detalle_ventas.parquet")
    got = {(r["anio"], r["mes"]): r["clientes_aprox"]
           for r in approx.approx_distinct_customers_by_month(ventas, lines).collect()}
    exact = {(a, m): n for a, m, n in duck_connection(base).execute(
        approx.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    con = duck_connection(base)
    ventas = spark.read.parquet(f"{base}/ventas.parquet")
    lines = spark.read.parquet(f"{base}/detalle_ventas.parquet")
    rows = con.execute("""
        SELECT l.id_bodega, COALESCE(l.subtotal, CAST(l.cantidad * l.precio_unitario AS DECIMAL(12,2)))
        FROM (SELECT DISTINCT * FROM detalle_ventas) l JOIN ventas v USING (id_venta)
        WHERE v.fecha_venta IS NOT NULL AND v.estado IS NOT NULL AND v.estado <> 'ANULADA'""").fetchall()
    values = {}
    for wh, amount in rows:
        values.setdefault(wh, []).append(amount)
    for r in approx.approx_line_amount_quantiles(ventas, lines).collect():
        v = sorted(values[r["id_bodega"]])
        n = len(v)
        assert r["lineas"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ok = [j for j in range(1, n + 1) if v[j - 1] == r[col] and abs(j - target) <= 0.01 * n + 1]
            assert ok, (r["id_bodega"], col)


def test_sample_is_reproducible_and_sized(spark):
    base = data_dir("sf0.1")
    inv = spark.read.parquet(f"{base}/inventario_bodega.parquet")
    a = {tuple(r) for r in approx.cycle_count_sample(inv, 0.05, seed=7).collect()}
    b = {tuple(r) for r in approx.cycle_count_sample(inv.repartition(13), 0.05, seed=7).collect()}
    c = {tuple(r) for r in approx.cycle_count_sample(inv, 0.05, seed=8).collect()}
    assert a == b and a != c
    rows = pq.read_table(f"{base}/inventario_bodega.parquet").to_pylist()
    distinct = {(r["id_producto"], r["id_bodega"]) for r in rows}
    per_wh = {}
    for p, w in distinct:
        per_wh[w] = per_wh.get(w, 0) + 1
    drawn = {}
    for r in a:
        drawn[r[1]] = drawn.get(r[1], 0) + 1
    assert len(a) == len({(r[0], r[1]) for r in a})
    for w, n in per_wh.items():
        f = 0.05
        assert abs(drawn.get(w, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_hot_products_threshold(spark):
    base = data_dir("odd")
    moves = spark.read.parquet(f"{base}/movimientos.parquet")
    got = {r["id_producto"]: r["filas_aprox"] for r in approx.approx_hot_products(moves).collect()}
    reqs = moves.select("id_movimiento", "id_producto").distinct().filter(F.col("id_producto").isNotNull())
    n = reqs.count()
    counts = {r[0]: r[1] for r in reqs.groupBy("id_producto").count().collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert p not in got
