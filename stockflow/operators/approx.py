"""Approximate aggregates and sampling.

All of these are one-pass, mergeable aggregates (HyperLogLog, quantile
sketches) or row-local decisions (hash-based sampling), so they scale with the
cluster and never gather a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.sales import counted_sales, sale_lines
from stockflow.operators.ledger import distinct_requests
from stockflow.sources.tables import distinct_rows

# HyperLogLog relative standard deviation: 1%, so a 5% error is five deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog, 1% deviation)."""
    with_lines = sale_lines(detalle_ventas).select("id_venta").distinct()
    headers = counted_sales(ventas).join(with_lines, "id_venta", "left_semi")
    return (headers.groupBy(F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes"))
            .agg(F.approx_count_distinct("id_cliente", DISTINCT_RSD).alias("clientes_aprox")))


APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = """
SELECT CAST(year(v.fecha_venta) AS INTEGER) AS anio, CAST(month(v.fecha_venta) AS INTEGER) AS mes,
       CAST(COUNT(DISTINCT v.id_cliente) AS BIGINT) AS clientes
FROM ventas v
WHERE v.fecha_venta IS NOT NULL AND v.estado IS NOT NULL AND v.estado <> 'ANULADA'
  AND v.id_venta IN (SELECT id_venta FROM detalle_ventas)
GROUP BY 1, 2
"""


def approx_line_amount_quantiles(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per warehouse."""
    headers = counted_sales(ventas).select("id_venta")
    lines = sale_lines(detalle_ventas).select("id_venta", "id_bodega", "importe").join(headers, "id_venta")
    q = F.percentile_approx("importe", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lines.groupBy("id_bodega")
            .agg(F.count(F.lit(1)).alias("lineas"), q.alias("_q"))
            .select("id_bodega", "lineas",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_hot_products(movimientos: DataFrame, share: float = 0.01) -> DataFrame:
    """Products named by at least ``share`` of all distinct movement requests.

    Counts are exact: partial aggregation collapses the requests of a product
    before the shuffle, so even a product with a third of all rows costs one
    row per task.  Requests with no product are left out of the population.
    """
    reqs = (distinct_requests(movimientos.select("id_movimiento", "id_producto"))
            .filter(F.col("id_producto").isNotNull()))
    per_product = reqs.groupBy("id_producto").agg(F.count(F.lit(1)).alias("filas_aprox"))
    total = reqs.agg(F.count(F.lit(1)).alias("_n"))
    threshold = total.select((F.col("_n") * F.lit(share)).alias("_min"))
    # ``threshold`` is one row (a global aggregate): its broadcast size is fixed.
    return (per_product.join(F.broadcast(threshold), F.col("filas_aprox") >= F.col("_min"))
            .select("id_producto", "filas_aprox"))


APPROX_HOT_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT id_movimiento, id_producto FROM movimientos WHERE id_producto IS NOT NULL),
c AS (SELECT id_producto, COUNT(*) AS n FROM r GROUP BY id_producto)
SELECT id_producto, CAST(n AS BIGINT) AS filas_aprox FROM c
WHERE n >= 0.01 * (SELECT COUNT(*) FROM r)
"""


def cycle_count_sample(inventario: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Bernoulli sample of stock slots: each slot is drawn with probability ``fraction``.

    The draw hashes the slot key with the seed, so the same input and seed give
    the same sample however the data is partitioned, and no row's chance
    depends on its values.
    """
    rows = distinct_rows(inventario, "inventario_bodega")
    u = F.xxhash64("id_producto", "id_bodega", F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(
        float(1 << 53))
    return rows.filter(u < F.lit(float(fraction))).select(
        "id_producto", "id_bodega", "stock_actual", "ultima_actualizacion")
