"""Pricing: price guard, price list, repricing and markdown of stale stock.

Price changes are computed as a proposal with a ``viola`` flag per product.
The write step refuses the whole change when any proposed price is at or
below cost, so a repricing is all-or-nothing, as a guarded database update
would be.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import (
    ERR_PRICE_NOT_ABOVE_COST,
    NO_CATEGORY,
    PRODUCT_ACTIVE,
    as_timestamp_literal,
    percent_factor,
)
from stockflow.sources.tables import distinct_rows

# Default reference time of the stale-stock rules, and the staleness window.
DEFAULT_AS_OF = datetime(2026, 9, 1, 0, 0, 0)
STALE_DAYS = 180
# Price factor of one markdown step (10% off).
MARKDOWN_FACTOR = "0.90"


class PriceViolation(Exception):
    """A price change would leave a product at or below its cost."""


def price_violations(productos: DataFrame) -> DataFrame:
    """Products whose selling price is not strictly above their cost."""
    return (
        productos.filter(F.col("precio_venta") <= F.col("precio_compra"))
        .select("id_producto", "precio_compra", "precio_venta",
                (F.col("precio_venta") - F.col("precio_compra")).cast("decimal(11,2)").alias("margen"),
                F.lit(ERR_PRICE_NOT_ABOVE_COST).cast("int").alias("codigo_error"))
    )


PRICE_VIOLATIONS_SQL = """
SELECT id_producto, precio_compra, precio_venta,
       CAST(precio_venta - precio_compra AS DECIMAL(11,2)) AS margen, -20003 AS codigo_error
FROM productos WHERE precio_venta <= precio_compra
"""


def category_names(categorias: DataFrame) -> DataFrame:
    """Category id to stored name.

    No broadcast hint: Spark broadcasts the side only when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at run time).
    """
    return categorias.select("id_categoria", F.col("nombre").alias("_cat_nombre"))


def category_or_default(name_col: str = "_cat_nombre"):
    return F.coalesce(F.col(name_col), F.lit(NO_CATEGORY))


def price_list(productos: DataFrame, categorias: DataFrame) -> DataFrame:
    """Cost, price and margin of every product with its category name."""
    return (
        productos.join(category_names(categorias), "id_categoria", "left")
        .select("id_producto", "nombre", category_or_default().alias("categoria"), "estado",
                "precio_compra", "precio_venta",
                (F.col("precio_venta") - F.col("precio_compra")).cast("decimal(11,2)").alias("margen"))
        .orderBy("id_producto")
    )


PRICE_LIST_SQL = """
SELECT p.id_producto, p.nombre, COALESCE(c.nombre, 'SIN CATEGORIA') AS categoria, p.estado,
       p.precio_compra, p.precio_venta, CAST(p.precio_venta - p.precio_compra AS DECIMAL(11,2)) AS margen
FROM productos p LEFT JOIN categorias c ON c.id_categoria = p.id_categoria
ORDER BY p.id_producto
"""


def stale_stock(inventario: DataFrame, as_of=DEFAULT_AS_OF, days: int = STALE_DAYS) -> DataFrame:
    """Stock rows last touched strictly more than ``days`` days before ``as_of``."""
    cutoff = as_timestamp_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    # Copies are identical, so they can be dropped after the filter, which then reaches the scan.
    return (
        distinct_rows(inventario.filter(F.col("ultima_actualizacion") < cutoff), "inventario_bodega")
        .select("id_producto", "id_bodega", "stock_actual", "ultima_actualizacion",
                F.date_format("ultima_actualizacion", "yyyy-MM-dd").alias("fecha_texto"))
    )


STALE_STOCK_SQL = """
SELECT DISTINCT id_producto, id_bodega, stock_actual, ultima_actualizacion,
       strftime(ultima_actualizacion, '%Y-%m-%d') AS fecha_texto
FROM inventario_bodega
WHERE ultima_actualizacion < TIMESTAMP '2026-09-01 00:00:00' - INTERVAL 180 DAY
"""


def _violates(new_price: str = "precio_nuevo", cost: str = "precio_compra"):
    return F.coalesce(F.col(new_price) <= F.col(cost), F.lit(False))


def markdown_stale(productos: DataFrame, inventario: DataFrame, as_of=DEFAULT_AS_OF,
                   days: int = STALE_DAYS, factor: str = MARKDOWN_FACTOR) -> DataFrame:
    """Take 10% off a product's price once per stale stock row, rounding each step.

    ``k`` stale rows give ``k`` compounded steps, each rounded half away from
    zero to cents, so 10.05 becomes 9.05, 8.15, 7.34 after three.
    """
    k = stale_stock(inventario, as_of, days).groupBy("id_producto").agg(
        F.count(F.lit(1)).alias("filas_antiguas"))
    step = F.lit(factor).cast("decimal(3,2)")
    new_price = F.aggregate(
        F.sequence(F.lit(1), F.col("filas_antiguas").cast("int")),
        F.col("precio_venta"),
        lambda acc, _: (acc * step).cast("decimal(10,2)"),
    )
    return (
        productos.select("id_producto", "precio_compra", "precio_venta")
        .join(k, "id_producto")
        .select("id_producto", "filas_antiguas", F.col("precio_venta").alias("precio_anterior"),
                new_price.alias("precio_nuevo"), "precio_compra")
        .select("id_producto", "filas_antiguas", "precio_anterior", "precio_nuevo",
                _violates().alias("viola"))
    )


MARKDOWN_STALE_SQL = """
WITH RECURSIVE k AS (
  SELECT id_producto, COUNT(*) AS filas_antiguas
  FROM (SELECT DISTINCT * FROM inventario_bodega) i
  WHERE ultima_actualizacion < TIMESTAMP '2026-09-01 00:00:00' - INTERVAL 180 DAY
  GROUP BY id_producto),
steps(id_producto, n, precio) AS (
  SELECT p.id_producto, 0, p.precio_venta FROM productos p JOIN k USING (id_producto)
  UNION ALL
  SELECT s.id_producto, s.n + 1, CAST(s.precio * 0.90 AS DECIMAL(10,2))
  FROM steps s JOIN k USING (id_producto) WHERE s.n < k.filas_antiguas)
SELECT p.id_producto, CAST(k.filas_antiguas AS BIGINT) AS filas_antiguas,
       p.precio_venta AS precio_anterior, s.precio AS precio_nuevo,
       COALESCE(s.precio <= p.precio_compra, false) AS viola
FROM productos p JOIN k USING (id_producto)
JOIN steps s ON s.id_producto = p.id_producto AND s.n = k.filas_antiguas
"""


def reprice_category(productos: DataFrame, category: int = 3, pct=10) -> DataFrame:
    """Proposed prices of a category: active products scaled by ``1 + pct/100``."""
    in_cat = productos.filter(F.col("id_categoria") == F.lit(category))
    active = F.coalesce(F.col("estado") == PRODUCT_ACTIVE, F.lit(False))
    scaled = (F.col("precio_venta") * percent_factor(pct)).cast("decimal(10,2)")
    return (
        in_cat.select("id_producto", "estado", F.col("precio_venta").alias("precio_anterior"),
                      F.when(active, scaled).otherwise(F.col("precio_venta"))
                      .cast("decimal(10,2)").alias("precio_nuevo"),
                      "precio_compra")
        .select("id_producto", "estado", "precio_anterior", "precio_nuevo",
                _violates().alias("viola"))
    )


REPRICE_CATEGORY_SQL = """
SELECT id_producto, estado, precio_venta AS precio_anterior,
       CAST(CASE WHEN estado = 'ACTIVO' THEN CAST(precio_venta * 1.10 AS DECIMAL(10,2))
                 ELSE precio_venta END AS DECIMAL(10,2)) AS precio_nuevo,
       COALESCE((CASE WHEN estado = 'ACTIVO' THEN CAST(precio_venta * 1.10 AS DECIMAL(10,2))
                      ELSE precio_venta END) <= precio_compra, false) AS viola
FROM productos WHERE id_categoria = 3
"""


def apply_price_changes(productos: DataFrame, proposal: DataFrame) -> DataFrame:
    """The products table with proposed prices applied (unchanged rows kept)."""
    changes = proposal.select("id_producto", F.col("precio_nuevo").alias("_nuevo"))
    return (
        productos.join(changes, "id_producto", "left")
        .withColumn("precio_venta", F.coalesce(F.col("_nuevo"), F.col("precio_venta")))
        .select(*productos.columns)
    )


def write_repriced_products(productos: DataFrame, proposal: DataFrame, path: str) -> int:
    """Write the repriced products table to ``path``, or refuse the whole change.

    Raises :class:`PriceViolation` (error -20003) and writes nothing when any
    proposed price is at or below cost.  Returns the number of changed products.
    """
    proposal = proposal.persist()
    try:
        stats = proposal.agg(F.count_if("viola").alias("bad"),
                             F.count_if(~F.col("precio_nuevo").eqNullSafe(F.col("precio_anterior")))
                             .alias("changed")).first()
        if stats["bad"]:
            raise PriceViolation(
                f"{ERR_PRICE_NOT_ABOVE_COST}: {stats['bad']} products would be priced at or below cost")
        apply_price_changes(productos, proposal).write.mode("errorifexists").parquet(path)
        return int(stats["changed"])
    finally:
        proposal.unpersist()
