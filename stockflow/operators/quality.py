"""Source-table quality checks run before a warehouse load.

Every rule is a count over one table, so the whole check is a handful of
aggregates and anti-joins; each rule is listed even when it finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.sources.tables import COPY_KEYS, distinct_rows


def _rule(df: DataFrame, table: str, rule: str, count_col: str = "n") -> DataFrame:
    return df.select(F.lit(table).alias("tabla"), F.lit(rule).alias("regla"),
                     F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias("problemas"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _extra_copies(df: DataFrame, table: str) -> DataFrame:
    keys = COPY_KEYS[table]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return _rule(per_key.agg(F.sum(F.col("c") - 1).alias("n")), table, "FILA_REPETIDA")


def check_source_quality(categorias: DataFrame, productos: DataFrame, clientes: DataFrame,
                         ventas: DataFrame, detalle_ventas: DataFrame, compras: DataFrame,
                         detalle_compras: DataFrame, inventario: DataFrame,
                         movimientos: DataFrame) -> DataFrame:
    """Counts of known defects, one row per (table, rule)."""
    cats = categorias.select("id_categoria").distinct()
    product_rules = productos.agg(
        F.count_if(~F.coalesce(F.col("estado").isin("ACTIVO", "INACTIVO"), F.lit(False))).alias("estado"),
        F.count_if(F.coalesce(F.col("precio_venta") <= F.col("precio_compra"), F.lit(False))).alias("precio"))
    unknown_cat = productos.filter(F.col("id_categoria").isNotNull()).join(cats, "id_categoria", "left_anti")
    lines = distinct_rows(detalle_ventas, "detalle_ventas")
    sales_rules = ventas.agg(F.count_if(F.col("fecha_venta").isNull()).alias("fecha"),
                             F.count_if(F.col("estado").isNull()).alias("estado"))
    shared_id = (clientes.filter(F.col("identificacion").isNotNull())
                 .groupBy("identificacion").agg(F.count(F.lit(1)).alias("c"))
                 .filter(F.col("c") >= 2).agg(F.sum("c").alias("n")))
    parts = [
        _extra_copies(inventario, "inventario_bodega"),
        _extra_copies(detalle_ventas, "detalle_ventas"),
        _extra_copies(movimientos, "movimientos"),
        _rule(_count(unknown_cat), "productos", "CATEGORIA_DESCONOCIDA"),
        _rule(product_rules, "productos", "ESTADO_INVALIDO", "estado"),
        _rule(product_rules, "productos", "PRECIO_NO_MAYOR_COSTO", "precio"),
        _rule(_count(lines.join(ventas.select("id_venta"), "id_venta", "left_anti")),
              "detalle_ventas", "VENTA_DESCONOCIDA"),
        _rule(_count(detalle_compras.dropDuplicates().join(compras.select("id_compra"), "id_compra",
                                                           "left_anti")),
              "detalle_compras", "COMPRA_DESCONOCIDA"),
        _rule(_count(ventas.join(clientes.select("id_cliente"), "id_cliente", "left_anti")),
              "ventas", "CLIENTE_DESCONOCIDO"),
        _rule(sales_rules, "ventas", "FECHA_NULA", "fecha"),
        _rule(sales_rules, "ventas", "ESTADO_NULO", "estado"),
        _rule(shared_id, "clientes", "IDENTIFICACION_REPETIDA"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_SOURCE_QUALITY_SQL = """
SELECT 'inventario_bodega' AS tabla, 'FILA_REPETIDA' AS regla,
       CAST((SELECT COUNT(*) FROM inventario_bodega) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventario_bodega)) AS BIGINT) AS problemas
UNION ALL SELECT 'detalle_ventas', 'FILA_REPETIDA',
       CAST((SELECT COUNT(*) FROM detalle_ventas) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM detalle_ventas)) AS BIGINT)
UNION ALL SELECT 'movimientos', 'FILA_REPETIDA',
       CAST((SELECT COUNT(*) FROM movimientos) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM movimientos)) AS BIGINT)
UNION ALL SELECT 'productos', 'CATEGORIA_DESCONOCIDA', CAST(COUNT(*) AS BIGINT) FROM productos
       WHERE id_categoria IS NOT NULL AND id_categoria NOT IN (SELECT id_categoria FROM categorias)
UNION ALL SELECT 'productos', 'ESTADO_INVALIDO', CAST(COUNT(*) AS BIGINT) FROM productos
       WHERE estado IS NULL OR estado NOT IN ('ACTIVO', 'INACTIVO')
UNION ALL SELECT 'productos', 'PRECIO_NO_MAYOR_COSTO', CAST(COUNT(*) AS BIGINT) FROM productos
       WHERE precio_venta <= precio_compra
UNION ALL SELECT 'detalle_ventas', 'VENTA_DESCONOCIDA', CAST(COUNT(*) AS BIGINT)
       FROM (SELECT DISTINCT * FROM detalle_ventas) WHERE id_venta NOT IN (SELECT id_venta FROM ventas)
UNION ALL SELECT 'detalle_compras', 'COMPRA_DESCONOCIDA', CAST(COUNT(*) AS BIGINT)
       FROM (SELECT DISTINCT * FROM detalle_compras) WHERE id_compra NOT IN (SELECT id_compra FROM compras)
UNION ALL SELECT 'ventas', 'CLIENTE_DESCONOCIDO', CAST(COUNT(*) AS BIGINT) FROM ventas
       WHERE id_cliente NOT IN (SELECT id_cliente FROM clientes)
UNION ALL SELECT 'ventas', 'FECHA_NULA', CAST(COUNT(*) AS BIGINT) FROM ventas WHERE fecha_venta IS NULL
UNION ALL SELECT 'ventas', 'ESTADO_NULO', CAST(COUNT(*) AS BIGINT) FROM ventas WHERE estado IS NULL
UNION ALL SELECT 'clientes', 'IDENTIFICACION_REPETIDA', CAST(COALESCE(SUM(c), 0) AS BIGINT)
       FROM (SELECT COUNT(*) AS c FROM clientes WHERE identificacion IS NOT NULL
             GROUP BY identificacion HAVING COUNT(*) >= 2)
"""
