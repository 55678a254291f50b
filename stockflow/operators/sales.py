"""Sales and purchase reports over the operational tables.

Most reports count the same lines: sale lines (delivery copies once) of sales
with a date and a status other than NULL or cancelled, valued at their stored
subtotal or quantity times price.  Lines are aggregated to the grain a report
needs *before* they meet the sale headers, so the big join moves partial
aggregates instead of raw lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import (
    NO_CATEGORY,
    SALE_CANCELLED,
    as_timestamp_literal,
    line_amount,
)
from stockflow.operators.stock import stock_total
from stockflow.sources.tables import distinct_rows

# Default reference time and look-back window (days) of the days-of-cover report.
DEFAULT_AS_OF = datetime(2026, 9, 1, 0, 0, 0)
COVER_WINDOW_DAYS = 90


def sale_lines(detalle_ventas: DataFrame) -> DataFrame:
    """Sale lines without delivery copies, with their amount as ``importe``."""
    return distinct_rows(detalle_ventas, "detalle_ventas").withColumn("importe", line_amount())


def counted_sales(ventas: DataFrame) -> DataFrame:
    """Sale headers whose lines count: dated, status neither NULL nor cancelled."""
    return ventas.filter(F.col("fecha_venta").isNotNull() & F.col("estado").isNotNull()
                         & (F.col("estado") != SALE_CANCELLED))


def counted_lines(ventas: DataFrame, detalle_ventas: DataFrame,
                  header_cols=("id_cliente", "id_empleado", "fecha_venta")) -> DataFrame:
    """Counted sale lines joined to the header columns a report needs."""
    headers = counted_sales(ventas).select("id_venta", *header_cols)
    return sale_lines(detalle_ventas).join(headers, "id_venta")


COUNTED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM detalle_ventas),
v AS (SELECT * FROM ventas WHERE fecha_venta IS NOT NULL AND estado IS NOT NULL AND estado <> 'ANULADA')
SELECT l.*, COALESCE(l.subtotal, CAST(l.cantidad * l.precio_unitario AS DECIMAL(12,2))) AS importe,
       v.id_cliente, v.id_empleado, v.fecha_venta
FROM l JOIN v USING (id_venta)
"""


def _lines_per_sale(detalle_ventas: DataFrame) -> DataFrame:
    return sale_lines(detalle_ventas).groupBy("id_venta").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("unidades"),
        F.sum("importe").alias("importe"))


def customer_sales_summary(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """Per customer: sales, units, revenue, first and last sale time."""
    per_sale = _lines_per_sale(detalle_ventas)
    headers = counted_sales(ventas).select("id_venta", "id_cliente", "fecha_venta")
    return (
        per_sale.join(headers, "id_venta")
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("ventas"), F.sum("unidades").cast("bigint").alias("unidades"),
             F.sum("importe").cast("decimal(22,2)").alias("importe"),
             F.min("fecha_venta").alias("primera_venta"), F.max("fecha_venta").alias("ultima_venta"))
    )


CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH c AS ({COUNTED_LINES_SQL})
SELECT id_cliente, CAST(COUNT(DISTINCT id_venta) AS BIGINT) AS ventas,
       CAST(SUM(cantidad) AS BIGINT) AS unidades, CAST(SUM(importe) AS DECIMAL(22,2)) AS importe,
       MIN(fecha_venta) AS primera_venta, MAX(fecha_venta) AS ultima_venta
FROM c GROUP BY id_cliente
"""


def supplier_purchase_summary(compras: DataFrame, detalle_compras: DataFrame) -> DataFrame:
    """Per supplier (NULL its own row): headers, lines, units and their value."""
    per_purchase = detalle_compras.groupBy("id_compra").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("unidades"),
        F.sum(F.col("cantidad") * F.col("precio_unitario")).alias("importe"))
    return (
        compras.select("id_compra", "id_proveedor").join(per_purchase, "id_compra", "left")
        .groupBy("id_proveedor")
        .agg(F.count(F.lit(1)).alias("compras"),
             F.coalesce(F.sum("lineas"), F.lit(0)).cast("bigint").alias("lineas"),
             F.coalesce(F.sum("unidades"), F.lit(0)).cast("bigint").alias("unidades"),
             F.coalesce(F.sum("importe"), F.lit(0)).cast("decimal(24,2)").alias("importe"))
    )


SUPPLIER_PURCHASE_SUMMARY_SQL = """
SELECT c.id_proveedor, CAST(COUNT(DISTINCT c.id_compra) AS BIGINT) AS compras,
       CAST(COUNT(d.id_detalle_compra) AS BIGINT) AS lineas,
       CAST(COALESCE(SUM(d.cantidad), 0) AS BIGINT) AS unidades,
       CAST(COALESCE(SUM(d.cantidad * d.precio_unitario), 0) AS DECIMAL(24,2)) AS importe
FROM compras c LEFT JOIN detalle_compras d USING (id_compra)
GROUP BY c.id_proveedor
"""


def employee_sales_summary(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """Sales and revenue per employee (NULL its own group) and month."""
    per_sale = _lines_per_sale(detalle_ventas)
    headers = counted_sales(ventas).select("id_venta", "id_empleado", "fecha_venta")
    return (
        per_sale.join(headers, "id_venta")
        .groupBy("id_empleado", F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes"))
        .agg(F.count(F.lit(1)).alias("ventas"), F.sum("importe").cast("decimal(22,2)").alias("importe"))
    )


EMPLOYEE_SALES_SUMMARY_SQL = f"""
WITH c AS ({COUNTED_LINES_SQL})
SELECT id_empleado, CAST(year(fecha_venta) AS INTEGER) AS anio, CAST(month(fecha_venta) AS INTEGER) AS mes,
       CAST(COUNT(DISTINCT id_venta) AS BIGINT) AS ventas, CAST(SUM(importe) AS DECIMAL(22,2)) AS importe
FROM c GROUP BY 1, 2, 3
"""


def sales_by_warehouse_month(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """Lines, units and revenue shipped from each warehouse per month."""
    per_sale_wh = sale_lines(detalle_ventas).groupBy("id_venta", "id_bodega").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("unidades"),
        F.sum("importe").alias("importe"))
    headers = counted_sales(ventas).select("id_venta", "fecha_venta")
    return (
        per_sale_wh.join(headers, "id_venta")
        .groupBy("id_bodega", F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes"))
        .agg(F.sum("lineas").cast("bigint").alias("lineas"),
             F.sum("unidades").cast("bigint").alias("unidades"),
             F.sum("importe").cast("decimal(22,2)").alias("importe"))
    )


SALES_BY_WAREHOUSE_MONTH_SQL = f"""
WITH c AS ({COUNTED_LINES_SQL})
SELECT id_bodega, CAST(year(fecha_venta) AS INTEGER) AS anio, CAST(month(fecha_venta) AS INTEGER) AS mes,
       CAST(COUNT(*) AS BIGINT) AS lineas, CAST(SUM(cantidad) AS BIGINT) AS unidades,
       CAST(SUM(importe) AS DECIMAL(22,2)) AS importe
FROM c GROUP BY 1, 2, 3
"""


def sales_status_by_month(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """Headers and line value per month and status, every status included."""
    per_sale = _lines_per_sale(detalle_ventas)
    headers = ventas.filter(F.col("fecha_venta").isNotNull()).select("id_venta", "fecha_venta", "estado")
    return (
        headers.join(per_sale, "id_venta", "left")
        .groupBy(F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes"), "estado")
        .agg(F.count(F.lit(1)).alias("ventas"),
             F.coalesce(F.sum("lineas"), F.lit(0)).cast("bigint").alias("lineas"),
             F.coalesce(F.sum("importe"), F.lit(0)).cast("decimal(22,2)").alias("importe"))
    )


SALES_STATUS_BY_MONTH_SQL = """
WITH l AS (SELECT id_venta, COUNT(*) AS lineas,
                  SUM(COALESCE(subtotal, CAST(cantidad * precio_unitario AS DECIMAL(12,2)))) AS importe
           FROM (SELECT DISTINCT * FROM detalle_ventas) d GROUP BY id_venta)
SELECT CAST(year(v.fecha_venta) AS INTEGER) AS anio, CAST(month(v.fecha_venta) AS INTEGER) AS mes, v.estado,
       CAST(COUNT(*) AS BIGINT) AS ventas, CAST(COALESCE(SUM(l.lineas), 0) AS BIGINT) AS lineas,
       CAST(COALESCE(SUM(l.importe), 0) AS DECIMAL(22,2)) AS importe
FROM ventas v LEFT JOIN l USING (id_venta)
WHERE v.fecha_venta IS NOT NULL
GROUP BY 1, 2, 3
"""


def category_revenue_share(ventas: DataFrame, detalle_ventas: DataFrame, productos: DataFrame,
                           categorias: DataFrame) -> DataFrame:
    """Each category's revenue per year and its share of the year's revenue."""
    headers = counted_sales(ventas).select("id_venta", F.year("fecha_venta").alias("anio"))
    per_product = (
        sale_lines(detalle_ventas).select("id_venta", "id_producto", "importe")
        .join(headers, "id_venta")
        .groupBy("anio", "id_producto").agg(F.sum("importe").alias("importe"))
    )
    cats = categorias.select("id_categoria", F.col("nombre").alias("_cat"))
    named = (
        per_product.join(productos.select("id_producto", "id_categoria"), "id_producto", "left")
        .join(cats, "id_categoria", "left")
        .withColumn("categoria", F.coalesce(F.col("_cat"), F.lit(NO_CATEGORY)))
        .groupBy("anio", "categoria").agg(F.sum("importe").cast("decimal(22,2)").alias("importe"))
    )
    year_total = F.sum("importe").over(Window.partitionBy("anio"))
    return named.select(
        "anio", "categoria", "importe",
        F.when(year_total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("importe").cast("double") / year_total.cast("double")).alias("cuota"))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS ({COUNTED_LINES_SQL}),
g AS (SELECT CAST(year(c.fecha_venta) AS INTEGER) AS anio,
             COALESCE(k.nombre, 'SIN CATEGORIA') AS categoria, SUM(c.importe) AS importe
      FROM c LEFT JOIN productos p ON p.id_producto = c.id_producto
             LEFT JOIN categorias k ON k.id_categoria = p.id_categoria
      GROUP BY 1, 2)
SELECT anio, categoria, CAST(importe AS DECIMAL(22,2)) AS importe,
       CASE WHEN SUM(importe) OVER (PARTITION BY anio) = 0 THEN NULL
            ELSE CAST(importe AS DOUBLE) / CAST(SUM(importe) OVER (PARTITION BY anio) AS DOUBLE) END AS cuota
FROM g
"""


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "posicion", salt_buckets: int = 64,
                    salt_col: str | None = None) -> DataFrame:
    """Exact top ``k`` rows per group, without putting a whole group in one task.

    Rows are first ranked inside ``(group, hash bucket)`` sub-groups and only
    each sub-group's top ``k`` survive; the final ranking then sees at most
    ``k * salt_buckets`` rows per group.  ``order_cols`` must give a total order.
    """
    salt_source = F.col(salt_col) if salt_col else F.struct(*df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salt_buckets)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = (salted.withColumn("_r", F.row_number().over(local))
                 .filter(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))


def top_products_by_month(ventas: DataFrame, detalle_ventas: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each month."""
    headers = counted_sales(ventas).select(
        "id_venta", F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes"))
    per_product = (
        sale_lines(detalle_ventas).select("id_venta", "id_producto", "importe")
        .join(headers, "id_venta")
        .groupBy("anio", "mes", "id_producto")
        .agg(F.sum("importe").cast("decimal(22,2)").alias("importe"))
    )
    ranked = top_k_per_group(per_product, ["anio", "mes"],
                             [F.col("importe").desc(), F.col("id_producto").asc()], k,
                             salt_col="id_producto")
    return ranked.select("anio", "mes", F.col("posicion").cast("int"), "id_producto", "importe")


TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH c AS ({COUNTED_LINES_SQL}),
g AS (SELECT CAST(year(fecha_venta) AS INTEGER) AS anio, CAST(month(fecha_venta) AS INTEGER) AS mes,
             id_producto, CAST(SUM(importe) AS DECIMAL(22,2)) AS importe
      FROM c GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY anio, mes ORDER BY importe DESC, id_producto) AS posicion FROM g)
SELECT anio, mes, CAST(posicion AS INTEGER) AS posicion, id_producto, importe FROM r WHERE posicion <= 10
"""


def purchase_invoice_report(compras: DataFrame, detalle_compras: DataFrame) -> DataFrame:
    """Each purchase line beside its header's invoice number and stored total."""
    return (
        detalle_compras.join(compras.select("id_compra", "numero_factura", "total"), "id_compra")
        .select("id_detalle_compra", "id_compra", "numero_factura", "total", "id_producto",
                "id_bodega", "cantidad", "precio_unitario", "subtotal")
    )


PURCHASE_INVOICE_REPORT_SQL = """
SELECT d.id_detalle_compra, d.id_compra, c.numero_factura, c.total, d.id_producto, d.id_bodega,
       d.cantidad, d.precio_unitario, d.subtotal
FROM detalle_compras d JOIN compras c USING (id_compra)
"""


def sale_invoice_report(ventas: DataFrame, detalle_ventas: DataFrame, invoices=None) -> DataFrame:
    """Header, status and lines of every sale whose invoice number is requested.

    ``invoices`` is a list of numbers or a one-column DataFrame of them;
    by default every invoice number of ``ventas``.  Matching is exact, and a
    number shared by several sales returns all of them.
    """
    headers = ventas.select("numero_factura", "id_venta", "estado", "fecha_venta", "total")
    if isinstance(invoices, DataFrame):
        wanted = invoices.select(F.col(invoices.columns[0]).alias("numero_factura")).distinct()
        headers = headers.join(wanted, "numero_factura", "left_semi")
    elif invoices is not None:
        headers = headers.filter(F.col("numero_factura").isin(list(invoices)))
    lines = distinct_rows(detalle_ventas, "detalle_ventas").select(
        "id_venta", "id_detalle_venta", "id_producto", "cantidad", "precio_unitario", "subtotal")
    return headers.join(lines, "id_venta").select(
        "numero_factura", "id_venta", "estado", "fecha_venta", "total", "id_detalle_venta",
        "id_producto", "cantidad", "precio_unitario", "subtotal")


SALE_INVOICE_REPORT_SQL = """
SELECT v.numero_factura, v.id_venta, v.estado, v.fecha_venta, v.total, l.id_detalle_venta,
       l.id_producto, l.cantidad, l.precio_unitario, l.subtotal
FROM ventas v JOIN (SELECT DISTINCT * FROM detalle_ventas) l USING (id_venta)
"""


def duplicate_invoices(compras: DataFrame, ventas: DataFrame) -> DataFrame:
    """Invoice numbers (trimmed, upper-cased) held by two or more headers of one kind."""
    def dups(df: DataFrame, id_col: str, origin: str) -> DataFrame:
        return (
            df.select(F.upper(F.trim(F.col("numero_factura"))).alias("factura"), F.col(id_col).alias("id"))
            .groupBy("factura")
            .agg(F.count(F.lit(1)).alias("veces"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("veces") >= 2)
            .select(F.lit(origin).alias("origen"), "factura", "veces", "ids")
        )
    return dups(compras, "id_compra", "COMPRA").unionByName(dups(ventas, "id_venta", "VENTA"))


DUPLICATE_INVOICES_SQL = """
SELECT 'COMPRA' AS origen, upper(trim(numero_factura)) AS factura, CAST(COUNT(*) AS BIGINT) AS veces,
       list_sort(list(id_compra)) AS ids
FROM compras GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'VENTA', upper(trim(numero_factura)), CAST(COUNT(*) AS BIGINT), list_sort(list(id_venta))
FROM ventas GROUP BY 2 HAVING COUNT(*) >= 2
"""


def duplicate_customers(clientes: DataFrame) -> DataFrame:
    """Customer records sharing one identification (blanks and dashes removed)."""
    norm = F.regexp_replace(F.col("identificacion"), "[ -]", "")
    return (
        clientes.select(norm.alias("identificacion"), "id_cliente")
        .filter(F.col("identificacion").isNotNull() & (F.col("identificacion") != ""))
        .groupBy("identificacion")
        .agg(F.count(F.lit(1)).alias("veces"), F.array_sort(F.collect_list("id_cliente")).alias("ids"))
        .filter(F.col("veces") >= 2)
    )


DUPLICATE_CUSTOMERS_SQL = """
WITH n AS (SELECT regexp_replace(identificacion, '[ -]', '', 'g') AS identificacion, id_cliente FROM clientes)
SELECT identificacion, CAST(COUNT(*) AS BIGINT) AS veces, list_sort(list(id_cliente)) AS ids
FROM n WHERE identificacion IS NOT NULL AND identificacion <> ''
GROUP BY identificacion HAVING COUNT(*) >= 2
"""


def days_of_cover(productos: DataFrame, inventario: DataFrame, ventas: DataFrame,
                  detalle_ventas: DataFrame, as_of=DEFAULT_AS_OF,
                  window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days each product's stock lasts at its average daily sales of the window."""
    end = as_timestamp_literal(as_of)
    start = end - F.expr(f"INTERVAL {int(window_days)} DAYS")
    recent = counted_sales(ventas).filter((F.col("fecha_venta") >= start) & (F.col("fecha_venta") < end))
    sold = (
        sale_lines(detalle_ventas).select("id_venta", "id_producto", "cantidad")
        .join(recent.select("id_venta"), "id_venta")
        .groupBy("id_producto").agg(F.sum("cantidad").alias("vendidas"))
    )
    vendidas = F.coalesce(F.col("vendidas"), F.lit(0)).cast("bigint")
    daily = vendidas.cast("double") / F.lit(float(window_days))
    return (
        stock_total(productos, inventario).join(sold, "id_producto", "left")
        .select("id_producto", "stock_total", vendidas.alias("vendidas"), daily.alias("venta_diaria"),
                F.when(vendidas > 0, F.col("stock_total").cast("double") / daily).alias("dias_cobertura"))
    )


DAYS_OF_COVER_SQL = """
WITH inv AS (SELECT DISTINCT * FROM inventario_bodega),
s AS (SELECT id_producto, SUM(stock_actual) AS st FROM inv GROUP BY id_producto),
l AS (SELECT d.id_producto, SUM(d.cantidad) AS vendidas
      FROM (SELECT DISTINCT * FROM detalle_ventas) d JOIN ventas v USING (id_venta)
      WHERE v.fecha_venta IS NOT NULL AND v.estado IS NOT NULL AND v.estado <> 'ANULADA'
        AND v.fecha_venta >= TIMESTAMP '2026-09-01 00:00:00' - INTERVAL 90 DAY
        AND v.fecha_venta < TIMESTAMP '2026-09-01 00:00:00'
      GROUP BY d.id_producto)
SELECT p.id_producto, CAST(COALESCE(s.st, 0) AS BIGINT) AS stock_total,
       CAST(COALESCE(l.vendidas, 0) AS BIGINT) AS vendidas,
       CAST(COALESCE(l.vendidas, 0) AS DOUBLE) / 90.0 AS venta_diaria,
       CASE WHEN COALESCE(l.vendidas, 0) > 0
            THEN CAST(COALESCE(s.st, 0) AS DOUBLE) / (CAST(l.vendidas AS DOUBLE) / 90.0) END AS dias_cobertura
FROM productos p LEFT JOIN s USING (id_producto) LEFT JOIN l USING (id_producto)
"""
