"""Sales warehouse: date, product and customer dimensions, sale facts, monthly summary.

The loaders are incremental.  Dimensions are type-1 upserts that keep the
surrogate keys of existing rows; facts are append-only and skip lines whose
values equal a fact loaded by an earlier run.  Surrogate keys of new rows are
the existing maximum plus the row's global rank, computed in parallel over
range buckets (see :func:`assign_surrogate_keys`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import (
    NO_CATEGORY,
    PRODUCT_ACTIVE,
    SPANISH_MONTHS,
    MONTH_NAME_WIDTH,
    money,
    spanish_month_name,
)
from stockflow.operators.sales import counted_sales
from stockflow.session import stage
from stockflow.sources.tables import distinct_rows

DIM_DATE_COLUMNS = ["id_tiempo", "fecha", "anio", "trimestre", "mes", "nombre_mes", "dia"]
DIM_PRODUCT_COLUMNS = ["id_dim_producto", "id_producto_oltp", "nombre_producto", "categoria",
                       "precio_actual"]
DIM_CUSTOMER_COLUMNS = ["id_dim_cliente", "id_cliente_oltp", "nombre_completo", "identificacion"]
FACT_COLUMNS = ["id_fact_venta", "id_detalle_venta", "id_tiempo", "id_dim_producto",
                "id_dim_cliente", "fecha", "id_producto", "id_cliente", "cantidad_vendida",
                "monto_total"]
SUMMARY_COLUMNS = ["nombre_producto", "categoria", "anio", "nombre_mes", "total_unidades",
                   "total_ingresos"]

# Declared column length limits of the warehouse (characters).
LENGTH_LIMITS = {
    "dim_tiempo": {"nombre_mes": 20},
    "dim_producto": {"nombre_producto": 100, "categoria": 50},
    "dim_cliente": {"nombre_completo": 100, "identificacion": 20},
}


class DuplicateNaturalKey(Exception):
    """A source table holds one natural key twice; an upsert would be ambiguous."""


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Largest surrogate key of a table, 0 when it is missing or empty."""
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def assign_surrogate_keys(df: DataFrame, order_cols: list, key_col: str, start: int,
                          buckets: int | None = None) -> DataFrame:
    """Give every row ``start`` + its rank in ``order_cols`` order as ``key_col``.

    The rank is global and equals ``row_number()`` over the whole table, but it
    is computed without a single-partition window: rows are range-partitioned
    on the order columns, numbered inside each bucket, and each bucket adds the
    row count of the buckets before it.  The bucket counts (one per bucket) are
    the only values that reach the driver.  The numbered rows are written as
    parquet under the shared checkpoint folder, so a lost executor cannot
    renumber them (range bounds come from a sample and may differ on a rerun),
    and counting the buckets reads one small column.
    ``order_cols`` (names or sort-order columns) must identify rows uniquely;
    the keys then do not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    low_bits = (1 << 33) - 1
    staged = stage(df.repartitionByRange(n, *order_cols)
                   .sortWithinPartitions(*order_cols)
                   .withColumn("_bucket", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits))),
                   "keys")
    counts = sorted(
        (r[0], r[1]) for r in staged.groupBy("_bucket").agg(F.count(F.lit(1))).collect())
    # One entry per bucket, found by position; buckets without rows have none to number.
    offsets, running = [0] * (counts[-1][0] + 1 if counts else 0), 0
    for bucket, count in counts:
        offsets[bucket] = running
        running += count
    if not offsets:
        return staged.drop("_bucket", "_pos").withColumn(key_col, F.lit(None).cast("bigint"))
    offset = F.get(F.lit(offsets), F.col("_bucket"))
    return (staged.withColumn(key_col, (F.lit(start) + offset + F.col("_pos") + 1).cast("bigint"))
            .drop("_bucket", "_pos"))


def require_unique(df: DataFrame, key: str, table: str) -> None:
    """Refuse a source table in which a natural key stands twice."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateNaturalKey(f"{table}.{key} = {dup[0][0]} appears more than once")


def new_sale_days(ventas: DataFrame, dim_tiempo: DataFrame | None) -> DataFrame:
    """Calendar days with at least one sale (any status) that the dimension lacks."""
    days = ventas.filter(F.col("fecha_venta").isNotNull()).select(
        F.to_date("fecha_venta").alias("fecha")).distinct()
    if dim_tiempo is not None:
        days = days.join(dim_tiempo.select("fecha"), "fecha", "left_anti")
    return days


def load_dim_date(ventas: DataFrame, dim_tiempo: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append unseen sale days to the sparse date dimension.

    Returns ``(dimension, new_rows)``; existing rows keep their keys.
    """
    new = new_sale_days(ventas, dim_tiempo)
    keyed = assign_surrogate_keys(new, ["fecha"], "id_tiempo", max_key(dim_tiempo, "id_tiempo"))
    rows = keyed.select(
        "id_tiempo", "fecha", F.year("fecha").alias("anio"), F.quarter("fecha").alias("trimestre"),
        F.month("fecha").alias("mes"), spanish_month_name(F.col("fecha")).alias("nombre_mes"),
        F.dayofmonth("fecha").alias("dia"))
    full = rows if dim_tiempo is None else dim_tiempo.select(*DIM_DATE_COLUMNS).unionByName(rows)
    return full, rows


def _month_case_sql(expr: str) -> str:
    cases = " ".join(f"WHEN {i} THEN '{m}'" for i, m in enumerate(SPANISH_MONTHS, start=1))
    return f"rpad(CASE month({expr}) {cases} END, {MONTH_NAME_WIDTH}, ' ')"


LOAD_DIM_DATE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fecha) AS BIGINT) AS id_tiempo, fecha,
       CAST(year(fecha) AS INTEGER) AS anio, CAST(quarter(fecha) AS INTEGER) AS trimestre,
       CAST(month(fecha) AS INTEGER) AS mes, {_month_case_sql('fecha')} AS nombre_mes,
       CAST(day(fecha) AS INTEGER) AS dia
FROM (SELECT DISTINCT CAST(fecha_venta AS DATE) AS fecha FROM ventas WHERE fecha_venta IS NOT NULL) d
"""


def product_source(productos: DataFrame, categorias: DataFrame) -> DataFrame:
    """Active products with their category name, as the product dimension wants them."""
    cats = categorias.select("id_categoria", F.col("nombre").alias("_cat"))
    return (
        productos.filter(F.col("estado") == PRODUCT_ACTIVE)
        .join(cats, "id_categoria", "left")
        .select(F.col("id_producto").alias("id_producto_oltp"),
                F.col("nombre").alias("nombre_producto"),
                F.coalesce(F.col("_cat"), F.lit(NO_CATEGORY)).alias("categoria"),
                F.col("precio_venta").alias("precio_actual"))
    )


def customer_source(clientes: DataFrame) -> DataFrame:
    """Customers with a trimmed full name (NULL parts as empty, empty result NULL)."""
    full = F.trim(F.concat(F.coalesce(F.col("nombres"), F.lit("")), F.lit(" "),
                           F.coalesce(F.col("apellidos"), F.lit(""))))
    return clientes.select(F.col("id_cliente").alias("id_cliente_oltp"),
                           F.when(full != "", full).alias("nombre_completo"),
                           "identificacion")


def type1_upsert(source: DataFrame, existing: DataFrame | None, natural_key: str,
                 key_col: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert: matched rows are overwritten and keep their surrogate key,
    new rows get fresh keys, rows missing from the source stay frozen.

    One full outer join on the natural key sorts every row into the three
    cases; where the source has the row, its values win.
    Returns ``(dimension, inserted_rows)``.
    """
    value_cols = [c for c in columns if c not in (key_col, natural_key)]
    if existing is None:
        inserted = assign_surrogate_keys(source, [natural_key], key_col, 0).select(*columns)
        return inserted, inserted
    old = existing.select(*columns, F.lit(True).alias("_en_dim"))
    src = source.select(natural_key, *[F.col(c).alias(f"_src_{c}") for c in value_cols],
                        F.lit(True).alias("_en_fuente"))
    in_src = F.coalesce(F.col("_en_fuente"), F.lit(False))
    merged = old.join(src, natural_key, "full").select(
        key_col, natural_key,
        *[F.when(in_src, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        F.coalesce(F.col("_en_dim"), F.lit(False)).alias("_en_dim"))
    kept = merged.filter(F.col("_en_dim")).select(*columns)
    new = merged.filter(~F.col("_en_dim")).select(natural_key, *value_cols)
    inserted = assign_surrogate_keys(new, [natural_key], key_col, max_key(existing, key_col))
    inserted = inserted.select(*columns)
    return kept.unionByName(inserted), inserted


def load_dim_product(productos: DataFrame, categorias: DataFrame,
                     dim_producto: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert active products; returns ``(dimension, inserted_rows, source_rows)``."""
    source = product_source(productos, categorias)
    dim, inserted = type1_upsert(source, dim_producto, "id_producto_oltp", "id_dim_producto",
                                 DIM_PRODUCT_COLUMNS)
    return dim, inserted, source


LOAD_DIM_PRODUCT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.id_producto) AS BIGINT) AS id_dim_producto,
       p.id_producto AS id_producto_oltp, p.nombre AS nombre_producto,
       COALESCE(c.nombre, 'SIN CATEGORIA') AS categoria, p.precio_venta AS precio_actual
FROM productos p LEFT JOIN categorias c ON c.id_categoria = p.id_categoria
WHERE p.estado = 'ACTIVO'
"""


def load_dim_customer(clientes: DataFrame, dim_cliente: DataFrame | None = None
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert all customers; returns ``(dimension, inserted_rows, source_rows)``."""
    source = customer_source(clientes)
    dim, inserted = type1_upsert(source, dim_cliente, "id_cliente_oltp", "id_dim_cliente",
                                 DIM_CUSTOMER_COLUMNS)
    return dim, inserted, source


LOAD_DIM_CUSTOMER_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id_cliente) AS BIGINT) AS id_dim_cliente,
       id_cliente AS id_cliente_oltp,
       NULLIF(trim(COALESCE(nombres, '') || ' ' || COALESCE(apellidos, '')), '') AS nombre_completo,
       identificacion
FROM clientes
"""


def eligible_fact_lines(ventas: DataFrame, detalle_ventas: DataFrame, productos: DataFrame,
                        clientes: DataFrame) -> DataFrame:
    """Sale lines the warehouse loads, with their day, customer and amount."""
    headers = counted_sales(ventas).select("id_venta", "id_cliente",
                                           F.to_date("fecha_venta").alias("fecha"))
    headers = headers.join(clientes.select("id_cliente"), "id_cliente", "left_semi")
    active = productos.filter(F.col("estado") == PRODUCT_ACTIVE).select("id_producto")
    lines = (
        distinct_rows(detalle_ventas, "detalle_ventas")
        .join(active, "id_producto", "left_semi")
        .join(headers, "id_venta")
    )
    return lines.select(
        "id_detalle_venta", "fecha", "id_producto", "id_cliente",
        F.col("cantidad").alias("cantidad_vendida"),
        F.coalesce(F.col("subtotal"), money(F.col("cantidad") * F.col("precio_unitario")))
        .alias("monto_total"))


FACT_MATCH_COLUMNS = ["fecha", "id_producto", "id_cliente", "cantidad_vendida", "monto_total"]


def load_fact_sales(ventas: DataFrame, detalle_ventas: DataFrame, productos: DataFrame,
                    clientes: DataFrame, dim_tiempo: DataFrame, dim_producto: DataFrame,
                    dim_cliente: DataFrame, fact_ventas: DataFrame | None = None) -> DataFrame:
    """New facts: eligible lines not equal by value to a fact of an earlier run.

    The de-duplication compares (day, product, customer, quantity, amount)
    against facts already loaded only, so twins inside one run both load.
    """
    lines = eligible_fact_lines(ventas, detalle_ventas, productos, clientes)
    if fact_ventas is not None:
        # No distinct: an anti join keeps a line whatever the number of matches.
        seen = fact_ventas.select(*FACT_MATCH_COLUMNS)
        lines = lines.join(seen, [lines[c].eqNullSafe(seen[c]) for c in FACT_MATCH_COLUMNS],
                           "left_anti")
    resolved = (
        lines.join(dim_tiempo.select("fecha", "id_tiempo"), "fecha")
        .join(dim_producto.select(F.col("id_producto_oltp").alias("id_producto"), "id_dim_producto"),
              "id_producto")
        .join(dim_cliente.select(F.col("id_cliente_oltp").alias("id_cliente"), "id_dim_cliente"),
              "id_cliente")
    )
    # Written once: numbering reads its rows twice, first for a sample, and would run all joins twice.
    keyed = assign_surrogate_keys(stage(resolved, "new-facts"), ["id_detalle_venta"], "id_fact_venta",
                                  max_key(fact_ventas, "id_fact_venta"))
    return keyed.select(*FACT_COLUMNS)


ELIGIBLE_FACT_LINES_SQL = """
SELECT l.id_detalle_venta, CAST(v.fecha_venta AS DATE) AS fecha, l.id_producto, v.id_cliente,
       l.cantidad AS cantidad_vendida,
       COALESCE(l.subtotal, CAST(l.cantidad * l.precio_unitario AS DECIMAL(12,2))) AS monto_total
FROM (SELECT DISTINCT * FROM detalle_ventas) l
JOIN ventas v USING (id_venta)
JOIN productos p ON p.id_producto = l.id_producto AND p.estado = 'ACTIVO'
WHERE v.fecha_venta IS NOT NULL AND v.estado IS NOT NULL AND v.estado <> 'ANULADA'
  AND v.id_cliente IN (SELECT id_cliente FROM clientes)
"""

LOAD_FACT_SALES_SQL = f"""
WITH f AS ({ELIGIBLE_FACT_LINES_SQL}), dt AS ({LOAD_DIM_DATE_SQL}),
dp AS ({LOAD_DIM_PRODUCT_SQL}), dc AS ({LOAD_DIM_CUSTOMER_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f.id_detalle_venta) AS BIGINT) AS id_fact_venta,
       f.id_detalle_venta, dt.id_tiempo, dp.id_dim_producto, dc.id_dim_cliente, f.fecha,
       f.id_producto, f.id_cliente, f.cantidad_vendida, f.monto_total
FROM f JOIN dt ON dt.fecha = f.fecha JOIN dp ON dp.id_producto_oltp = f.id_producto
JOIN dc ON dc.id_cliente_oltp = f.id_cliente
"""


def monthly_drift(fact_ventas: DataFrame, current: DataFrame) -> DataFrame:
    """Per month of ``fact_ventas``: its facts and revenue, those of a ``current`` load, and by how much the revenue differs."""
    def months(facts: DataFrame, count: str, amount: str) -> DataFrame:
        return facts.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
            F.count("*").alias(count), F.sum("monto_total").cast("decimal(22,2)").alias(amount))

    now = [F.coalesce("hechos_vigentes", F.lit(0)).alias("hechos_vigentes"),
           F.coalesce("importe_vigente", F.lit(0).cast("decimal(22,2)")).alias("importe_vigente")]
    return (months(fact_ventas, "hechos", "importe").join(months(current, "hechos_vigentes", "importe_vigente"), ["anio", "mes"], "left")
            .select("anio", "mes", "hechos", "importe", *now)
            .withColumn("diferencia", (F.col("importe") - F.col("importe_vigente")).cast("decimal(22,2)")))


def daily_product_totals(fact_ventas: DataFrame) -> DataFrame:
    """Facts, units and amount per (product key, day key): the facts' contribution to the summary."""
    return fact_ventas.groupBy("id_dim_producto", "id_tiempo").agg(
        F.count("*").alias("hechos"),
        F.sum("cantidad_vendida").cast("bigint").alias("cantidad_vendida"),
        F.sum("monto_total").cast("decimal(22,2)").alias("monto_total"))


def monthly_sales_summary(fact_ventas: DataFrame, dim_producto: DataFrame,
                          dim_tiempo: DataFrame) -> DataFrame:
    """Units and revenue by product name, category, year and month name.

    ``fact_ventas`` may be the facts or any partial sums of them per (product
    key, day key), such as :func:`daily_product_totals`.  Rows are first
    reduced to one per (product key, day key), so the joins to the dimensions
    see partial sums, not every fact.
    """
    partial = fact_ventas.groupBy("id_dim_producto", "id_tiempo").agg(
        F.sum("cantidad_vendida").alias("u"), F.sum("monto_total").alias("m"))
    return (
        partial.join(dim_producto.select("id_dim_producto", "nombre_producto", "categoria"),
                     "id_dim_producto")
        .join(dim_tiempo.select("id_tiempo", "anio", "nombre_mes"), "id_tiempo")
        .groupBy("nombre_producto", "categoria", "anio", "nombre_mes")
        .agg(F.sum("u").cast("bigint").alias("total_unidades"),
             F.sum("m").cast("decimal(22,2)").alias("total_ingresos"))
    )


MONTHLY_SALES_SUMMARY_SQL = f"""
WITH f AS ({ELIGIBLE_FACT_LINES_SQL})
SELECT p.nombre AS nombre_producto, COALESCE(c.nombre, 'SIN CATEGORIA') AS categoria,
       CAST(year(f.fecha) AS INTEGER) AS anio, {_month_case_sql('f.fecha')} AS nombre_mes,
       CAST(SUM(f.cantidad_vendida) AS BIGINT) AS total_unidades,
       CAST(SUM(f.monto_total) AS DECIMAL(22,2)) AS total_ingresos
FROM f JOIN productos p ON p.id_producto = f.id_producto
LEFT JOIN categorias c ON c.id_categoria = p.id_categoria
GROUP BY 1, 2, 3, 4
"""


def monthly_sales_report(summary: DataFrame) -> DataFrame:
    """The summary numbered in listing order: year, month name as text, revenue desc.

    Month names sort as text (ABRIL, AGOSTO, DICIEMBRE, ...).  The numbering
    is a global rank computed in parallel (no single-partition window).
    """
    order = [F.col("anio").asc(), F.col("nombre_mes").asc(), F.col("total_ingresos").desc(),
             F.col("nombre_producto").asc_nulls_first(), F.col("categoria").asc_nulls_first()]
    ranked = assign_surrogate_keys(summary.select(*SUMMARY_COLUMNS), order, "posicion", 0)
    return ranked.select("posicion", *SUMMARY_COLUMNS)


MONTHLY_SALES_REPORT_SQL = f"""
WITH s AS ({MONTHLY_SALES_SUMMARY_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY anio, nombre_mes, total_ingresos DESC,
                               nombre_producto ASC NULLS FIRST, categoria ASC NULLS FIRST) AS BIGINT) AS posicion,
       nombre_producto, categoria, anio, nombre_mes, total_unidades, total_ingresos
FROM s
"""


def sales_detail_report(fact_ventas: DataFrame, dim_tiempo: DataFrame, dim_producto: DataFrame,
                        dim_cliente: DataFrame) -> DataFrame:
    """Date, product, category, customer, quantity and amount of every fact, by date."""
    return (
        fact_ventas.select("id_tiempo", "id_dim_producto", "id_dim_cliente", "cantidad_vendida",
                           "monto_total")
        .join(dim_tiempo.select("id_tiempo", "fecha"), "id_tiempo")
        .join(dim_producto.select("id_dim_producto", "nombre_producto", "categoria"), "id_dim_producto")
        .join(dim_cliente.select("id_dim_cliente", "nombre_completo"), "id_dim_cliente")
        .select("fecha", "nombre_producto", "categoria", "nombre_completo", "cantidad_vendida",
                "monto_total")
        .orderBy("fecha")
    )


SALES_DETAIL_REPORT_SQL = f"""
WITH f AS ({ELIGIBLE_FACT_LINES_SQL})
SELECT f.fecha, p.nombre AS nombre_producto, COALESCE(c.nombre, 'SIN CATEGORIA') AS categoria,
       NULLIF(trim(COALESCE(k.nombres, '') || ' ' || COALESCE(k.apellidos, '')), '') AS nombre_completo,
       f.cantidad_vendida, f.monto_total
FROM f JOIN productos p ON p.id_producto = f.id_producto
LEFT JOIN categorias c ON c.id_categoria = p.id_categoria
JOIN clientes k ON k.id_cliente = f.id_cliente
ORDER BY f.fecha
"""


def _count_rule(table: str, rule: str, expr) -> F.Column:
    return F.struct(F.lit(table).alias("tabla"), F.lit(rule).alias("regla"),
                    expr.cast("bigint").alias("violaciones"))


def _rows_with_null(df: DataFrame) -> F.Column:
    return F.count_if(F.greatest(*[F.col(c).isNull().cast("int") for c in df.columns]) == 1)


def _long_values(table: str) -> F.Column:
    cond = None
    for col, limit in LENGTH_LIMITS.get(table, {}).items():
        c = F.coalesce(F.length(F.col(col)) > limit, F.lit(False))
        cond = c if cond is None else (cond | c)
    return F.count_if(cond)


def _table_checks(df: DataFrame, table: str, key: str, extra: dict | None = None) -> DataFrame:
    """PK, NOT_NULL, LONGITUD and extra per-row rules of one table, as rows."""
    pk = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    exprs = {"NOT_NULL": _rows_with_null(df)}
    if table in LENGTH_LIMITS:
        exprs["LONGITUD"] = _long_values(table)
    exprs.update(extra or {})
    row = df.agg(*[e.alias(r) for r, e in exprs.items()])
    stacked = row.select(F.explode(F.array(*[_count_rule(table, r, F.col(r)) for r in exprs])).alias("x"))
    return (pk.select(F.lit(table).alias("tabla"), F.lit("PK").alias("regla"),
                      F.col("v").cast("bigint").alias("violaciones"))
            .unionByName(stacked.select("x.*")))


def _out_of_range(col: str, integer_digits: int) -> F.Column:
    return F.coalesce(F.abs(F.col(col)) >= F.lit(10 ** integer_digits), F.lit(False))


def check_integrity(dim_tiempo: DataFrame, dim_producto: DataFrame, dim_cliente: DataFrame,
                    fact_ventas: DataFrame) -> DataFrame:
    """Violations of the warehouse's declared constraints, one row per (table, rule)."""
    facts = fact_ventas.select(*FACT_COLUMNS)
    checks = [
        _table_checks(dim_tiempo.select(*DIM_DATE_COLUMNS), "dim_tiempo", "id_tiempo"),
        _table_checks(dim_producto.select(*DIM_PRODUCT_COLUMNS), "dim_producto", "id_dim_producto",
                      {"PRECISION": F.count_if(_out_of_range("precio_actual", 8))}),
        _table_checks(dim_cliente.select(*DIM_CUSTOMER_COLUMNS), "dim_cliente", "id_dim_cliente"),
        _table_checks(facts, "fact_ventas", "id_fact_venta",
                      {"PRECISION": F.count_if(_out_of_range("cantidad_vendida", 10)
                                               | _out_of_range("monto_total", 10))}),
    ]
    for rule, col, dim, key in (("FK_TIEMPO", "id_tiempo", dim_tiempo, "id_tiempo"),
                                ("FK_PRODUCTO", "id_dim_producto", dim_producto, "id_dim_producto"),
                                ("FK_CLIENTE", "id_dim_cliente", dim_cliente, "id_dim_cliente")):
        missing = facts.select(col).join(dim.select(F.col(key).alias(col)), col, "left_anti")
        checks.append(missing.agg(F.count(F.lit(1)).alias("v")).select(
            F.lit("fact_ventas").alias("tabla"), F.lit(rule).alias("regla"),
            F.col("v").cast("bigint").alias("violaciones")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Rules that mean the load itself is broken; a run that violates one is not published.
# NOT_NULL and LONGITUD report defects carried over from the source tables.
BLOCKING_RULES = ("PK", "FK_TIEMPO", "FK_PRODUCTO", "FK_CLIENTE", "PRECISION")
