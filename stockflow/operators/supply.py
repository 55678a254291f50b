"""How fast suppliers deliver, what to order from them, and what to move between warehouses instead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import MOVE_PURCHASE, PRODUCT_ACTIVE, as_timestamp_literal
from stockflow.functions.running import running_sums
from stockflow.operators.sales import DEFAULT_AS_OF, counted_lines
from stockflow.session import stage
from stockflow.sources.tables import distinct_rows

_DAY = 86_400_000_000
#: Days of past sales that expected demand is taken from.
DEMAND_DAYS = 91


def _days(microseconds: Column) -> Column:
    return microseconds / F.lit(float(_DAY))


def _since(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def _purchases(movimientos: DataFrame, *columns: str) -> DataFrame:
    return movimientos.where(F.col("tipo") == MOVE_PURCHASE).select("id_movimiento", "ts", "id_proveedor", *columns).distinct()


def _arrivals(purchases: DataFrame, recepciones: DataFrame) -> DataFrame:
    """Purchases with the time (in microseconds) to their first and last receipt; receipts before the request are errors."""
    receipts = recepciones.select("id_movimiento", F.col("ts").alias("llegada"))
    valid = F.when(F.col("llegada") >= F.col("ts"), _since("ts", "llegada"))
    return (purchases.join(receipts, "id_movimiento", "left").groupBy(*purchases.columns)
            .agg(F.min(valid).alias("plazo"), F.max(valid).alias("completo")))


def supplier_lead_times(movimientos: DataFrame, recepciones: DataFrame) -> DataFrame:
    """Per supplier (NULL its own row): requests, received ones, and the days until their goods came.

    The median and the 90th percentile are exact.  Equal times are counted together first and then summed up
    in parts, so a supplier of any size spreads over many tasks.
    """
    arrived = stage(_arrivals(_purchases(movimientos), recepciones), "arrivals")
    totals = arrived.groupBy(F.col("id_proveedor").alias("proveedor")).agg(
        F.count("*").alias("pedidos"), F.count("plazo").alias("recibidos"), _days(F.avg("plazo")).alias("plazo_medio"),
        _days(F.avg("completo")).alias("plazo_completo"))
    times = arrived.where("plazo IS NOT NULL").groupBy("id_proveedor", "plazo").agg(F.count("*").alias("n"))
    placed = running_sums(times, ["id_proveedor"], ["plazo"], {"hasta": "n"})
    same = F.col("id_proveedor").eqNullSafe(F.col("proveedor"))

    def quantile(percent: int) -> Column:
        return _days(F.min(F.when(F.col("hasta") * 100 >= F.col("recibidos") * percent, F.col("plazo"))))

    columns = ["proveedor", "pedidos", "recibidos", "plazo_medio", "plazo_completo"]
    return (totals.join(placed, same, "left").groupBy(*columns)
            .agg(quantile(50).alias("plazo_mediano"), quantile(90).alias("plazo_p90"))
            .select(F.col("proveedor").alias("id_proveedor"), "pedidos", "recibidos", "plazo_medio", "plazo_mediano",
                    "plazo_p90", "plazo_completo"))


SUPPLIER_LEAD_TIMES_SQL = """
WITH c AS (SELECT DISTINCT id_movimiento, ts, id_proveedor FROM movimientos WHERE tipo = 'COMPRA'),
a AS (SELECT c.id_movimiento, id_proveedor, MIN(epoch_us(r.ts) - epoch_us(c.ts)) / 86400e6 AS plazo,
             MAX(epoch_us(r.ts) - epoch_us(c.ts)) / 86400e6 AS completo
      FROM c LEFT JOIN recepciones r ON r.id_movimiento = c.id_movimiento AND r.ts >= c.ts GROUP BY ALL)
SELECT id_proveedor, COUNT(*) AS pedidos, COUNT(plazo) AS recibidos, AVG(plazo) AS plazo_medio,
       quantile_disc(plazo, 0.5) AS plazo_mediano, quantile_disc(plazo, 0.9) AS plazo_p90, AVG(completo) AS plazo_completo
FROM a GROUP BY id_proveedor
"""


def reconcile_receipts(movimientos: DataFrame, recepciones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each purchase request got of what it asked for, and the receipts that do not count, with the reason.

    Receipts that agree in request, quantity and time are one delivery, entered more than once.
    """
    ordered = movimientos.where((F.col("tipo") == MOVE_PURCHASE) & F.col("id_producto").isNotNull() & F.col("cantidad").isNotNull())
    requests = ordered.select("id_movimiento", "id_proveedor", F.col("cantidad").alias("pedida")).distinct()
    same = ["id_movimiento", "cantidad_recibida", "ts"]
    copies = recepciones.groupBy(*same).agg(F.min("id_recepcion").alias("primera"), F.count("*").alias("veces"))
    received = copies.groupBy("id_movimiento").agg(F.count("*").alias("entregas"),
                                                   F.coalesce(F.sum("cantidad_recibida"), F.lit(0)).alias("recibida"))
    got, asked = F.coalesce("recibida", F.lit(0)), F.col("pedida")
    state = (F.when(F.col("entregas").isNull(), "SIN_RECIBIR").when(got < asked, "PARCIAL").when(got == asked, "COMPLETA")
             .otherwise("EXCESO"))
    result = requests.join(received, "id_movimiento", "left").select(
        "id_movimiento", "id_proveedor", "pedida", F.coalesce("entregas", F.lit(0)).alias("entregas"), got.alias("recibida"),
        (asked - got).alias("pendiente"), state.alias("estado"))

    firsts = copies.where("veces > 1").select(*[F.col(c).alias(f"_{c}") for c in same], "primera")
    repeated = recepciones.join(firsts, (F.col("id_movimiento") == F.col("_id_movimiento")) & F.col("ts").eqNullSafe(F.col("_ts"))
                                & F.col("cantidad_recibida").eqNullSafe(F.col("_cantidad_recibida")), "left")
    known = requests.select("id_movimiento", F.lit(True).alias("pedido"))
    reason = (F.when(F.col("pedido").isNull(), "SIN_PEDIDO").when(F.col("id_recepcion") != F.col("primera"), "REPETIDA"))
    return result, (repeated.join(known, "id_movimiento", "left").select(*recepciones.columns, reason.alias("motivo"))
                    .where("motivo IS NOT NULL"))


RECONCILE_RECEIPTS_SQL = """
WITH m AS (SELECT DISTINCT id_movimiento, id_proveedor, cantidad AS pedida FROM movimientos
           WHERE tipo = 'COMPRA' AND id_producto IS NOT NULL AND cantidad IS NOT NULL),
r AS (SELECT id_movimiento, COUNT(*) AS entregas, COALESCE(SUM(cantidad_recibida), 0) AS recibida
      FROM (SELECT DISTINCT id_movimiento, cantidad_recibida, ts FROM recepciones) GROUP BY id_movimiento)
SELECT m.*, CAST(COALESCE(entregas, 0) AS BIGINT) AS entregas, CAST(COALESCE(recibida, 0) AS BIGINT) AS recibida,
       CAST(pedida - COALESCE(recibida, 0) AS BIGINT) AS pendiente,
       CASE WHEN entregas IS NULL THEN 'SIN_RECIBIR' WHEN recibida < pedida THEN 'PARCIAL' WHEN recibida = pedida THEN 'COMPLETA'
            ELSE 'EXCESO' END AS estado
FROM m LEFT JOIN r USING (id_movimiento)
"""


def _recent_lines(ventas: DataFrame, detalle_ventas: DataFrame, as_of: datetime) -> DataFrame:
    """Counted sale lines of the last DEMAND_DAYS days."""
    now = as_timestamp_literal(as_of)
    recent = ventas.where((F.col("fecha_venta") < now) & (F.col("fecha_venta") >= now - F.expr(f"INTERVAL {DEMAND_DAYS} DAYS")))
    return counted_lines(recent, detalle_ventas, ("fecha_venta",))


def plan_stock_transfers(productos: DataFrame, inventario: DataFrame, ventas: DataFrame, detalle_ventas: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF, cover_days: int = 30, keep_days: int = 60) -> DataFrame:
    """Transfers that cover what warehouses will lack within ``cover_days`` from what others will not sell within ``keep_days``.

    Daily demand is that of the last 13 weeks.  For each active product the spare units, from the warehouse with most of
    them on, and the missing units, from the one that runs out first on, are numbered; equal numbers meet.  So no unit
    moves twice and every origin keeps its own demand.  Unknown balances neither give nor take.  A warehouse without sales lacks units
    only when its balance is negative; it is served last, and has no days until it runs out (NULL).  A product has one row for
    each warehouse, so its windows are small.
    """
    slot = ["id_producto", "id_bodega"]
    demand = _recent_lines(ventas, detalle_ventas, as_of).groupBy(*slot).agg(
        (F.greatest(F.sum("cantidad"), F.lit(0)) / DEMAND_DAYS).alias("venta_diaria"))
    stock = distinct_rows(inventario, "inventario_bodega").select(*slot, "stock_actual", F.lit(True).alias("existe"))
    active = productos.where(F.col("estado") == PRODUCT_ACTIVE).select("id_producto")
    slots = (stock.join(demand, slot, "full").join(active, "id_producto", "left_semi")
             .where("stock_actual IS NOT NULL OR existe IS NULL")
             .select(*slot, F.coalesce("stock_actual", F.lit(0)).alias("stock"), F.coalesce("venta_diaria", F.lit(0.0)).alias("venta_diaria")))
    needs = F.ceil(F.col("venta_diaria") * cover_days) - F.col("stock")
    spare = F.col("stock") - F.ceil(F.col("venta_diaria") * keep_days)

    def numbered(units: Column, side: str, *order: Column) -> DataFrame:
        window = Window.partitionBy("id_producto").orderBy(*order, "id_bodega").rowsBetween(Window.unboundedPreceding, 0)
        return (slots.withColumn("unidades", units).where("unidades > 0").withColumn("hasta", F.sum("unidades").over(window))
                .select("id_producto", *[F.col(c).alias(f"{c}_{side}") for c in ("id_bodega", "stock", "venta_diaria", "unidades", "hasta")]))

    origins = numbered(spare, "origen", F.desc("unidades"))
    goals = numbered(needs, "destino", F.asc_nulls_last(F.try_divide("stock", "venta_diaria")))
    first = F.greatest(F.col("hasta_origen") - F.col("unidades_origen"), F.col("hasta_destino") - F.col("unidades_destino"))
    moved = F.least("hasta_origen", "hasta_destino") - first
    return origins.join(goals, "id_producto").where(moved > 0).select(
        "id_producto", F.col("id_bodega_origen"), "id_bodega_destino", moved.cast("bigint").alias("cantidad"),
        F.col("stock_origen"), F.col("stock_destino"),
        F.try_divide("stock_destino", "venta_diaria_destino").alias("dias_hasta_agotarse"))


def plan_purchase_orders(productos: DataFrame, inventario: DataFrame, movimientos: DataFrame, recepciones: DataFrame,
                         ventas: DataFrame, detalle_ventas: DataFrame, as_of: datetime = DEFAULT_AS_OF, review_days: int = 28,
                         safety: float = 1.65) -> DataFrame:
    """What to order within the next ``review_days``: product, supplier, day, units, and what that rests on.

    A product is due when its stock and the goods on their way fall to its reorder point: expected demand over the lead time, plus
    ``safety`` standard deviations of it, and at least its minimum stock.  The order fills up to what ``review_days`` more will
    need.  Demand is that of the last 13 weeks.  Of the suppliers that delivered a product, the one with the
    shortest 90th percentile of lead times gets the order, of equal ones the one with the smaller id.  Purchases still to come count
    as on their way until they are three times as late as their supplier's slow deliveries.
    """
    now = as_timestamp_literal(as_of)
    known = recepciones.where(F.col("ts") < now)
    requests = stage(_purchases(movimientos.where(F.col("ts") < now), "id_producto", "cantidad")
                     .where("id_producto IS NOT NULL AND id_proveedor IS NOT NULL AND cantidad > 0"), "purchase-requests")
    suppliers = stage(supplier_lead_times(movimientos.where(F.col("ts") < now), known)
                      .where("plazo_p90 IS NOT NULL").select("id_proveedor", "plazo_p90"), "supplier-times")

    # A receipt keyed in twice has a new id but the same request, time and quantity.
    received = (known.select("id_movimiento", "ts", "cantidad_recibida").distinct().groupBy("id_movimiento")
                .agg(F.sum("cantidad_recibida").alias("recibida")))
    with_times = requests.join(suppliers, "id_proveedor").join(received, "id_movimiento", "left")
    age = _days(F.timestamp_diff("MICROSECOND", F.col("ts"), now))
    open_units = F.when(age <= F.col("plazo_p90") * 3, F.greatest(F.col("cantidad") - F.coalesce("recibida", F.lit(0)), F.lit(0)))
    sources = with_times.groupBy("id_producto").agg(
        F.coalesce(F.sum(open_units), F.lit(0)).alias("en_camino"),
        F.min(F.when(F.col("recibida").isNotNull(), F.struct("plazo_p90", "id_proveedor"))).alias("mejor"))

    weeks = DEMAND_DAYS // 7
    week = F.floor(_days(F.timestamp_diff("MICROSECOND", F.col("fecha_venta"), now)) / 7)
    weekly = (_recent_lines(ventas, detalle_ventas, as_of).groupBy("id_producto", week.alias("semana"))
              .agg(F.sum("cantidad").cast("double").alias("unidades")))
    mean = F.sum("unidades") / weeks
    demand = weekly.groupBy("id_producto").agg(
        (mean / 7).alias("venta_diaria"), F.greatest(F.sum(F.col("unidades") ** 2) / weeks - mean ** 2, F.lit(0.0)).alias("varianza"))
    stock = distinct_rows(inventario, "inventario_bodega").groupBy("id_producto").agg(F.sum("stock_actual").alias("stock"))

    position = F.coalesce("stock", F.lit(0)) + F.col("en_camino")
    lead = F.col("mejor.plazo_p90")
    point = F.greatest(F.ceil(F.col("venta_diaria") * lead + safety * F.sqrt(F.col("varianza") * lead / 7)),
                       F.coalesce("stock_minimo", F.lit(0)))
    wait = F.greatest(F.floor((F.col("posicion") - F.col("punto_pedido")) / F.col("venta_diaria")), F.lit(0))
    return (productos.where(F.col("estado") == PRODUCT_ACTIVE).select("id_producto", "stock_minimo")
            .join(demand.where("venta_diaria > 0"), "id_producto").join(sources.where("mejor IS NOT NULL"), "id_producto")
            .join(stock, "id_producto", "left")
            .select("*", position.alias("posicion"), point.alias("punto_pedido"))
            .withColumn("espera", wait).where(F.col("espera") < review_days)
            .select("id_producto", F.col("mejor.id_proveedor").alias("id_proveedor"),
                    F.date_add(now.cast("date"), F.col("espera").cast("int")).alias("fecha_pedido"),
                    (F.greatest(F.col("punto_pedido") - F.col("posicion"), F.lit(0))
                     + F.ceil(F.col("venta_diaria") * review_days)).cast("bigint").alias("cantidad"),
                    F.coalesce("stock", F.lit(0)).alias("stock"), "en_camino", F.col("punto_pedido").cast("bigint"),
                    "venta_diaria", lead.alias("plazo_dias")))
