"""Cost and margin of sales, with units costed first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import MOVE_PURCHASE, MOVE_SALE
from stockflow.functions.running import running_maxima, running_sums
from stockflow.operators import ledger
from stockflow.session import stage
from stockflow.sources.tables import distinct_rows


def _accepted(inventario: DataFrame, movimientos: DataFrame) -> DataFrame:
    """Accepted purchase and sale requests that move units, with their price."""
    replayed = ledger.replay_movements_detail(inventario, movimientos)
    moved = replayed.where((F.col("fila") == "R") & F.col("aceptado") & F.col("tipo").isin(MOVE_PURCHASE, MOVE_SALE)
                           & (F.col("cantidad") > 0))
    prices = movimientos.select("id_movimiento", "precio_unitario").distinct()
    # Written once: putting rows in order reads them twice, and would run the replay twice.
    return stage(moved.select(F.col("id_evento").alias("id_movimiento"), "tipo", "id_producto", "cantidad", "ts")
                 .join(prices, "id_movimiento"), "accepted-moves")


def fifo_sales_margin(inventario: DataFrame, movimientos: DataFrame, productos: DataFrame) -> DataFrame:
    """Amount, cost and margin of every accepted sale.

    The units of a product form a queue: its opening stock at purchase cost, then its purchases in time order.  The
    nth unit sold costs what the nth unit of the queue cost.  A sale without enough units in the queue, or with a
    unit of unknown cost, has no cost.

    The queue gives a curve: what its first n units cost together.  Two points of it, before a sale's first
    unit and after its last, give the sale's cost.  Each point is found by one running maximum over purchases and points in
    order of units, so neither a product of any size nor a purchase of a million units is expanded or held together.
    """
    stock = (distinct_rows(inventario, "inventario_bodega").where("stock_actual > 0").groupBy("id_producto")
             .agg(F.sum("stock_actual").alias("cantidad"))
             .join(productos.select("id_producto", F.col("precio_compra").alias("precio_unitario")), "id_producto", "left")
             .withColumn("tipo", F.lit(MOVE_PURCHASE)))
    moves = _accepted(inventario, movimientos).unionByName(stock, allowMissingColumns=True)
    bought, quantity = F.col("tipo") == MOVE_PURCHASE, F.col("cantidad")
    price = F.col("precio_unitario")
    # Opening stock has neither time nor id, so it sorts before all requests.
    placed = running_sums(
        moves.withColumns({"entra": F.when(bought, quantity), "sale": F.when(~bought, quantity),
                           "paga": F.when(bought, quantity * price), "ignora": F.when(bought & price.isNull(), quantity)}),
        ["id_producto"], ["ts", "id_movimiento"],
        {"entradas": "entra", "salidas": "sale", "pagado": "paga", "ignoradas": "ignora"})

    known = F.coalesce(F.col("pagado") - F.col("paga"), F.col("pagado"))
    curve = F.struct((F.col("entradas") - quantity).alias("desde"), F.col("entradas").alias("hasta"), known.alias("pagado"),
                     (F.col("ignoradas") - F.coalesce("ignora", F.lit(0))).alias("ignoradas"), price.alias("precio"))
    ends = F.array(F.struct((F.col("salidas") - quantity).alias("unidad"), F.lit(-1).alias("signo")),
                   F.struct(F.col("salidas").alias("unidad"), F.lit(1).alias("signo")))
    points = (placed.where(bought).select("id_producto", (F.col("entradas") - quantity).alias("unidad"), curve.alias("tramo"))
              .unionByName(placed.where(~bought).select("id_producto", "id_movimiento", "cantidad", "precio_unitario", F.inline(ends)),
                           allowMissingColumns=True))
    found = running_maxima(points, ["id_producto"], ["unidad", "id_movimiento", "signo"], {"ultimo": "tramo"})

    beyond = F.col("unidad") - F.col("ultimo.desde")
    paid = F.coalesce(F.col("ultimo.pagado") + beyond * F.coalesce("ultimo.precio", F.lit(0)), F.lit(0))
    unknown = F.coalesce(F.col("ultimo.ignoradas") + F.when(F.col("ultimo.precio").isNull(), beyond).otherwise(0), F.lit(0))
    missing = F.coalesce(F.col("unidad") > F.col("ultimo.hasta"), F.lit(True)) & (F.col("signo") == 1)
    sales = found.where("signo IS NOT NULL").groupBy("id_movimiento", "id_producto", "cantidad", "precio_unitario").agg(
        F.sum(F.col("signo") * paid).alias("costo"), F.sum(F.col("signo") * unknown).alias("ignoradas"),
        F.bool_or(missing).alias("falta"))
    amount = (quantity * price).cast("decimal(24,2)")
    cost = F.when(~F.col("falta") & (F.col("ignoradas") == 0), F.col("costo")).cast("decimal(24,2)")
    return sales.select("id_movimiento", "id_producto", "cantidad", amount.alias("importe"), cost.alias("costo"),
                        (amount - cost).cast("decimal(24,2)").alias("margen"))
