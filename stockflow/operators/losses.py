"""Sales lost for lack of stock, and stock lost between counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import MOVE_PURCHASE, MOVE_SALE, MOVE_TRANSFER
from stockflow.functions.running import running_sums
from stockflow.operators import ledger
from stockflow.session import stage

SLOT = ["id_producto", "id_bodega"]


def lost_sales(inventario: DataFrame, movimientos: DataFrame) -> DataFrame:
    """Rejected sales: the missing units, their value, and the warehouse that could have served each at that moment.

    The replay holds all balances of a product when it rejects a sale, so it names the alternative itself.
    """
    detail = ledger.replay_movements_detail(inventario, movimientos, alternatives=True)
    # Written once, so that reading the result again does not run the replay again.
    rejected = stage(detail.where((F.col("fila") == "R") & ~F.col("aceptado") & (F.col("tipo") == MOVE_SALE))
                     .select(F.col("id_evento").alias("id_movimiento"), *SLOT, "cantidad", "saldo_antes", "id_bodega_alternativa",
                             "saldo_alternativo"), "rejected-sales")
    # Dealt by request, so that the join needs no second shuffle.
    prices = (movimientos.where(F.col("tipo") == MOVE_SALE).select("id_movimiento", "precio_unitario")
              .repartition("id_movimiento").distinct())
    return rejected.join(prices, "id_movimiento").select(
        "id_movimiento", *SLOT, "cantidad", (F.col("cantidad") - F.coalesce("saldo_antes", F.lit(0))).alias("faltan"),
        (F.col("cantidad") * F.col("precio_unitario")).cast("decimal(24,2)").alias("importe"),
        "id_bodega_alternativa", "saldo_alternativo")


def count_shrinkage(conteos: DataFrame, inventario: DataFrame, movimientos: DataFrame, productos: DataFrame) -> DataFrame:
    """Stock lost or found between consecutive counts of a slot, beyond what accepted movements explain, at cost."""
    moved = ledger.replay_movements_detail(inventario, movimientos).where((F.col("fila") == "R") & F.col("aceptado"))
    units = F.when(F.col("tipo") == MOVE_PURCHASE, F.col("cantidad")).otherwise(-F.col("cantidad"))
    steps = F.array(F.struct("id_bodega", units.alias("neto"), F.lit(1).alias("paso")),
                    F.when(F.col("tipo") == MOVE_TRANSFER, F.struct(F.col("id_bodega_destino").alias("id_bodega"),
                                                                    F.col("cantidad").alias("neto"), F.lit(2).alias("paso"))))
    # Written once: putting rows in order reads them twice, and would run the replay twice.
    moves = stage(moved.select("id_producto", "ts", F.col("id_evento").alias("id"), F.inline(F.filter(steps, lambda s: s.isNotNull()))),
                  "accepted-moves")
    counts = (conteos.where("stock_contado IS NOT NULL").groupBy(*SLOT, "ts")
              .agg(F.max(F.struct("id_conteo", "stock_contado")).alias("conteo"))
              .select(*SLOT, "ts", F.col("conteo.id_conteo").alias("id"), F.col("conteo.stock_contado").alias("stock_contado"),
                      F.lit(3).alias("paso")))  # A count sees all movements up to its own time.
    both = moves.unionByName(counts, allowMissingColumns=True).withColumn("es_conteo", F.col("paso") == 3)
    placed = running_sums(both, SLOT, ["ts", "es_conteo", "id", "paso"], {"acumulado": "neto"}).where("es_conteo")

    window = Window.partitionBy(*SLOT).orderBy("ts")
    previous = {name: F.lag(name).over(window) for name in ("ts", "acumulado", "stock_contado")}
    pairs = placed.select("id", *SLOT, previous["ts"].alias("desde"), F.col("ts").alias("hasta"),
                          (F.col("acumulado") - previous["acumulado"]).cast("bigint").alias("movido"),
                          previous["stock_contado"].alias("anterior"), "stock_contado").where("desde IS NOT NULL")
    expected = F.col("anterior") + F.col("movido")
    lost = F.col("stock_contado") - expected
    return pairs.join(productos.select("id_producto", "precio_compra"), "id_producto", "left").select(
        F.col("id").alias("id_conteo"), *SLOT, "desde", "hasta", "movido", expected.alias("esperado"), "stock_contado",
        lost.alias("diferencia"), (lost * F.col("precio_compra")).cast("decimal(24,2)").alias("valor"))
