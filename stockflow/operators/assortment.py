"""Which products matter most, and which sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.running import running_sums
from stockflow.operators.sales import COUNTED_LINES_SQL, counted_lines
from stockflow.session import stage

#: Products of a sale that are paired within one task; a larger sale is dealt to several.
BASKET_BLOCK = 500


def products_bought_together(ventas: DataFrame, detalle_ventas: DataFrame, min_ventas: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_ventas`` sales contain both.

    ``lift`` is how much more often a pair occurs than if both products were sold independently.  Products in
    fewer sales than ``min_ventas`` cannot form a pair, so they are left out before any pair is built.  The
    products of a very large sale are dealt to blocks, and each pair of blocks is worked on alone.
    """
    items = stage(counted_lines(ventas, detalle_ventas, ()).select("id_venta", "id_producto").distinct(), "baskets")
    sales = stage(items.groupBy("id_producto").agg(F.count("*").alias("ventas")).where(F.col("ventas") >= min_ventas),
                  "basket-products")
    common = items.join(sales.select("id_producto"), "id_producto", "left_semi")
    large = (common.groupBy("id_venta").agg(F.ceil(F.count("*") / BASKET_BLOCK).cast("int").alias("bloques"))
             .where("bloques > 1"))
    blocks = F.coalesce("bloques", F.lit(1))
    own = F.pmod(F.xxhash64("id_producto"), blocks).cast("int")
    dealt = (common.join(large, "id_venta", "left").select("id_venta", "id_producto", own.alias("bloque"),
                                                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("otro"))
             .groupBy("id_venta", F.least("bloque", "otro").alias("i"), F.greatest("bloque", "otro").alias("j"))
             .agg(F.collect_list(F.struct("id_producto", "bloque")).alias("productos")).where(F.size("productos") > 1))
    later = F.filter("productos", lambda b: (b["id_producto"] > F.col("a.id_producto"))
                     & ((F.col("i") == F.col("j")) | (b["bloque"] != F.col("a.bloque"))))
    pairs = (dealt.select("i", "j", "productos", F.explode("productos").alias("a"))
             .select(F.col("a.id_producto").alias("id_producto_a"), F.explode(later).alias("b"))
             .groupBy("id_producto_a", F.col("b.id_producto").alias("id_producto_b")).agg(F.count("*").alias("ventas_juntas"))
             .where(F.col("ventas_juntas") >= min_ventas))
    total = items.agg(F.count_distinct("id_venta").alias("total"))
    a, b = (sales.select(F.col("id_producto").alias(f"id_producto_{x}"), F.col("ventas").alias(f"ventas_{x}")) for x in "ab")
    together = F.col("ventas_juntas")
    return (pairs.join(a, "id_producto_a").join(b, "id_producto_b").join(F.broadcast(total))  # one row
            .select("id_producto_a", "id_producto_b", "ventas_juntas", (together / F.col("ventas_a")).alias("confianza_ab"),
                    (together / F.col("ventas_b")).alias("confianza_ba"),
                    (together * F.col("total") / (F.col("ventas_a").cast("double") * F.col("ventas_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH c AS (SELECT DISTINCT id_venta, id_producto FROM ({COUNTED_LINES_SQL})),
p AS (SELECT id_producto, COUNT(*) AS n FROM c GROUP BY id_producto),
j AS (SELECT a.id_producto AS a, b.id_producto AS b, COUNT(*) AS n
      FROM c a JOIN c b ON a.id_venta = b.id_venta AND a.id_producto < b.id_producto GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT j.a AS id_producto_a, j.b AS id_producto_b, j.n AS ventas_juntas, j.n / pa.n AS confianza_ab, j.n / pb.n AS confianza_ba,
       j.n * (SELECT COUNT(DISTINCT id_venta) FROM c) / (pa.n * pb.n) AS lift
FROM j JOIN p pa ON pa.id_producto = j.a JOIN p pb ON pb.id_producto = j.b
"""


def abc_classification(productos: DataFrame, ventas: DataFrame, detalle_ventas: DataFrame, a_percent: int = 80,
                       b_percent: int = 95) -> DataFrame:
    """Rank of every product by revenue, its running share of the total, and its class.

    Products are of class A while the better ones together have less than ``a_percent`` of all revenue, then of
    class B up to ``b_percent``, then C; products without revenue are C.  The one ranking over all products is summed up in parts.
    """
    revenue = counted_lines(ventas, detalle_ventas, ()).groupBy("id_producto").agg(F.sum("importe").alias("importe"))
    amounts = productos.select("id_producto").join(revenue, "id_producto", "left").select(
        "id_producto", F.coalesce("importe", F.lit(0)).cast("decimal(22,2)").alias("importe"))
    ranked = running_sums(amounts.select("*", (-F.col("importe")).alias("menos"), F.lit(1).alias("uno")), [],
                          ["menos", "id_producto"], {"puesto": "uno", "acumulado": "importe"})
    ranked = stage(ranked.select("id_producto", "importe", "puesto", "acumulado"), "abc-ranking")
    total = ranked.agg(F.sum("importe").alias("total"))
    before = F.col("acumulado") - F.col("importe")
    group = (F.when(F.col("importe") <= 0, "C").when(before * 100 < F.col("total") * a_percent, "A")
             .when(before * 100 < F.col("total") * b_percent, "B").otherwise("C"))
    share = F.when(F.col("total") != 0, F.col("acumulado").cast("double") / F.col("total").cast("double"))
    return ranked.join(F.broadcast(total)).select(  # one row
        "id_producto", "importe", F.col("puesto").cast("bigint"), share.alias("cuota_acumulada"), group.alias("clase"))


ABC_CLASSIFICATION_SQL = f"""
WITH r AS (SELECT p.id_producto, CAST(COALESCE(SUM(c.importe), 0) AS DECIMAL(22,2)) AS importe
           FROM productos p LEFT JOIN ({COUNTED_LINES_SQL}) c USING (id_producto) GROUP BY p.id_producto),
w AS (SELECT *, ROW_NUMBER() OVER o AS puesto, SUM(importe) OVER o AS acumulado, SUM(importe) OVER () AS total
      FROM r WINDOW o AS (ORDER BY importe DESC, id_producto))
SELECT id_producto, importe, puesto, CAST(acumulado AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cuota_acumulada,
       CASE WHEN importe <= 0 THEN 'C' WHEN (acumulado - importe) * 100 < total * 80 THEN 'A'
            WHEN (acumulado - importe) * 100 < total * 95 THEN 'B' ELSE 'C' END AS clase
FROM w
"""
