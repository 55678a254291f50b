"""Customers over time, and customers recorded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.sales import COUNTED_LINES_SQL, counted_lines


def customer_cohorts(ventas: DataFrame, detalle_ventas: DataFrame) -> DataFrame:
    """How many customers of each month of first purchase are active some months later, and what they spend.

    Lines are first summed up by customer and month, so the windows see a row for each month of a customer.
    """
    months = (counted_lines(ventas, detalle_ventas, ("id_cliente", "fecha_venta"))
              .groupBy("id_cliente", F.trunc("fecha_venta", "month").alias("mes")).agg(F.sum("importe").alias("importe")))
    joined = months.withColumn("cohorte", F.min("mes").over(Window.partitionBy("id_cliente")))
    later = F.months_between("mes", "cohorte").cast("int")
    cells = joined.groupBy("cohorte", later.alias("meses")).agg(
        F.count("*").alias("clientes"), F.sum("importe").cast("decimal(22,2)").alias("importe"))
    # Everyone is active in the first month, so that cell has the whole cohort.
    size = F.max("clientes").over(Window.partitionBy("cohorte"))
    return cells.select("cohorte", "meses", "clientes", (F.col("clientes") / size).alias("cuota"), "importe")


CUSTOMER_COHORTS_SQL = f"""
WITH m AS (SELECT id_cliente, CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, SUM(importe) AS importe
           FROM ({COUNTED_LINES_SQL}) GROUP BY ALL),
f AS (SELECT *, MIN(mes) OVER (PARTITION BY id_cliente) AS cohorte FROM m),
s AS (SELECT cohorte, COUNT(DISTINCT id_cliente) AS todos FROM f GROUP BY cohorte)
SELECT cohorte, CAST(date_diff('month', cohorte, mes) AS INTEGER) AS meses, COUNT(*) AS clientes,
       COUNT(*) / ANY_VALUE(todos) AS cuota, CAST(SUM(importe) AS DECIMAL(22,2)) AS importe
FROM f JOIN s USING (cohorte) GROUP BY cohorte, meses
"""


def principal_customers(clientes: DataFrame) -> DataFrame:
    """``(id_cliente, id_principal)``: the record with the smallest id among those with one identification.

    Identifications are compared without blanks and dashes; customers without any stay alone.
    """
    key = F.regexp_replace("identificacion", "[ -]", "")
    keyed = clientes.select("id_cliente", F.when(key != "", key).alias("clave"))
    first = (keyed.where("clave IS NOT NULL").groupBy("clave")
             .agg(F.min("id_cliente").alias("id_principal"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return keyed.join(first, "clave", "left").select("id_cliente", F.coalesce("id_principal", "id_cliente").alias("id_principal"))


def merge_customers(clientes: DataFrame, ventas: DataFrame, principals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``clientes`` with the principal records only, and ``ventas`` with their ids; sales of unknown customers keep theirs."""
    moved = principals.where("id_principal != id_cliente")
    kept = clientes.join(moved.select("id_cliente"), "id_cliente", "left_anti").select(*clientes.columns)
    sales = ventas.join(moved, "id_cliente", "left").withColumn("id_cliente", F.coalesce("id_principal", "id_cliente"))
    return kept, sales.select(*ventas.columns)


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT id_cliente, NULLIF(regexp_replace(identificacion, '[ -]', '', 'g'), '') AS clave FROM clientes),
n AS (SELECT id_cliente, COUNT(*) AS ventas FROM ventas GROUP BY id_cliente)
SELECT id_cliente, CASE WHEN clave IS NULL THEN id_cliente ELSE MIN(id_cliente) OVER (PARTITION BY clave) END AS id_principal,
       COALESCE(ventas, 0) AS ventas
FROM k LEFT JOIN n USING (id_cliente)
"""
