"""Warehouse integrity counts on hand-built tables, and the publishing gate."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from stockflow.operators import warehouse as wh

DATE_SCHEMA = ("id_tiempo bigint, fecha date, anio int, trimestre int, mes int, nombre_mes string, "
               "dia int")
PRODUCT_SCHEMA = ("id_dim_producto bigint, id_producto_oltp bigint, nombre_producto string, "
                  "categoria string, precio_actual decimal(12,2)")
CUSTOMER_SCHEMA = ("id_dim_cliente bigint, id_cliente_oltp bigint, nombre_completo string, "
                   "identificacion string")
FACT_SCHEMA = ("id_fact_venta bigint, id_detalle_venta bigint, id_tiempo bigint, "
               "id_dim_producto bigint, id_dim_cliente bigint, fecha date, id_producto bigint, "
               "id_cliente bigint, cantidad_vendida bigint, monto_total decimal(14,2)")


def test_integrity_counts_each_rule(spark):
    day = dt.date(2025, 1, 2)
    dates = spark.createDataFrame([(1, day, 2025, 1, 1, "ENERO", 2), (1, day, 2025, 1, 1, "ENERO", 2)],
                                  DATE_SCHEMA)
    # Made-up rows: a NULL name, a name over 100 characters and a price past 8 integer digits.
    products = spark.createDataFrame(
        [(1, 10, None, "A", Decimal("1.00")), (2, 20, "x" * 101, "A", Decimal("2.00")),
         (3, 30, "ok", "A", Decimal("123456789.00"))], PRODUCT_SCHEMA)
    customers = spark.createDataFrame([(1, 100, "Ana Perez", "ID1")], CUSTOMER_SCHEMA)
    facts = spark.createDataFrame(
        [(1, 1, 1, 1, 1, day, 10, 100, 1, Decimal("1.00")),
         (1, 2, 1, 2, 1, day, 20, 100, 1, Decimal("1.00")),
         (2, 3, 9, 7, 5, day, 70, 500, 1, Decimal("1.00")),
         (3, 4, 1, 1, 1, None, 10, 100, 1, Decimal("1.00"))], FACT_SCHEMA)
    got = {(r["tabla"], r["regla"]): r["violaciones"]
           for r in wh.check_integrity(dates, products, customers, facts).collect()}
    assert got[("dim_tiempo", "PK")] == 1
    assert got[("dim_producto", "NOT_NULL")] == 1
    assert got[("dim_producto", "LONGITUD")] == 1
    assert got[("dim_producto", "PRECISION")] == 1
    assert got[("dim_cliente", "PK")] == 0
    assert got[("fact_ventas", "PK")] == 1
    assert got[("fact_ventas", "NOT_NULL")] == 1
    assert got[("fact_ventas", "FK_TIEMPO")] == 1
    assert got[("fact_ventas", "FK_PRODUCTO")] == 1
    assert got[("fact_ventas", "FK_CLIENTE")] == 1
