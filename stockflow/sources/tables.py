"""Readers for the operational tables of the inventory and sales system.

Every table is one parquet dataset named after the table inside a base
folder.  Schemas are given explicitly so no job pays for inference and a
drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Spark DDL schema of each operational table.
SCHEMAS: dict[str, str] = {
    "categorias": "id_categoria bigint, nombre string",
    "productos": (
        "id_producto bigint, nombre string, id_categoria bigint, "
        "precio_compra decimal(10,2), precio_venta decimal(10,2), "
        "stock_minimo bigint, estado string"
    ),
    "clientes": "id_cliente bigint, nombres string, apellidos string, identificacion string",
    "inventario_bodega": (
        "id_producto bigint, id_bodega bigint, stock_actual bigint, "
        "ultima_actualizacion timestamp_ntz"
    ),
    "compras": "id_compra bigint, id_proveedor bigint, numero_factura string, total decimal(12,2)",
    "detalle_compras": (
        "id_detalle_compra bigint, id_compra bigint, id_producto bigint, id_bodega bigint, "
        "cantidad bigint, precio_unitario decimal(10,2), subtotal decimal(12,2)"
    ),
    "ventas": (
        "id_venta bigint, id_cliente bigint, id_empleado bigint, numero_factura string, "
        "fecha_venta timestamp_ntz, total decimal(12,2), estado string"
    ),
    "detalle_ventas": (
        "id_detalle_venta bigint, id_venta bigint, id_producto bigint, id_bodega bigint, "
        "cantidad bigint, precio_unitario decimal(10,2), subtotal decimal(12,2)"
    ),
    "movimientos": (
        "id_movimiento bigint, ts timestamp_ntz, tipo string, id_producto bigint, "
        "id_bodega bigint, id_bodega_destino bigint, cantidad bigint, "
        "precio_unitario decimal(10,2), id_proveedor bigint, id_cliente bigint, "
        "id_empleado bigint, numero_factura string"
    ),
    "anulaciones": "id_anulacion bigint, id_venta bigint, ts timestamp_ntz",
    "conteos_stock": (
        "id_conteo bigint, id_producto bigint, id_bodega bigint, stock_contado bigint, "
        "ts timestamp_ntz"
    ),
    "logs_eventos": "id_log bigint, documento string",
    "recepciones": "id_recepcion bigint, id_movimiento bigint, cantidad_recibida bigint, ts timestamp_ntz",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one operational table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the operational tables of one base folder.

    ``Tables(spark, base).ventas`` reads ``<base>/ventas.parquet``.  Reading is
    lazy in Spark anyway; the object only saves repeating the path.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return sorted(SCHEMAS)


# Rows that repeat a whole record are delivery copies.  The tables promise that
# rows equal in these key columns are identical, so de-duplicating on the key
# is the same as a full-row distinct and hashes far fewer bytes.
COPY_KEYS: dict[str, list[str]] = {
    "inventario_bodega": ["id_producto", "id_bodega"],
    "detalle_ventas": ["id_detalle_venta"],
    "movimientos": ["id_movimiento"],
}


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop delivery copies of ``table`` (identical repeated rows count once).

    Sale lines are dealt by their sale, so joining or grouping them by sale
    afterwards needs no second shuffle.  Requests are compared by all columns of
    ``df``, so filters on any of them reach the scan: select the needed ones first.
    """
    if table == "detalle_ventas" and "id_venta" in df.columns:
        return df.repartition("id_venta").dropDuplicates(["id_venta", *COPY_KEYS[table]])
    if table == "movimientos":
        return df.distinct()
    return df.dropDuplicates(COPY_KEYS[table])
