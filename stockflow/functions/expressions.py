"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the JVM; none of them calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case Spanish month names, January to December, as the warehouse stores them.
SPANISH_MONTHS = [
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
]
# Month names are blank-padded on the right to this width.
MONTH_NAME_WIDTH = 10

# Category name used when a product has none.
NO_CATEGORY = "SIN CATEGORIA"
# Stock status labels: sold out, critical, normal.
STATUS_SOLD_OUT = "AGOTADO"
STATUS_CRITICAL = "CRÍTICO"
STATUS_NORMAL = "NORMAL"
# Sale status values.
SALE_CANCELLED = "ANULADA"
SALE_COMPLETED = "COMPLETADA"
# Product status that counts as active (compared exactly).
PRODUCT_ACTIVE = "ACTIVO"
# Movement request types (compared exactly).
MOVE_PURCHASE = "COMPRA"
MOVE_SALE = "VENTA"
MOVE_TRANSFER = "TRANSFERENCIA"
MOVE_TYPES = [MOVE_PURCHASE, MOVE_SALE, MOVE_TRANSFER]
# Error codes of rejected requests.
ERR_SALE_SHORT = -20001
ERR_TRANSFER_SHORT = -20002
ERR_PRICE_NOT_ABOVE_COST = -20003
# Audit action of a stock update.
AUDIT_STOCK_UPDATE = "ACTUALIZACION_STOCK"


def spanish_month_name(date_col: Column) -> Column:
    """Upper-case Spanish name of the month of ``date_col``, padded to 10."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.rpad(F.element_at(names, F.month(date_col)), MONTH_NAME_WIDTH, " ")


def money(col: Column, precision: int = 12) -> Column:
    """Round to cents, halves away from zero, as a ``decimal(precision, 2)``."""
    return col.cast(f"decimal({precision},2)")


def line_amount(cantidad: str = "cantidad", precio: str = "precio_unitario",
                subtotal: str = "subtotal") -> Column:
    """Amount of a sale line: its stored subtotal, else quantity times price."""
    return F.coalesce(F.col(subtotal), money(F.col(cantidad) * F.col(precio)))


def percent_factor(pct) -> Column:
    """Exact decimal literal ``1 + pct/100`` for a percentage (may be fractional)."""
    factor = Decimal(1) + Decimal(str(pct)) / Decimal(100)
    return F.lit(factor)


def as_timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from text or a datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")
