"""Helpers to compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "categorias", "productos", "clientes", "inventario_bodega", "compras", "detalle_compras",
    "ventas", "detalle_ventas", "movimientos", "anulaciones", "conteos_stock", "logs_eventos", "recepciones",
]


def data_dir(name: str) -> str:
    """Folder of one data set (``sf0.001``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("o", v)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences when ``ordered``); else a summary."""
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    if ordered:
        if a == b:
            return None
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i}: spark {x} duck {y}"
        return f"lengths differ: spark {len(a)} duck {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return f"spark {len(a)} rows, duck {len(b)} rows; spark only {only_a}; duck only {only_b}"
