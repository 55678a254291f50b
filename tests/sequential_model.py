"""A plain sequential model of stock posting, used as the brute-force check in tests.

It applies requests one at a time over a dict of balances, in a single loop
over all products, exactly as the rules read; no partitioning, no Spark.
"""

from __future__ import annotations

import pyarrow.parquet as pq

MOVE_TYPES = ("COMPRA", "VENTA", "TRANSFERENCIA")


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def unique_by(rows: list[dict], key) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = key(r)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def valid(r: dict) -> bool:
    return (r["tipo"] in MOVE_TYPES and r["id_producto"] is not None and r["cantidad"] is not None
            and (r["tipo"] != "TRANSFERENCIA" or r["id_bodega_destino"] is not None))


def opening(base: str) -> dict:
    stock = {}
    for r in unique_by(load(base, "inventario_bodega"), lambda r: (r["id_producto"], r["id_bodega"])):
        stock[(r["id_producto"], r["id_bodega"])] = [r["stock_actual"], r["ultima_actualizacion"]]
    return stock


def run(base: str, types=MOVE_TYPES, order: str = "time", with_cancellations=False,
        with_counts=False):
    """Returns (verdicts by id, final stock dict, audit rows, touches)."""
    stock = opening(base)
    moves = [r for r in unique_by(load(base, "movimientos"), lambda r: r["id_movimiento"])
             if valid(r) and r["tipo"] in types]
    events = [((r["ts"], 1, r["id_movimiento"], 0), "M", r) for r in moves]
    if with_cancellations:
        lines = unique_by(load(base, "detalle_ventas"), lambda r: r["id_detalle_venta"])
        by_sale = {}
        for line in lines:
            by_sale.setdefault(line["id_venta"], []).append(line)
        for a in load(base, "anulaciones"):
            for line in by_sale.get(a["id_venta"], []):
                events.append(((a["ts"], 2, a["id_anulacion"], line["id_detalle_venta"]), "A",
                               dict(line, ts=a["ts"])))
    if with_counts:
        for c in load(base, "conteos_stock"):
            if c["stock_contado"] is not None:
                events.append(((c["ts"], 3, c["id_conteo"], 0), "C", c))
    if order == "time":
        events.sort(key=lambda e: e[0])
    else:
        events.sort(key=lambda e: e[0][2])
    verdicts, audit, touches = {}, [], []

    def update(key, delta, ts, step, ident, create):
        if key in stock:
            old = stock[key][0]
            new = None if old is None else old + delta
            stock[key] = [new, ts]
            if old is not None and new is not None and old != new:
                audit.append((ident, step, key[0], key[1], old, new))
            touches.append((key, ts, new))
            return old, new
        if create:
            stock[key] = [delta, ts]
            touches.append((key, ts, delta))
            return None, delta
        return None, None

    for order_key, kind, r in events:
        ts = r["ts"]
        if kind == "A":
            key = (r["id_producto"], r["id_bodega"])
            if key in stock:
                old = stock[key][0]
                stock[key] = [None if old is None else old + r["cantidad"], ts]
            continue
        if kind == "C":
            key = (r["id_producto"], r["id_bodega"])
            if key in stock:
                stock[key][0] = r["stock_contado"]
            continue
        ident, tipo, q = r["id_movimiento"], r["tipo"], r["cantidad"]
        origin = (r["id_producto"], r["id_bodega"])
        if tipo == "COMPRA":
            before, after = update(origin, q, ts, 1, ident, True)
            verdicts[ident] = (True, None, before, after, None, None)
            continue
        have = stock[origin][0] if origin in stock else 0
        if have is not None and have < q:
            code = -20001 if tipo == "VENTA" else -20002
            cur = stock[origin][0] if origin in stock else None
            dest = (r["id_producto"], r["id_bodega_destino"])
            dcur = stock[dest][0] if (tipo == "TRANSFERENCIA" and dest in stock) else None
            verdicts[ident] = (False, code, cur, cur, dcur, dcur)
            continue
        before, after = update(origin, -q, ts, 1, ident, False)
        if tipo == "TRANSFERENCIA":
            dest = (r["id_producto"], r["id_bodega_destino"])
            dbefore, dafter = update(dest, q, ts, 2, ident, True)
            verdicts[ident] = (True, None, before, after, dbefore, dafter)
        else:
            verdicts[ident] = (True, None, before, after, None, None)
    return verdicts, stock, audit, touches
