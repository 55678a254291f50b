"""Low-stock alerts against the sequential model, with a restart in between."""

import sequential_model as model
from compare import data_dir
from pyspark.sql import functions as F

from stockflow.sources.tables import SCHEMAS, Tables
from stockflow.streaming import alerts


def plain_alerts(base):
    """Alerts found by adding up each product's balances after every request in order of arrival."""
    minimum = {p["id_producto"]: p["stock_minimo"] for p in model.load(base, "productos")
               if p["estado"] == "ACTIVO" and p["stock_minimo"] is not None}
    verdicts, *_ = model.run(base, order="arrival")
    total = {}
    for (product, _), (units, _) in model.opening(base).items():
        total[product] = total.get(product, 0) + (units or 0)
    found = []
    for r in sorted(model.unique_by(model.load(base, "movimientos"), lambda r: r["id_movimiento"]), key=lambda r: r["id_movimiento"]):
        accepted, _, *balances = verdicts.get(r["id_movimiento"], (False, None))
        if accepted:
            before, after, target_before, target_after = (b or 0 for b in balances)
            old = total.get(r["id_producto"], 0)
            new = total[r["id_producto"]] = old + after - before + target_after - target_before
            low = minimum.get(r["id_producto"])
            if low is not None and old > low >= new:
                found.append((r["id_movimiento"], r["id_producto"], r["ts"], new, low))
    return found


def test_each_alert_once_across_a_restart(spark, tmp_path):
    base = data_dir("odd")
    t = Tables(spark, base)
    middle = t.movimientos.agg(F.percentile_approx("id_movimiento", 0.5)).first()[0]
    # The second part delivers some requests of the first one again.
    for part in (f"id_movimiento <= {middle}", f"id_movimiento > {middle - 200}"):
        t.movimientos.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        requests = spark.readStream.schema(SCHEMAS["movimientos"]).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed")
        alerts.start_low_stock_stream(requests, t.inventario_bodega, t.productos, f"{tmp_path}/out",
                                      f"{tmp_path}/checkpoint").awaitTermination()
    want = plain_alerts(base)
    assert want and sorted(map(tuple, alerts.low_stock_alerts(spark, f"{tmp_path}/out").collect())) == want
