"""Planning analytics: demand forecast, customer segments, stock-out risk, anomalies.

Each model reduces the history to a few sums per series with ordinary Spark
aggregates (partial aggregation before the shuffle) and evaluates a closed
form on them, so no series is ever gathered into one task and no Python runs.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import MOVE_SALE, MOVE_TRANSFER, as_timestamp_literal
from stockflow.operators import ledger
from stockflow.operators.events import EVENT_STOCK_CHANGE
from stockflow.operators.sales import counted_sales, sale_lines
from stockflow.sources.tables import distinct_rows

DEFAULT_AS_OF = datetime(2026, 9, 1, 0, 0, 0)


# --- Demand forecast -----------------------------------------------------------------------

def weekly_demand_fit(ventas: DataFrame, detalle_ventas: DataFrame, productos: DataFrame,
                      as_of=DEFAULT_AS_OF, fit_weeks: int = 12) -> DataFrame:
    """Least-squares trend of weekly units per (product, warehouse).

    The fit covers the ``fit_weeks`` whole weeks (Monday to Sunday) before the
    week of ``as_of``, weeks without sales counting as zero.  With week index
    ``x = 0 .. W-1`` fixed, the slope needs only ``sum(y)`` and ``sum(x*y)``,
    and weeks without sales add nothing to either, so no calendar of empty
    weeks has to be built.
    """
    w = int(fit_weeks)
    this_week = F.date_trunc("week", as_timestamp_literal(as_of)).cast("date")
    start = F.date_sub(this_week, 7 * w)
    headers = counted_sales(ventas).select(
        "id_venta", F.date_trunc("week", "fecha_venta").cast("date").alias("semana"))
    headers = headers.filter(F.col("semana") < this_week)
    lines = (sale_lines(detalle_ventas).select("id_venta", "id_producto", "id_bodega", "cantidad")
             .join(productos.select("id_producto"), "id_producto", "left_semi")
             .join(headers, "id_venta"))
    x = (F.datediff("semana", start) / 7).cast("int")
    # Earlier sales add nothing to the fit, but their series are forecast too.
    units = F.when(F.col("semana") >= start, F.coalesce("cantidad", F.lit(0))).otherwise(0)
    sums = lines.groupBy("id_producto", "id_bodega").agg(
        F.sum(units).cast("double").alias("sy"), F.sum(x * units).cast("double").alias("sxy"))
    x_mean = (w - 1) / 2.0
    sxx = w * (w * w - 1) / 12.0
    slope = (F.col("sxy") - F.lit(x_mean) * F.col("sy")) / F.lit(sxx) if w > 1 else F.lit(0.0)
    return sums.select("id_producto", "id_bodega", slope.alias("tendencia"),
                       (F.col("sy") / F.lit(float(w)) - slope * F.lit(x_mean)).alias("intercepto"),
                       this_week.alias("semana_actual"), F.lit(w).alias("semanas_ajuste"))


def forecast_product_demand(ventas: DataFrame, detalle_ventas: DataFrame, productos: DataFrame,
                            as_of=DEFAULT_AS_OF, fit_weeks: int = 12, horizon: int = 4) -> DataFrame:
    """Forecast weekly units per product and warehouse for the next ``horizon`` weeks.

    The forecast is the average weekly level of the fit window (weeks without
    sales count as zero).  Demand per warehouse slot is sparse and
    intermittent, and on held-out weeks the plain level had a lower squared
    error than extending the fitted trend, so the trend is reported in
    ``tendencia_semanal`` for planners but not extrapolated.  Every series
    that ever sold has rows; without sales in the window its forecast is zero.
    """
    fit = weekly_demand_fit(ventas, detalle_ventas, productos, as_of, fit_weeks)
    h = F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("horizonte")
    level = F.col("intercepto") + F.col("tendencia") * (F.col("semanas_ajuste") - 1) / 2
    return fit.select("*", h).select(
        "id_producto", "id_bodega",
        F.date_add("semana_actual", (F.col("horizonte") - 1) * 7).alias("semana_inicio"),
        F.col("horizonte").cast("int"), F.greatest(F.lit(0.0), level).alias("unidades_previstas"),
        F.col("tendencia").alias("tendencia_semanal"))


# --- Customer segments ---------------------------------------------------------------------

SEGMENT_ORDER = ["CAMPEONES", "LEALES", "NUEVOS", "EN_RIESGO", "PERDIDOS", "REGULARES"]


def _score(col: Column, cuts: list, higher_is_better: bool = True) -> Column:
    """1..5 by quintile cut points (``cuts`` ascending); 5 is best."""
    expr = F.lit(5)
    for i in reversed(range(4)):
        expr = F.when(col <= F.lit(cuts[i]), F.lit(i + 1)).otherwise(expr)
    return expr if higher_is_better else F.lit(6) - expr


def customer_activity(clientes: DataFrame, ventas: DataFrame, detalle_ventas: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency (days), frequency (sales) and value per customer of ``clientes``."""
    per_sale = sale_lines(detalle_ventas).groupBy("id_venta").agg(F.sum("importe").alias("importe"))
    end = as_timestamp_literal(as_of)
    headers = counted_sales(ventas).filter(F.col("fecha_venta") < end).select(
        "id_venta", "id_cliente", "fecha_venta")
    per_customer = (per_sale.join(headers, "id_venta").groupBy("id_cliente")
                    .agg(F.max("fecha_venta").alias("ultima"), F.count(F.lit(1)).alias("frecuencia"),
                         F.sum("importe").cast("decimal(22,2)").alias("valor")))
    return clientes.select("id_cliente").join(per_customer, "id_cliente", "left").select(
        "id_cliente", F.datediff(F.to_date(end), F.to_date("ultima")).alias("recencia_dias"),
        "frecuencia", "valor")


def customer_segments(clientes: DataFrame, ventas: DataFrame, detalle_ventas: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM segments: quintile scores of recency, frequency and value, then named groups.

    Quintile cut points come from one pass of a mergeable quantile sketch over
    all buying customers; only those twelve numbers reach the driver.
    """
    activity = customer_activity(clientes, ventas, detalle_ventas, as_of)
    buyers = activity.filter(F.col("frecuencia").isNotNull())
    q = [0.2, 0.4, 0.6, 0.8]
    cuts = buyers.agg(F.percentile_approx("recencia_dias", q, 10000).alias("r"),
                      F.percentile_approx("frecuencia", q, 10000).alias("f"),
                      F.percentile_approx(F.col("valor").cast("double"), q, 10000).alias("m")).first()
    if cuts["r"] is None:
        cuts = {"r": [0] * 4, "f": [0] * 4, "m": [0.0] * 4}
    r = _score(F.col("recencia_dias"), list(cuts["r"]), higher_is_better=False)
    f = _score(F.col("frecuencia"), list(cuts["f"]))
    m = _score(F.col("valor").cast("double"), list(cuts["m"]))
    scored = activity.select("*", r.alias("puntaje_r"), f.alias("puntaje_f"), m.alias("puntaje_m"))
    pr, pf, pm = F.col("puntaje_r"), F.col("puntaje_f"), F.col("puntaje_m")
    segment = (F.when(F.col("frecuencia").isNull(), F.lit("SIN_COMPRAS"))
               .when((pr >= 4) & (pf >= 4) & (pm >= 4), F.lit("CAMPEONES"))
               .when(pf >= 4, F.lit("LEALES"))
               .when((pr >= 4) & (pf <= 2), F.lit("NUEVOS"))
               .when((pr <= 2) & (pf >= 3), F.lit("EN_RIESGO"))
               .when((pr <= 2) & (pf <= 2), F.lit("PERDIDOS"))
               .otherwise(F.lit("REGULARES")))
    no_buy = F.col("frecuencia").isNull()
    return scored.select(
        "id_cliente", "recencia_dias", F.coalesce("frecuencia", F.lit(0)).cast("bigint").alias("frecuencia"),
        F.coalesce("valor", F.lit(0)).cast("decimal(22,2)").alias("valor"),
        *[F.when(~no_buy, F.col(c)).cast("int").alias(c) for c in ("puntaje_r", "puntaje_f", "puntaje_m")],
        segment.alias("segmento"))


# --- Stock-out risk ------------------------------------------------------------------------

def normal_cdf(z: Column) -> Column:
    """Standard normal CDF from a closed-form erf approximation (abs. error < 2e-4)."""
    a = 0.147
    x = z / F.lit(math.sqrt(2.0))
    x2 = x * x
    inner = F.sqrt(F.lit(1.0) - F.exp(-x2 * (F.lit(4 / math.pi) + F.lit(a) * x2) / (F.lit(1.0) + F.lit(a) * x2)))
    erf = F.signum(x) * inner
    return F.lit(0.5) * (F.lit(1.0) + erf)


def stockout_risk_scores(inventario: DataFrame, movimientos: DataFrame, productos: DataFrame,
                         as_of=DEFAULT_AS_OF, history_days: int = 90,
                         horizon_days: int = 14) -> DataFrame:
    """Probability that each stock slot runs out within ``horizon_days``.

    Daily outflow (sales and transfers to another warehouse) over the last
    ``history_days`` days gives a mean and variance per slot, days without
    outflow counting as zero; demand over the horizon is taken as normal with
    ``horizon`` times that mean and variance.  The risk is the chance that it
    exceeds the current balance: 1 for an empty or negative balance, NULL for
    an unknown (NULL) one.
    """
    end = as_timestamp_literal(as_of)
    start = end - F.expr(f"INTERVAL {int(history_days)} DAYS")
    out = (ledger.valid_requests(movimientos.select(*ledger.REQUEST_COLUMNS))
           .filter(((F.col("tipo") == MOVE_SALE)
                    | ((F.col("tipo") == MOVE_TRANSFER) & (F.col("id_bodega") != F.col("id_bodega_destino"))))
                   & (F.col("ts") >= start) & (F.col("ts") < end))
           .groupBy("id_producto", "id_bodega", F.to_date("ts").alias("dia"))
           .agg(F.sum("cantidad").cast("double").alias("q"))
           .groupBy("id_producto", "id_bodega")
           .agg(F.sum("q").alias("s1"), F.sum(F.col("q") * F.col("q")).alias("s2")))
    d = float(history_days)
    slots = (distinct_rows(inventario, "inventario_bodega")
             .join(productos.select("id_producto"), "id_producto", "left_semi")
             .select("id_producto", "id_bodega", "stock_actual")
             .join(out, ["id_producto", "id_bodega"], "left"))
    mean = F.coalesce(F.col("s1"), F.lit(0.0)) / F.lit(d)
    var = F.greatest(F.lit(0.0), F.coalesce(F.col("s2"), F.lit(0.0)) / F.lit(d) - mean * mean)
    h = float(horizon_days)
    mu_h, sd_h = mean * F.lit(h), F.sqrt(var * F.lit(h))
    stock = F.col("stock_actual").cast("double")
    prob = (F.when(F.col("stock_actual").isNull(), F.lit(None).cast("double"))
            .when(stock <= 0, F.lit(1.0))
            .when(sd_h == 0, F.when(mu_h > stock, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                                                      F.lit(1.0) - normal_cdf((stock - mu_h) / sd_h)))))
    return slots.select(
        "id_producto", "id_bodega", "stock_actual", mean.alias("demanda_diaria"),
        F.sqrt(var).alias("desviacion_diaria"), F.lit(int(horizon_days)).alias("horizonte_dias"),
        prob.alias("prob_quiebre"))


# --- Anomalies -----------------------------------------------------------------------------

# Modified z-score above which a size is unusual, and the hour share below which a time is.
# For that test every hour counts once more than seen, so that a short history proves little.
Z_LIMIT = 3.5
RARE_HOUR_SHARE = 0.02


def _ntz_as_utc(col: str) -> Column:
    return F.make_timestamp_ltz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.minute(col), F.date_part(F.lit("SECOND"), F.col(col)), F.lit("UTC"))


def histogram_quantile(hist: DataFrame, key: list[str], value: str, count: str, q: float) -> DataFrame:
    """Exact ``q`` quantile per ``key`` from a histogram of (value, count) rows.

    The quantile is the smallest value whose cumulative count reaches
    ``ceil(q * n)``.  The window runs over a key's distinct values only, so
    its size is bounded by the value range, not by the key's row count.
    """
    w = Window.partitionBy(*key).orderBy(value)
    cum = F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(count).over(Window.partitionBy(*key))
    ranked = hist.select(*key, value, cum.alias("_cum"), total.alias("_n"))
    target = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(q)))
    return ranked.groupBy(*key).agg(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias("q"),
                                   F.first("_n").alias("n"))


def robust_scores(records: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Modified z-score of ``valor`` and share of the record's UTC hour, per product.

    Records are reduced once to a histogram per (product, value, hour); the
    exact median, median absolute deviation and hour shares are computed from
    that small table, and one join brings them back to the records.  A product
    holding a third of all rows is aggregated in parallel like any other.
    """
    key = key or ["id_producto"]
    hist = records.groupBy(*key, "valor", "hora_utc").agg(F.count(F.lit(1)).alias("c"))
    values = hist.groupBy(*key, "valor").agg(F.sum("c").alias("c"))
    med = histogram_quantile(values, key, "valor", "c", 0.5).select(
        *key, F.col("q").alias("mediana"), "n")
    deviations = (values.join(med, key)
                  .select(*key, F.abs(F.col("valor") - F.col("mediana")).alias("d"), "c")
                  .groupBy(*key, "d").agg(F.sum("c").alias("c")))
    spread = (histogram_quantile(deviations, key, "d", "c", 0.5)
              .select(*key, F.col("q").alias("mad"))
              .join(deviations.groupBy(*key).agg(
                  (F.sum(F.col("d") * F.col("c")) / F.sum("c")).alias("meanad")), key))
    hours = hist.groupBy(*key, "hora_utc").agg(F.sum("c").alias("_h"))
    stats = med.join(spread, key)
    scale = (F.when(F.col("mad") > 0, F.col("mad") * F.lit(1.4826))
             .when(F.col("meanad") > 0, F.col("meanad") * F.lit(1.2533)))
    z = F.coalesce((F.col("valor") - F.col("mediana")) / scale, F.lit(0.0))
    share = F.col("_h") / F.col("n")
    return (records.join(stats, key).join(hours, [*key, "hora_utc"])
            .select("fuente", "id_registro", "id_producto", "momento", "valor", "hora_utc",
                    z.alias("puntaje_tamano"), share.alias("cuota_hora"),
                    ((F.abs(z) > Z_LIMIT) | ((F.col("_h") + 1) / (F.col("n") + 24) < RARE_HOUR_SHARE))
                    .alias("anomalo")))


def anomalous_stock_changes(events: DataFrame, movimientos: DataFrame) -> DataFrame:
    """Movement requests and stock-change events scored for unusual size or hour.

    Sizes are request quantities and reported changes (new minus old); each is
    compared with its own product's history of the same source and kind, since a
    purchase is many times the size of a sale.
    """
    moves = ledger.valid_requests(movimientos.select(*ledger.REQUEST_COLUMNS)).select(
        F.lit("MOVIMIENTO").alias("fuente"), "tipo", F.col("id_movimiento").alias("id_registro"),
        "id_producto", _ntz_as_utc("ts").alias("momento"), F.col("cantidad").alias("valor"),
        F.hour("ts").alias("hora_utc"))
    micros = F.unix_micros("fecha_evento")
    changes = (events.filter((F.col("tipo_evento") == EVENT_STOCK_CHANGE) & F.col("producto_id").isNotNull()
                             & F.col("cantidad_nueva").isNotNull() & F.col("cantidad_anterior").isNotNull()
                             & F.col("fecha_evento").isNotNull())
               .select(F.lit("EVENTO").alias("fuente"), F.col("tipo_evento").alias("tipo"), F.col("id_log").alias("id_registro"),
                       F.col("producto_id").alias("id_producto"), F.col("fecha_evento").alias("momento"),
                       (F.col("cantidad_nueva") - F.col("cantidad_anterior")).alias("valor"),
                       F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int").alias("hora_utc")))
    # Both sources are scored in one pass, each product against its own source's
    # history.  The records are staged once in the shared folder so the passes
    # below read them instead of re-parsing every document.
    from stockflow.session import stage

    records = stage(moves.unionByName(changes), "anomaly-records")
    return robust_scores(records, ["fuente", "tipo", "id_producto"])
