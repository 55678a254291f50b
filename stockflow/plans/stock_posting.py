"""The whole stock posting job: validate, post in time order, publish a snapshot.

Layout under the posting folder::

    runs/run=<k>/cuarentena        invalid movement requests with their reason
    runs/run=<k>/rechazadas        rejected sales and transfers with their codes
    runs/run=<k>/compras           purchase headers of the purchase requests
    runs/run=<k>/detalle_compras   their lines
    runs/run=<k>/ventas            sale headers of the accepted sale requests
    runs/run=<k>/detalle_ventas    their lines
    runs/run=<k>/origen_ventas     the request behind each posted sale
    runs/run=<k>/ventas_anuladas   sales named by the cancellations, marked ANULADA
    runs/run=<k>/auditoria         one row per real change of an existing balance
    runs/run=<k>/aplicadas         (kind, id) of every request the run processed
    runs/run=<k>/inventario        closing stock snapshot
    _published/run=<k>.json        marker: run k is visible, with its counts

A run starts from the latest published snapshot (the given opening stock for
the first run) and processes only requests that no published run processed,
so repeating a run, or rerunning after a stop, applies no request twice.
Everything a run writes stays invisible until its marker is written, after
the checks: a run that stops midway, or fails a check, publishes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.expressions import (
    AUDIT_STOCK_UPDATE,
    MOVE_SALE,
    SALE_CANCELLED,
    SALE_COMPLETED,
    money,
)
from stockflow.operators import ledger, movements
from stockflow.operators.warehouse import assign_surrogate_keys, max_key
from stockflow.plans import storage
from stockflow.session import stage
from stockflow.sources.tables import SCHEMAS, distinct_rows

SNAPSHOT_COLUMNS = ["id_producto", "id_bodega", "stock_actual", "ultima_actualizacion"]
# Kinds of processed requests: movement, cancellation, physical count.
KIND_MOVEMENT, KIND_CANCELLATION, KIND_COUNT = "MOVIMIENTO", "ANULACION", "CONTEO"
OUTPUTS = ["cuarentena", "rechazadas", "compras", "detalle_compras", "ventas", "detalle_ventas",
           "origen_ventas", "ventas_anuladas", "auditoria", "aplicadas", "inventario"]


class PostingCheckError(Exception):
    """The new snapshot breaks a check; the run was not published."""


class PostingBook:
    """Read access to the published runs of one posting folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def published_runs(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.path}/_published")
        return sorted(int(n[4:-5]) for n in names if n.startswith("run=") and n.endswith(".json"))

    def current_run(self) -> int | None:
        runs = self.published_runs()
        return runs[-1] if runs else None

    def next_run(self) -> int:
        """A run number never used before, published or not."""
        used = [0] + self.published_runs()
        for name in storage.list_names(self.spark, f"{self.path}/runs"):
            if name.startswith("run=") and name[4:].isdigit():
                used.append(int(name[4:]))
        return max(used) + 1

    def output(self, name: str, run: int | None = None) -> DataFrame | None:
        run = self.current_run() if run is None else run
        return None if run is None else self.spark.read.parquet(f"{self.path}/runs/run={run}/{name}")

    def published(self, name: str) -> DataFrame | None:
        """The union of one output over all published runs."""
        frames = [self.output(name, r) for r in self.published_runs()]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def report(self, run: int | None = None) -> dict:
        run = self.current_run() if run is None else run
        return json.loads(storage.read_text(self.spark, f"{self.path}/_published/run={run}.json"))


def publish_tables(book: PostingBook, tables: dict[str, DataFrame]) -> int:
    """Write some tables as one new run; readers see all of them or, if the job stops, none.

    The run's report has the number of rows of each table.
    """
    run = book.next_run()

    def write(name: str) -> int:
        tables[name].write.parquet(f"{book.path}/runs/run={run}/{name}")
        return book.output(name, run).count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(zip(tables, pool.map(write, tables)))
    storage.write_text(book.spark, f"{book.path}/_published/run={run}.json", json.dumps({"run": run, "counts": counts}))
    return run


def _unprocessed(df: DataFrame, id_col: str, kind: str, applied: DataFrame | None) -> DataFrame:
    if applied is None:
        return df
    done = applied.filter(F.col("clase") == kind).select(F.col("id").alias(id_col))
    return df.join(done, id_col, "left_anti")


def _next_key(base: DataFrame, published: DataFrame | None, col: str) -> int:
    return max(max_key(base, col), max_key(published, col))


def run_posting(spark: SparkSession, inventario: DataFrame, movimientos: DataFrame,
                anulaciones: DataFrame, conteos: DataFrame, compras: DataFrame,
                detalle_compras: DataFrame, ventas: DataFrame, detalle_ventas: DataFrame,
                posting_path: str, on_step: Callable[[str], None] | None = None,
                movement_types: list[str] | None = None, with_cancellations: bool = True,
                with_counts: bool = True) -> dict:
    """Post every unprocessed request in time order and publish the closing snapshot.

    Movements follow the replay's rules, cancellations return each line of
    the named sale to an existing row, counts set an existing row; at equal
    time movements go first, then cancellations, then counts.  The same job
    posts a single kind of request: ``movement_types`` (default all) limits
    the movements, and ``with_cancellations`` / ``with_counts`` leave those
    out; what is left out is not marked processed.  ``on_step(name)`` is
    called for each output once all are written.  Returns the run's counts.
    """
    step = on_step or (lambda name: None)
    book = PostingBook(spark, posting_path)
    prev = book.current_run()
    opening = (book.output("inventario", prev) if prev is not None
               else distinct_rows(inventario, "inventario_bodega").select(*SNAPSHOT_COLUMNS))
    applied = book.published("aplicadas")
    run = book.next_run()
    root = f"{book.path}/runs/run={run}"

    def save(df: DataFrame, name: str) -> None:
        df.write.parquet(f"{root}/{name}")

    # Sales that earlier runs posted can be cancelled like those of the source tables.
    all_sales = ventas.unionByName(_or_empty(book, "ventas"))
    all_lines = detalle_ventas.unionByName(_or_empty(book, "detalle_ventas"))
    # The new requests feed five outputs: de-duplicated and filtered once, written once.
    wanted = movimientos
    if movement_types is not None:
        wanted = movimientos.filter(F.col("tipo").isin(list(movement_types)))
    requests = stage(_unprocessed(ledger.distinct_requests(wanted), "id_movimiento",
                                  KIND_MOVEMENT, applied), "posting-requests")
    cancels = _unprocessed(anulaciones if with_cancellations else anulaciones.filter(F.lit(False)),
                           "id_anulacion", KIND_CANCELLATION, applied)
    counts = _unprocessed(conteos if with_counts else conteos.filter(F.lit(False)),
                          "id_conteo", KIND_COUNT, applied)
    valid = requests.filter(ledger.valid_movement_filter())
    events = (ledger.movement_events(valid)
              .unionByName(ledger.cancellation_events(cancels, all_lines))
              .unionByName(ledger.count_events(counts)))
    # The replay feeds every output below: it is written once and read back.
    detail = stage(ledger.replay(ledger.opening_events(opening), events), "posting-replay")
    verdicts = ledger.request_verdicts(detail.filter(F.col("fase") == ledger.PHASE_MOVEMENT))

    def purchases() -> None:
        posted = movements.post_purchases(
            valid, compras.unionByName(_or_empty(book, "compras")),
            detalle_compras.unionByName(_or_empty(book, "detalle_compras")))
        headers, lines = movements.purchase_tables(posted)
        save(headers, "compras")
        save(lines, "detalle_compras")

    def sales() -> None:
        accepted = (verdicts.filter(F.col("aceptado") & (F.col("tipo") == MOVE_SALE))
                    .select("id_movimiento")
                    .join(valid.filter(F.col("tipo") == MOVE_SALE), "id_movimiento"))
        keyed = assign_surrogate_keys(accepted, ["id_movimiento"], "_rank", 0)
        # No table names the new sales yet: lines and cancellations of unknown sales must not become theirs.
        sale_start = max(max_key(df, "id_venta") for df in (all_sales, all_lines, anulaciones))
        line_start = _next_key(detalle_ventas, book.published("detalle_ventas"), "id_detalle_venta")
        sold = keyed.select(
            "*", (F.lit(sale_start) + F.col("_rank")).alias("id_venta"),
            (F.lit(line_start) + F.col("_rank")).alias("id_detalle_venta"),
            money(F.col("cantidad") * F.col("precio_unitario")).alias("importe"))
        save(sold.select("id_movimiento", "id_venta"), "origen_ventas")
        save(sold.select("id_venta", "id_cliente", "id_empleado", "numero_factura",
                         F.col("ts").alias("fecha_venta"), F.col("importe").alias("total"),
                         F.lit(SALE_COMPLETED).alias("estado")), "ventas")
        save(sold.select("id_detalle_venta", "id_venta", "id_producto", "id_bodega", "cantidad",
                         "precio_unitario", F.col("importe").alias("subtotal")), "detalle_ventas")

    processed = (requests.select(F.lit(KIND_MOVEMENT).alias("clase"), F.col("id_movimiento").alias("id"))
                 .unionByName(cancels.select(F.lit(KIND_CANCELLATION).alias("clase"),
                                             F.col("id_anulacion").alias("id")))
                 .unionByName(counts.select(F.lit(KIND_COUNT).alias("clase"),
                                            F.col("id_conteo").alias("id"))))
    tasks = [
        lambda: save(ledger.quarantined_requests(requests), "cuarentena"),
        lambda: save(rejections(detail), "rechazadas"),
        purchases,
        sales,
        lambda: save(all_sales.join(cancels.select("id_venta").distinct(), "id_venta", "left_semi")
                     .withColumn("estado", F.lit(SALE_CANCELLED)).select(*ventas.columns),
                     "ventas_anuladas"),
        lambda: save(audit_trail(detail), "auditoria"),
        lambda: save(processed, "aplicadas"),
        lambda: save(ledger.closing_stock(detail, opening).select(*SNAPSHOT_COLUMNS), "inventario"),
    ]
    # The outputs are independent once the replay is written: they run as
    # concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()
    for name in OUTPUTS:
        step(name)

    out = {name: book.output(name, run) for name in OUTPUTS}
    snapshot = out["inventario"]
    repeated = (snapshot.groupBy("id_producto", "id_bodega").count()
                .filter(F.col("count") > 1).count())
    uncoded = out["rechazadas"].filter(F.col("codigo_error").isNull()).count()
    if repeated or uncoded:
        raise PostingCheckError(f"run {run} not published: {repeated} repeated slots, "
                                f"{uncoded} rejections without a code")
    sizes = None
    for name in OUTPUTS:
        one = out[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("salida"), "n")
        sizes = one if sizes is None else sizes.unionByName(one)
    report = {"run": run, "counts": {r["salida"]: int(r["n"]) for r in sizes.collect()}}
    storage.write_text(spark, f"{book.path}/_published/run={run}.json", json.dumps(report))
    step("publicado")
    return report["counts"]


def _or_empty(book: PostingBook, name: str) -> DataFrame:
    df = book.published(name)
    return df if df is not None else book.spark.createDataFrame([], SCHEMAS[name])


def rejections(detail: DataFrame) -> DataFrame:
    """Rejected movement requests of a replay with their codes."""
    return detail.filter((F.col("fila") == "R") & (F.col("fase") == ledger.PHASE_MOVEMENT) & ~F.col("aceptado")).select(
        F.col("id_evento").alias("id_movimiento"), "tipo", "codigo_error", "saldo_antes", "cantidad")


def control_totals(book: PostingBook, detalle_ventas: DataFrame) -> DataFrame:
    """Rows and units of each table that the latest run wrote, read back from them."""
    cancelled = (book.output("ventas_anuladas").select("id_venta", F.lit(1).alias("venta")).dropDuplicates(["id_venta"]))
    lines = (distinct_rows(detalle_ventas, "detalle_ventas").groupBy("id_venta").agg(F.sum("cantidad").alias("cantidad")))
    changed = F.col("stock_nuevo") - F.col("stock_anterior")
    tables = {
        **{name: (book.output(name), F.col("cantidad")) for name in ("detalle_compras", "detalle_ventas", "rechazadas", "cuarentena")},
        "ventas_anuladas": (cancelled.join(lines, "id_venta", "left"), F.col("cantidad")),
        "inventario_bodega": (book.output("inventario"), F.col("stock_actual")),
        "auditoria_inventario": (book.output("auditoria"), changed)}
    totals = [df.agg(F.count("*").alias("filas"), F.coalesce(F.sum(units), F.lit(0)).alias("unidades"))
              .select(F.lit(name).alias("tabla"), "filas", "unidades") for name, (df, units) in tables.items()]
    return reduce(DataFrame.unionByName, totals)


def changed_balances(before: DataFrame, after: DataFrame) -> DataFrame:
    """One audit row for each existing stock row whose known balance is another one afterwards."""
    old = distinct_rows(before, "inventario_bodega").select("id_producto", "id_bodega", F.col("stock_actual").alias("stock_anterior"))
    return (old.join(after, ["id_producto", "id_bodega"]).where(F.col("stock_anterior") != F.col("stock_actual"))
            .select("id_producto", "id_bodega", F.lit(AUDIT_STOCK_UPDATE).alias("accion"), "stock_anterior",
                    F.col("stock_actual").alias("stock_nuevo"), F.col("ultima_actualizacion").alias("ts")))


def audit_trail(detail: DataFrame) -> DataFrame:
    """Audit rows: old and new balance of each real update of an existing row by a
    movement or cancellation, and of each count that changed a balance."""
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("clase"), F.col("id_evento").alias("id"),
                         F.col("paso").cast("int"), "id_producto", "id_bodega",
                         F.lit(AUDIT_STOCK_UPDATE).alias("accion"), "stock_anterior",
                         "stock_nuevo", "ts")

    moves = ledger.audit_rows(detail.filter(F.col("fase") == ledger.PHASE_MOVEMENT))
    cancels = ledger.audit_rows(detail.filter(F.col("fase") == ledger.PHASE_CANCELLATION))
    counted = (detail.filter((F.col("fila") == "R") & (F.col("fase") == ledger.PHASE_COUNT)
                             & F.col("aceptado"))
               .filter(F.col("saldo_antes").isNotNull() & F.col("saldo_despues").isNotNull()
                       & (F.col("saldo_antes") != F.col("saldo_despues")))
               .select("id_evento", F.lit(1).alias("paso"), "id_producto", "id_bodega",
                       F.col("saldo_antes").alias("stock_anterior"),
                       F.col("saldo_despues").alias("stock_nuevo"), "ts"))
    return (tagged(moves, KIND_MOVEMENT).unionByName(tagged(cancels, KIND_CANCELLATION))
            .unionByName(tagged(counted, KIND_COUNT)))
