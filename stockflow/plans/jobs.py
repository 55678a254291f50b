"""Batch jobs: each reads the operational tables under ``base`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  The business logic
lives in :mod:`stockflow.operators`; a job only picks the tables and the
default parameters.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import (
    analytics,
    approx,
    assortment,
    customers,
    events,
    ledger,
    losses,
    margins,
    movements,
    pricing,
    quality,
    sales,
    stock,
    supply,
)
from stockflow.operators import warehouse as wh
from stockflow.plans import nightly, stock_posting, warehouse_load
from stockflow.plans.warehouse_load import Warehouse
from stockflow.session import scratch_dir, stage
from stockflow.sources.tables import Tables


def _publish(spark: SparkSession, output: str | None, result: str | None, **tables: DataFrame) -> DataFrame | None:
    """Publish tables together under ``output`` (default: a new work folder, named in the log); the ``result`` among them."""
    book = stock_posting.PostingBook(spark, output or scratch_dir(spark, "published"))
    run = stock_posting.publish_tables(book, tables)
    logging.getLogger(__name__).info("published %s under %s", book.report(run), book.path)
    return book.output(result, run) if result else None


def _stock_outputs(detail: DataFrame, inventario: DataFrame) -> dict[str, DataFrame]:
    """The closing stock and the audit trail of a replay."""
    return {"inventario": ledger.closing_stock(detail, inventario), "auditoria": stock_posting.audit_trail(detail)}


def stock_total(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_total(t.productos, t.inventario_bodega)


def inventory_value(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.inventory_value(t.productos, t.inventario_bodega)


def stock_status(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_status(t.productos, t.inventario_bodega)


def low_stock_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.low_stock_alerts(t.productos, t.inventario_bodega)


def warehouse_stock_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.warehouse_stock_summary(t.productos, t.inventario_bodega)


def inventory_value_by_category(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.inventory_value_by_category(t.productos, t.inventario_bodega, t.categorias)


def stock_count_discrepancies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_count_discrepancies(t.conteos_stock, t.inventario_bodega)


def stock_by_warehouse(spark: SparkSession, base: str, product_ids=None,
                       warehouse_ids=None) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_by_warehouse(t.inventario_bodega, t.productos, product_ids, warehouse_ids)


def recompute_purchase_totals(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write ``compras`` with recomputed totals to ``output`` (default: a new work folder); the totals."""
    t = Tables(spark, base)
    totals = stage(stock.recompute_purchase_totals(t.compras, t.detalle_compras), "purchase-totals")
    stock.apply_purchase_totals(t.compras, totals).write.parquet(output or scratch_dir(spark, "compras"))
    return totals


def purchase_total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.purchase_total_mismatches(t.compras, t.detalle_compras)


def price_violations(spark: SparkSession, base: str) -> DataFrame:
    return pricing.price_violations(Tables(spark, base).productos)


def price_list(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pricing.price_list(t.productos, t.categorias)


def stale_stock(spark: SparkSession, base: str, as_of=pricing.DEFAULT_AS_OF) -> DataFrame:
    return pricing.stale_stock(Tables(spark, base).inventario_bodega, as_of)


def _change_prices(productos: DataFrame, proposal: DataFrame, output: str | None) -> DataFrame:
    """Write ``productos`` with the proposed prices, or nothing if one is at or below cost; the proposal.

    The rows with ``viola`` tell which prices were refused.
    """
    proposal = stage(proposal, "prices")
    try:
        pricing.write_repriced_products(productos, proposal, output or scratch_dir(productos.sparkSession, "productos"))
    except pricing.PriceViolation as refused:
        logging.getLogger(__name__).warning("no price was changed: %s", refused)
    return proposal


def markdown_stale(spark: SparkSession, base: str, as_of=pricing.DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return _change_prices(t.productos, pricing.markdown_stale(t.productos, t.inventario_bodega, as_of), output)


def reprice_category(spark: SparkSession, base: str, category: int = 3, pct=10, output: str | None = None) -> DataFrame:
    productos = Tables(spark, base).productos
    return _change_prices(productos, pricing.reprice_category(productos, category, pct), output)


def customer_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.customer_sales_summary(t.ventas, t.detalle_ventas)


def supplier_purchase_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.supplier_purchase_summary(t.compras, t.detalle_compras)


def employee_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.employee_sales_summary(t.ventas, t.detalle_ventas)


def sales_by_warehouse_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.sales_by_warehouse_month(t.ventas, t.detalle_ventas)


def sales_status_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.sales_status_by_month(t.ventas, t.detalle_ventas)


def category_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.category_revenue_share(t.ventas, t.detalle_ventas, t.productos, t.categorias)


def top_products_by_month(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base)
    return sales.top_products_by_month(t.ventas, t.detalle_ventas, k)


def purchase_invoice_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.purchase_invoice_report(t.compras, t.detalle_compras)


def sale_invoice_report(spark: SparkSession, base: str, invoices=None) -> DataFrame:
    t = Tables(spark, base)
    return sales.sale_invoice_report(t.ventas, t.detalle_ventas, invoices)


def duplicate_invoices(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.duplicate_invoices(t.compras, t.ventas)


def duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    return sales.duplicate_customers(Tables(spark, base).clientes)


def days_of_cover(spark: SparkSession, base: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return sales.days_of_cover(t.productos, t.inventario_bodega, t.ventas, t.detalle_ventas, as_of)


def load_warehouse_from_empty(spark: SparkSession, base: str) -> tuple[Warehouse, dict]:
    """Run the warehouse load from the tables under ``base`` into a new warehouse folder."""
    t = Tables(spark, base)
    path = scratch_dir(spark, "warehouse")
    counts = warehouse_load.run_etl(spark, t.ventas, t.detalle_ventas, t.productos, t.categorias,
                                    t.clientes, path)
    return Warehouse(spark, path), counts


def run_etl(spark: SparkSession, base: str) -> DataFrame:
    _, counts = load_warehouse_from_empty(spark, base)
    return warehouse_load.counts_frame(spark, counts)


def load_dim_date(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish the date dimension alone, from empty; the report has the number of new days."""
    return _publish(spark, output, "dim_tiempo", dim_tiempo=wh.load_dim_date(Tables(spark, base).ventas)[0])


def load_dim_product(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish the product dimension alone, from empty; the report has the number of products processed."""
    t = Tables(spark, base)
    wh.require_unique(wh.product_source(t.productos, t.categorias), "id_producto_oltp", "productos")
    return _publish(spark, output, "dim_producto", dim_producto=wh.load_dim_product(t.productos, t.categorias)[0])


def load_dim_customer(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish the customer dimension alone, from empty; the report has the number of customers processed."""
    clientes = Tables(spark, base).clientes
    wh.require_unique(clientes, "id_cliente", "clientes")
    return _publish(spark, output, "dim_cliente", dim_cliente=wh.load_dim_customer(clientes)[0])


def load_fact_sales(spark: SparkSession, base: str) -> DataFrame:
    house, _ = load_warehouse_from_empty(spark, base)
    return house.facts().select(*wh.FACT_COLUMNS)


def monthly_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    house, _ = load_warehouse_from_empty(spark, base)
    return house.summary().select(*wh.SUMMARY_COLUMNS)


def monthly_sales_report(spark: SparkSession, base: str) -> DataFrame:
    house, _ = load_warehouse_from_empty(spark, base)
    return wh.monthly_sales_report(house.summary())


def sales_detail_report(spark: SparkSession, base: str) -> DataFrame:
    house, _ = load_warehouse_from_empty(spark, base)
    return wh.sales_detail_report(house.facts(), house.dim("dim_tiempo"),
                                  house.dim("dim_producto"), house.dim("dim_cliente"))


def check_integrity(spark: SparkSession, base: str) -> DataFrame:
    house, _ = load_warehouse_from_empty(spark, base)
    return wh.check_integrity(house.dim("dim_tiempo"), house.dim("dim_producto"),
                              house.dim("dim_cliente"), house.facts())


def validate_movements(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish the quarantined requests; the same rows."""
    return _publish(spark, output, "cuarentena", cuarentena=ledger.validate_movements(Tables(spark, base).movimientos))


def replay_movements(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Post all movements: publish closing stock, verdicts, rejected requests and the audit trail; the verdicts."""
    t = Tables(spark, base)
    detail = stage(ledger.replay_movements_detail(t.inventario_bodega, t.movimientos), "replay")
    verdicts = ledger.request_verdicts(detail)
    _publish(spark, output, None, rechazadas=stock_posting.rejections(detail), **_stock_outputs(detail, t.inventario_bodega))
    return verdicts


def stock_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.stock_audit(ledger.replay_movements_detail(t.inventario_bodega, t.movimientos))


def closing_stock_by_day(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.closing_stock_by_day(
        ledger.replay_movements_detail(t.inventario_bodega, t.movimientos))


def stock_valuation_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.stock_valuation_history(
        ledger.replay_movements_detail(t.inventario_bodega, t.movimientos), t.inventario_bodega,
        t.productos)


def transfer_flows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.transfer_flows(ledger.replay_movements_detail(t.inventario_bodega, t.movimientos))


def apply_stock_deltas(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return movements.apply_stock_deltas(t.inventario_bodega, movements.purchase_deltas(t.movimientos))


def post_purchases(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Post the purchase requests alone: publish their headers and lines, the new stock and its changes; the purchases."""
    t = Tables(spark, base)
    posted = stage(movements.post_purchases(t.movimientos, t.compras, t.detalle_compras), "purchases")
    headers, lines = movements.purchase_tables(posted)
    after = stage(movements.apply_stock_deltas(t.inventario_bodega, movements.purchase_deltas(t.movimientos)), "stock")
    _publish(spark, output, None, compras=headers, detalle_compras=lines, inventario=after.drop("creada"),
             auditoria=stock_posting.changed_balances(t.inventario_bodega, after))
    return posted


def post_sales(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Post the sale requests alone: publish sales, lines, rejections, the new stock and its audit trail; every request's verdict."""
    t = Tables(spark, base)
    detail = stage(movements.post_sales_detail(t.inventario_bodega, t.movimientos), "sales-replay")
    # Lines and cancellations of unknown sales must not become those of new ones.
    named = t.ventas.select("id_venta").union(t.detalle_ventas.select("id_venta")).union(t.anulaciones.select("id_venta"))
    posted = stage(movements.post_sales(t.inventario_bodega, t.movimientos, named, detail), "sales")
    headers, lines = movements.sale_tables(posted, t.movimientos, t.detalle_ventas)
    _publish(spark, output, None, ventas=headers, detalle_ventas=lines,
             rechazadas=stock_posting.rejections(detail), **_stock_outputs(detail, t.inventario_bodega))
    return posted


def transfer_stock(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Post the transfer requests alone: publish rejections, the new stock and its audit trail; every request's verdict."""
    t = Tables(spark, base)
    detail = stage(movements.transfer_stock_detail(t.inventario_bodega, t.movimientos), "transfers-replay")
    _publish(spark, output, None, rechazadas=stock_posting.rejections(detail),
             **_stock_outputs(detail, t.inventario_bodega))
    return movements.transfer_stock(t.inventario_bodega, t.movimientos, detail)


def cancel_sales(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Post the cancellations alone: publish ``ventas`` with its new states, the new stock and its changes; the stock."""
    t = Tables(spark, base)
    after = stage(movements.cancel_sales(t.anulaciones, t.detalle_ventas, t.inventario_bodega), "stock")
    return _publish(spark, output, "inventario", ventas=movements.cancelled_sales_status(t.ventas, t.anulaciones), inventario=after,
                    auditoria=stock_posting.changed_balances(t.inventario_bodega, after))


def adjust_stock(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Post the physical counts alone: publish the new stock and its changes; the stock."""
    t = Tables(spark, base)
    after = stage(movements.adjust_stock(t.inventario_bodega, t.conteos_stock), "stock")
    return _publish(spark, output, "inventario", inventario=after,
                    auditoria=stock_posting.changed_balances(t.inventario_bodega, after))


def _post_all(spark: SparkSession, base: str, output: str | None) -> stock_posting.PostingBook:
    """Run the whole posting job into ``output`` (default: a new work folder)."""
    t = Tables(spark, base)
    path = output or scratch_dir(spark, "posting")
    stock_posting.run_posting(spark, t.inventario_bodega, t.movimientos, t.anulaciones,
                              t.conteos_stock, t.compras, t.detalle_compras, t.ventas,
                              t.detalle_ventas, path)
    return stock_posting.PostingBook(spark, path)


def post_movement_batch(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Run the whole posting job; the published snapshot."""
    return _post_all(spark, base, output).output("inventario")


def posting_control_totals(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Run the whole posting job; rows and units of every table it wrote."""
    return stock_posting.control_totals(_post_all(spark, base, output), Tables(spark, base).detalle_ventas)


def ingest_event_logs(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the typed events and, beside them, the documents that are none; the events.

    Both go to ``output`` (default: a new work folder) in one pass, parted by ``apartado``: whether the document was set aside.
    """
    path = output or scratch_dir(spark, "events")
    events.classified_documents(Tables(spark, base).logs_eventos).write.partitionBy("apartado").parquet(path)
    logging.getLogger(__name__).info("events are in %s", path)
    return spark.read.parquet(path).where("apartado = 'false'").select(*events.EVENT_COLUMNS)


def quarantine_log_documents(spark: SparkSession, base: str) -> DataFrame:
    return events.quarantine_log_documents(Tables(spark, base).logs_eventos)


def event_counts_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return events.event_counts_by_hour(events.distinct_events(Tables(spark, base).logs_eventos))


def low_stock_event_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    alerts = stock.low_stock_alerts(t.productos, t.inventario_bodega)
    return events.low_stock_event_reconciliation(events.distinct_events(t.logs_eventos), alerts)


def stock_change_event_summary(spark: SparkSession, base: str) -> DataFrame:
    return events.stock_change_event_summary(events.distinct_events(Tables(spark, base).logs_eventos))


def events_for_unknown_products(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return events.events_for_unknown_products(events.distinct_events(t.logs_eventos), t.productos)


def product_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return events.product_tag_counts(events.distinct_events(Tables(spark, base).logs_eventos))


def check_source_quality(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.check_source_quality(t.categorias, t.productos, t.clientes, t.ventas,
                                        t.detalle_ventas, t.compras, t.detalle_compras,
                                        t.inventario_bodega, t.movimientos)


def approx_distinct_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx.approx_distinct_customers_by_month(t.ventas, t.detalle_ventas)


def approx_line_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx.approx_line_amount_quantiles(t.ventas, t.detalle_ventas)


def approx_hot_products(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_hot_products(Tables(spark, base).movimientos)


def cycle_count_sample(spark: SparkSession, base: str, fraction: float = 0.05,
                       seed: int = 0) -> DataFrame:
    return approx.cycle_count_sample(Tables(spark, base).inventario_bodega, fraction, seed)


def forecast_product_demand(spark: SparkSession, base: str, as_of=analytics.DEFAULT_AS_OF,
                            fit_weeks: int = 12, horizon: int = 4) -> DataFrame:
    t = Tables(spark, base)
    return analytics.forecast_product_demand(t.ventas, t.detalle_ventas, t.productos, as_of,
                                             fit_weeks, horizon)


def customer_segments(spark: SparkSession, base: str, as_of=analytics.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return analytics.customer_segments(t.clientes, t.ventas, t.detalle_ventas, as_of)


def stockout_risk_scores(spark: SparkSession, base: str, as_of=analytics.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return analytics.stockout_risk_scores(t.inventario_bodega, t.movimientos, t.productos, as_of)


def anomalous_stock_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.anomalous_stock_changes(events.distinct_events(t.logs_eventos), t.movimientos)


def fifo_sales_margin(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return margins.fifo_sales_margin(t.inventario_bodega, t.movimientos, t.productos)


def products_bought_together(spark: SparkSession, base: str, min_ventas: int = 2) -> DataFrame:
    t = Tables(spark, base)
    return assortment.products_bought_together(t.ventas, t.detalle_ventas, min_ventas)


def abc_classification(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return assortment.abc_classification(t.productos, t.ventas, t.detalle_ventas)


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customers.customer_cohorts(t.ventas, t.detalle_ventas)


def supplier_lead_times(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return supply.supplier_lead_times(t.movimientos, t.recepciones)


def plan_stock_transfers(spark: SparkSession, base: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return supply.plan_stock_transfers(t.productos, t.inventario_bodega, t.ventas, t.detalle_ventas, as_of)


def plan_purchase_orders(spark: SparkSession, base: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return supply.plan_purchase_orders(t.productos, t.inventario_bodega, t.movimientos, t.recepciones, t.ventas,
                                       t.detalle_ventas, as_of)


def merge_duplicate_customers(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish ``clientes`` and ``ventas`` with merged customers under ``output`` (default: a new work folder).

    Readers of the :class:`~stockflow.plans.stock_posting.PostingBook` there see both tables changed, or
    neither.  Returns each customer's principal record and how many sales named the customer.
    """
    t = Tables(spark, base)
    principals = stage(customers.principal_customers(t.clientes), "principal-customers")
    merged, sold = customers.merge_customers(t.clientes, t.ventas, principals)
    _publish(spark, output, None, clientes=merged, ventas=sold)
    counts = t.ventas.groupBy("id_cliente").agg(F.count("*").alias("ventas"))
    return principals.join(counts, "id_cliente", "left").select(
        "id_cliente", "id_principal", F.coalesce("ventas", F.lit(0)).alias("ventas"))


def nightly_run(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Run a whole night into ``output`` (default: a new work folder); the warehouse's facts and revenue by month."""
    return nightly.run_nightly(spark, Tables(spark, base), output or scratch_dir(spark, "nightly"))


def reconcile_receipts(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish what each purchase request received, and the receipts set aside; the requests."""
    t = Tables(spark, base)
    result, aside = supply.reconcile_receipts(t.movimientos, t.recepciones)
    return _publish(spark, output, "pedidos", pedidos=result, cuarentena=aside)


def lost_sales(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return losses.lost_sales(t.inventario_bodega, t.movimientos)


def count_shrinkage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return losses.count_shrinkage(t.conteos_stock, t.inventario_bodega, t.movimientos, t.productos)


def category_revenue_at_sale(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return events.category_revenue_at_sale(events.distinct_events(t.logs_eventos), t.ventas, t.detalle_ventas, t.productos, t.categorias)


def warehouse_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far a warehouse that was loaded before the cancellations, and again after them, overstates each month.

    Loading again takes no fact out, so those of cancelled sales stay; a warehouse loaded from empty afterwards has none.
    """
    t = Tables(spark, base)
    after = stage(movements.cancelled_sales_status(t.ventas, t.anulaciones), "cancelled-sales")

    def load(sales: DataFrame, path: str) -> None:
        warehouse_load.run_etl(spark, sales, t.detalle_ventas, t.productos, t.categorias, t.clientes, path)

    old, fresh = scratch_dir(spark, "warehouse"), scratch_dir(spark, "warehouse")
    for sales_then, path in ((t.ventas, old), (after, old), (after, fresh)):
        load(sales_then, path)
    return wh.monthly_drift(Warehouse(spark, old).facts(), Warehouse(spark, fresh).facts())


def correct_cancelled_facts(spark: SparkSession, base: str) -> DataFrame:
    """What a loaded warehouse's monthly summary loses when the facts of sales cancelled since are taken out."""
    t = Tables(spark, base)
    path = scratch_dir(spark, "warehouse")
    warehouse_load.run_etl(spark, t.ventas, t.detalle_ventas, t.productos, t.categorias, t.clientes, path)
    return warehouse_load.take_out_sales(spark, t.anulaciones.select("id_venta"), t.detalle_ventas, path)
