"""Jobs that write a changed table: what they write, and that a refused change writes nothing."""

from decimal import Decimal

import pytest

from stockflow.operators import warehouse
from stockflow.plans import jobs
from stockflow.sources.tables import SCHEMAS, Tables


@pytest.fixture
def base(spark, tmp_path):
    """Made-up tables: product 1 can be repriced, product 2 costs nearly as much as it sells for."""
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    write("productos", [(1, "a", 3, Decimal("5.00"), Decimal("10.05"), 1, "ACTIVO"),
                        (2, "b", 4, Decimal("9.50"), Decimal("10.00"), 1, "ACTIVO")])
    write("compras", [(1, 1, "F1", Decimal("1.00")), (2, 1, "F2", Decimal("7.00"))])
    write("detalle_compras", [(1, 1, 1, 1, 2, Decimal("2.50"), Decimal("5.00")), (2, 1, 1, 1, 1, Decimal("3.00"), None)])
    return str(tmp_path)


def prices(df):
    return {r.id_producto: r.precio_venta for r in df.collect()}


def test_accepted_prices_are_written_and_refused_ones_are_not(spark, base, tmp_path):
    jobs.reprice_category(spark, base, category=3, pct=10, output=f"{tmp_path}/up")
    assert prices(spark.read.parquet(f"{tmp_path}/up")) == {1: Decimal("11.06"), 2: Decimal("10.00")}
    refused = jobs.reprice_category(spark, base, category=4, pct=-10, output=f"{tmp_path}/down").collect()
    assert [r.viola for r in refused] == [True]
    assert not (tmp_path / "down").exists()


def test_purchase_totals_are_written(spark, base, tmp_path):
    jobs.recompute_purchase_totals(spark, base, output=f"{tmp_path}/totals")
    assert {r.id_compra: r.total for r in spark.read.parquet(f"{tmp_path}/totals").collect()} == {
        1: Decimal("5.00"), 2: Decimal("7.00")}


def test_a_repeated_natural_key_is_refused(spark, base):
    twice = Tables(spark, base).productos
    with pytest.raises(warehouse.DuplicateNaturalKey):
        warehouse.require_unique(twice.union(twice), "id_producto", "productos")
