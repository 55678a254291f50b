"""Every job whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from compare import data_dir, diff, duck_connection
from stockflow.operators import approx
ORDERED = {"stock_status", "price_list", "stock_by_warehouse", "warehouse_stock_summary"}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request):
    base = data_dir(request.param)
    return base, duck_connection(base)


def test_type1_upsert_keeps_keys_overwrites_and_freezes(spark):
    from stockflow.operators import warehouse as wh

    cols = ["id_dim", "id_nat", "nombre"]
    existing = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")],
                                     "id_dim bigint, id_nat bigint, nombre string")
    # 20 changes name, 30 is gone from the source (frozen), 5 and 40 are new.
    source = spark.createDataFrame([(10, "a"), (20, "B"), (40, "d"), (5, "e")],
                                   "id_nat bigint, nombre string")
    dim, inserted = wh.type1_upsert(source, existing, "id_nat", "id_dim", cols)
    assert sorted(map(tuple, dim.select(*cols).collect())) == [
        (1, 10, "a"), (2, 20, "B"), (3, 30, "c"), (4, 5, "e"), (5, 40, "d")]
    assert sorted(map(tuple, inserted.select(*cols).collect())) == [(4, 5, "e"), (5, 40, "d")]
