"""Every key of the sales facts has its dimension row, and a rerun replaces the tables."""

import pytest
from pyspark.sql import functions as F

from batchmart.plans import star
from batchmart.sources.tables import read_table

KEYS = {"dim_date": "cobdate", "dim_product": "product_id", "dim_customer": "order_customer_id"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keys_meet_one_dimension_row_and_sums_hold(spark, data_root, scratch, folder):
    data, prefix = f"{data_root}/{folder}", f"star_{folder.replace('.', '_')}_"
    for _ in range(2):
        facts = star.sales_star_schema(spark, data, prefix, scratch)
    for name, key in KEYS.items():
        rows = spark.table(prefix + name)
        assert rows.count() == rows.select(key).distinct().count()
        assert facts.where(F.col(key).isNotNull()).join(rows, key, "left_anti").isEmpty()
    sums = lambda rows: rows.agg(F.count("*"), F.sum("order_item_quantity"), F.sum("order_item_subtotal")).first()
    assert tuple(sums(facts)) == tuple(sums(read_table(spark, data, "order_items").distinct()))


def test_no_dates_and_no_rows(spark, data_root, scratch):
    none = [read_table(spark, f"{data_root}/odd", name).limit(0) for name in ("shop_orders", "order_items", "products")]
    names = star.publish_sales(*none, "star_none_", scratch)
    assert all(spark.table(name).isEmpty() for name in names.values())
