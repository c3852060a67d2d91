"""Shop jobs: each reads the stored shop tables under ``data_dir`` and returns a result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmart.operators import activity, forecast, quality, recommend, retail, revenue
from batchmart.schemas import DAILY_PRODUCT_REVENUE, PRODUCTS, ddl
from batchmart.session import run_folder, run_suffix
from batchmart.sinks.csv import create_text_table, overwrite_text_table, read_csv, write_csv
from batchmart.sources.tables import read_table, register_views
from batchmart.sources.tables import source_file_inventory as tables_inventory


def _shop(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"),
            read_table(spark, data_dir, "products"))


def daily_product_revenue(spark: SparkSession, data_dir: str, output: str | None = None,
                          num_files: int | None = None) -> DataFrame:
    """Sorted daily product revenue, written as headerless CSV (replacing ``output``) and
    read back with the output schema."""
    orders, items, products = _shop(spark, data_dir)
    result = retail.sort_daily_product_revenue(retail.daily_product_revenue(orders, items, products))
    path = output or run_folder(spark, "daily_product_revenue")
    write_csv(result, path, num_files=num_files, sort_keys=retail.daily_product_revenue_order())
    # Spark reads larger files first, so the order of the files alone doesn't hold.
    return retail.sort_daily_product_revenue(read_csv(spark, path, DAILY_PRODUCT_REVENUE))


def daily_product_revenue_sized(spark: SparkSession, data_dir: str, output: str | None = None,
                                num_files: int | None = None, rows_per_file: int = 5_000_000) -> DataFrame:
    """Daily product revenue written as ``num_files`` headerless CSV files that are
    consecutive ranges of the sort order, each sorted inside; read in file order they
    give the sorted result. Without ``num_files`` there is one file per
    ``rows_per_file`` result rows, so the file count grows with the data.

    The aggregated result is checkpointed once to the shared folder, so counting its
    rows and writing it do not run the order-item joins twice.
    """
    path = output or run_folder(spark, "daily_product_revenue_sized")
    result = retail.daily_product_revenue(*_shop(spark, data_dir))
    if num_files is None:
        result = result.checkpoint(eager=True)
        num_files = max(1, -(-result.count() // rows_per_file))
    write_csv(result, path, num_files=num_files, sort_keys=retail.daily_product_revenue_order())
    # Spark reads larger files first, so the order of the files alone doesn't hold.
    return retail.sort_daily_product_revenue(read_csv(spark, path, DAILY_PRODUCT_REVENUE))


def daily_product_revenue_table(spark: SparkSession, data_dir: str, target: str | None = None,
                                location: str | None = None) -> DataFrame:
    """Daily product revenue as SQL over the inputs registered as named views, stored by
    replacing the contents of the catalog table ``target``; returns the stored rows."""
    suffix = f"_{run_suffix()}"
    views = register_views(spark, data_dir, ["shop_orders", "order_items", "products"], suffix)
    target = target or f"daily_product_revenue{suffix}"
    location = location or run_folder(spark, "daily_product_revenue_table")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({ddl(DAILY_PRODUCT_REVENUE)}) USING parquet LOCATION '{location}'")
    spark.sql(
        f"INSERT OVERWRITE TABLE {target} " + retail.DAILY_PRODUCT_REVENUE_SPARK_SQL,
        args={"orders": views["shop_orders"], "items": views["order_items"], "products": views["products"]},
    )
    return spark.table(target)


def catalogue_text_table(spark: SparkSession, data_dir: str, name: str | None = None, location: str | None = None) -> DataFrame:
    """The product catalogue as a named headerless text table: one line per product,
    whatever its name and description hold. Replaces the table's contents and returns the
    rows as read back from the text."""
    name = name or f"catalogue_{run_suffix()}"
    create_text_table(spark, name, PRODUCTS, location or run_folder(spark, "catalogue"))
    overwrite_text_table(read_table(spark, data_dir, "products"), name)
    return spark.table(name)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.order_status_counts(read_table(spark, data_dir, "shop_orders"))


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.completed_orders(read_table(spark, data_dir, "shop_orders"))


def order_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return retail.order_item_lines(orders, items)


def completed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.completed_order_lines(*_shop(spark, data_dir))


def dedup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.dedup_order_items(read_table(spark, data_dir, "order_items"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return retail.order_totals(orders, items)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue(*_shop(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue_running_total(*_shop(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_rollup(*_shop(spark, data_dir))


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_product_revenue(*_shop(spark, data_dir))


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_daily_revenue(*_shop(spark, data_dir))


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_products_per_day(*_shop(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_weekday(*_shop(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_trend(*_shop(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return revenue.customer_revenue(orders, items)


def new_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.new_customers_per_month(read_table(spark, data_dir, "shop_orders"))


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.customer_repeat_rate(read_table(spark, data_dir, "shop_orders"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return revenue.customer_cohorts(orders, items)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_recommendations(*_shop(spark, data_dir))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return revenue.order_value_quantiles(orders, items)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.approx_daily_customers(read_table(spark, data_dir, "shop_orders"))


def trailing_active_customers(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Customers who bought in the last 7, 28 and 365 days, for each day with orders, read
    from one small stored summary per day (at ``summaries``, replaced)."""
    path = summaries or run_folder(spark, "daily_customers")
    activity.daily_customers(read_table(spark, data_dir, "shop_orders")).write.mode("overwrite").parquet(path)
    return activity.trailing_customers(spark.read.parquet(path))


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.basket_product_pairs(*_shop(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_demand_forecast(*_shop(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return quality.duplicate_key_report(orders, items)


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, products = _shop(spark, data_dir)
    return quality.orphan_order_items(items, orders, products)


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = _shop(spark, data_dir)
    return quality.orders_without_items(orders, items)


def item_price_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, items, products = _shop(spark, data_dir)
    return quality.item_price_checks(items, products)


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_name_collisions(read_table(spark, data_dir, "products"))


STORED_TABLES = ("shop_orders", "order_items", "products", "landing_lines", "securities", "load_requests", "quote_bars")


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.input_row_counts({name: read_table(spark, data_dir, name) for name in STORED_TABLES})


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files behind each stored table, with size and row count, checked before loads."""
    return tables_inventory({name: read_table(spark, data_dir, name) for name in STORED_TABLES})
