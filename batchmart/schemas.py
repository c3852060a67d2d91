"""Declared schemas of the stored tables and of the tables the jobs write.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_price", MONEY),
    T.StructField("product_image", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", MONEY),
    T.StructField("order_item_product_price", MONEY),
])

LANDING_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

SECURITIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("is_index", T.BooleanType()),
])

LOAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

QUOTE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CHECKOUT_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("subtotal", MONEY),
])

FUND_PRICES = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("unit_price", T.DoubleType()),
])

TABLES = {
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "landing_lines": LANDING_LINES,
    "securities": SECURITIES,
    "load_requests": LOAD_REQUESTS,
    "quote_bars": QUOTE_BARS,
    "checkout_messages": CHECKOUT_MESSAGES,
    "fund_prices": FUND_PRICES,
}

# Current bars: one row per ticker and trading day.
BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# The daily close fact table, partitioned by (year, month).
DAILY_CLOSE = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("cobdate", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# The calendar dimension.
DIM_DATE = T.StructType([
    T.StructField("cobdate", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("week_day", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

DAILY_PRODUCT_REVENUE = T.StructType([
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("revenue", MONEY_SUM),
])


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE / CREATE VIEW statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
