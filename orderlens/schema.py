"""Column names, types and limits of the sales feed and the three stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 positional fields of a sales-feed record, in file order.
FEED_FIELDS = (
    "order_id",
    "product_id",
    "customer_id",
    "product_name",
    "category",
    "region",
    "sale_date",
    "quantity",
    "unit_price",
    "discount",
    "shipping_cost",
    "payment_method",
    "customer_name",
    "customer_email",
    "customer_address",
)

# A file must declare at least this many header fields to be loadable.
MIN_FEED_WIDTH = len(FEED_FIELDS)

# Longest text the stored columns accept, in characters.
TEXT_LIMITS = {
    "order_id": 50,
    "product_id": 50,
    "customer_id": 50,
    "category": 50,
    "region": 50,
    "payment_method": 50,
    "product_name": 100,
    "customer_name": 100,
    "customer_email": 100,
}
# The address is a TEXT column: its limit is in UTF-8 bytes.
ADDRESS_BYTE_LIMIT = 65_535

MONEY = T.DecimalType(10, 2)
DISCOUNT = T.DecimalType(4, 2)
LINE_REVENUE = T.DecimalType(27, 4)
REVENUE = T.DecimalType(38, 4)
SHIPPING_SUM = T.DecimalType(38, 2)

FEED_LINES = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [
        T.StructField("extra_fields", T.ArrayType(T.StringType()), False),
        T.StructField("field_count", T.IntegerType(), False),
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("record_no", T.LongType(), False),
    ]
)

FEED_FILES = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("header", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_email", "customer_address")
PRODUCT_COLUMNS = ("product_id", "product_name", "category")

# The nine order columns a feed record supplies, besides the key.
ORDER_VALUE_COLUMNS = (
    "customer_id",
    "product_id",
    "region",
    "sale_date",
    "quantity",
    "unit_price",
    "discount",
    "shipping_cost",
    "payment_method",
)
ORDER_COLUMNS = ("order_id",) + ORDER_VALUE_COLUMNS + ("created_at",)

CUSTOMERS = T.StructType(
    [T.StructField("customer_id", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[1:]]
)
PRODUCTS = T.StructType(
    [T.StructField("product_id", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in PRODUCT_COLUMNS[1:]]
)
ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType(), False),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount", DISCOUNT),
        T.StructField("shipping_cost", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("method", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("query", T.StringType(), False),
    ]
)
