"""Schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INVOICE_LINES = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_ts", TimestampType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("trailing_field", StringType()),
    ]
)

RFM = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
        StructField("last_purchase_ts", TimestampType()),
    ]
)

PROFILE_EXPORT = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
        StructField("risk", StringType()),
        StructField("purchase_month", IntegerType()),
        StructField("purchase_hour", IntegerType()),
        StructField("is_weekend", IntegerType()),
    ]
)

FEATURE_EXPORT = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("country_index", DoubleType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
        StructField("last_purchase_ts", TimestampType()),
        StructField("purchase_hour", IntegerType()),
        StructField("purchase_month", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("is_weekend", IntegerType()),
        StructField("features", StringType()),
        StructField("scaled_features", StringType()),
    ]
)

# Header line of the store CSV exports, and of the customer feed.
INVOICE_CSV_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
CUSTOMER_FEED_HEADER = (
    "CustomerID,Country,CountryIndex,RecencyDays,Frequency,Monetary,"
    "LastPurchaseTS,PurchaseHour,PurchaseMonth,is_weekend"
)
