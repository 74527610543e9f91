"""Column names and types of the raw extract and the clean sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

SALES_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "amount",
    "year",
    "month",
    "day",
    "hour",
    "day_of_week",
)

SALES_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name != "customer_id"][:6]
    + [T.StructField("customer_id", T.LongType()), T.StructField("country", T.StringType()),
       T.StructField("amount", T.DecimalType(18, 2))]
    + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day", "hour", "day_of_week")]
)

# The product key: a renamed product (same code, new description) is a new row.
PRODUCT_KEY = ("stock_code", "description")

# Header of the CSV export and the raw column each field fills, in file order.
CSV_HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)


def require_columns(df: DataFrame, columns) -> None:
    """Fail early, naming the gap, when an input lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}; has {df.columns}")
