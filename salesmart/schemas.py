"""Column lists and table schemas of the warehouse."""

from pyspark.sql import types as T

# The eight sales fields of a landing file, in file order.
SALES_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Source-system header names and the landing column each one becomes.
SOURCE_HEADER_NAMES = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Natural key of a staged sales line and of a fact row.
STAGING_KEY = ("invoice_no", "stock_code", "invoice_date")
FACT_KEY = ("invoice_no", "stock_code", "date_key")

MONEY = T.DecimalType(14, 2)
PRICE = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(24, 2)
PARSED_NUMBER = T.DecimalType(18, 6)


def _text_fields(names):
    return [T.StructField(n, T.StringType()) for n in names]


RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        *_text_fields(SALES_COLUMNS),
    ]
)

LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

INGESTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("extraction_date", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", MONEY),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        *_text_fields(SALES_COLUMNS),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
