"""Declared schemas of the transaction tables.

Reading with a declared schema skips inference (one less pass over the
data) and pins the types every operator relies on. Timestamps carry no time
zone (``timestamp_ntz``): they are read and written as they were recorded,
so the session time zone never shifts a sale into another hour or day.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a transaction, in the order of the source export.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "timestamp",
    "customer_id",
    "customer_name",
    "city",
    "customer_type",
    "product_name",
    "category",
    "price",
    "quantity",
    "total_amount",
)

MEASURE_COLUMNS = ("price", "quantity", "total_amount")
TEXT_PLACEHOLDERS = {"city": "Unknown", "customer_name": "Unknown", "category": "Uncategorized"}

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Columns the cleaning and processing stages add, in output order.
PROCESSED_EXTRA_COLUMNS = ("is_valid_transaction", "unit_price", "transaction_date")
PROCESSED_COLUMNS = TRANSACTION_COLUMNS + PROCESSED_EXTRA_COLUMNS

PROCESSED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("is_valid_transaction", T.BooleanType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

# Where each row of a landed text export came from.
LINEAGE_COLUMNS = ("source_file", "line_no")

# The landed export: every value is text exactly as written in the CSV.
TEXT_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
)

# The live delivery log: a transaction plus its position and arrival.
ARRIVAL_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType())]
    + TRANSACTION_SCHEMA.fields
    + [T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("batch_no", T.LongType())]
)

# Report requests sent by the dashboard.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("view", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("cities", T.ArrayType(T.StringType())),
        T.StructField("area", T.StringType()),
    ]
)
