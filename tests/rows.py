"""Building small transaction frames by hand for unit tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S

BASE = {
    "transaction_id": "TX_1",
    "timestamp": datetime.datetime(2024, 3, 1, 10, 30),
    "customer_id": 7,
    "customer_name": "Ada Lark",
    "city": "Fernhill",
    "customer_type": "B2C",
    "product_name": "Kites Product_1",
    "category": "Toys > Kites",
    "price": 10.0,
    "quantity": 2,
    "total_amount": 20.0,
}


def txn(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(r[c] for c in S.TRANSACTION_COLUMNS) for r in rows], S.TRANSACTION_SCHEMA
    )
