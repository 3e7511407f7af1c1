"""The processed transactions as a SQL relation, queried with bound parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

VIEW_NAME = "transactions"

# The top category in one city, with the city as a named parameter.
TOP_CATEGORY_IN_CITY_QUERY = """
SELECT category, sum(total_amount) AS total_spent
FROM transactions
WHERE city = :city
GROUP BY category
ORDER BY total_spent DESC, category ASC
LIMIT 1
"""


def register_transactions(processed: DataFrame, name: str = VIEW_NAME) -> None:
    """Expose ``processed`` to SQL in this session as the view ``name``."""
    processed.createOrReplaceTempView(name)


def query_transactions(spark: SparkSession, sql: str, **params: Any) -> DataFrame:
    """Run ``sql`` against the registered view with ``params`` bound as literals.

    Values are never spliced into the text, so a city such as ``Port
    O'Danner`` or one holding quotes matches itself and cannot alter the
    statement.
    """
    return spark.sql(sql, args=params)
