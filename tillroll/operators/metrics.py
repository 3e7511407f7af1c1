"""Dashboard sales metrics over the processed table.

These figures back the dashboard's charts. Unlike the reports, grouped
metrics leave out rows whose group key is NULL, and a sum over only NULL
values is 0, as a chart expects. All of them are single aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrichment import slice_sales

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_SKETCH_RSD = 0.01


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("double") if c != "quantity" else F.lit(0).cast("bigint"))


def _known(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def sales_kpis(df: DataFrame) -> DataFrame:
    """Total revenue, distinct customers, transactions and average order value, in one row.

    The average divides revenue by all rows, so a NULL total still counts
    as a transaction; it is NULL for an empty input.
    """
    kpis = df.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    return kpis.withColumn(
        "avg_order_value", F.try_divide(F.col("total_revenue"), F.col("total_transactions"))
    )


def cities_with_sales(df: DataFrame) -> DataFrame:
    """Cities whose total spend is above zero, in name order."""
    return (
        _known(df, "city")
        .groupBy("city")
        .agg(_sum0("total_amount").alias("_spent"))
        .where(F.col("_spent") > 0)
        .select("city")
        .orderBy("city")
    )


def dimension_values(df: DataFrame, dimensions: Sequence[str] = ("customer_type", "city")) -> DataFrame:
    """``dimension, value``: the distinct values of each filter column, in one shuffle.

    Each row is exploded into one (dimension, value) pair per column and
    the pairs are deduplicated together; a NULL value is a row of its own.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    )
    return df.select(pairs.alias("p")).select("p.dimension", "p.value").distinct()


def customer_type_share(df: DataFrame) -> DataFrame:
    """Revenue and percentage share per customer type, over all transactions.

    The share's denominator is the sum of the grouped revenues, attached as
    a scalar subquery: Spark computes it once and inlines it, with no join
    and no single-partition window.
    """
    revenue = _known(df, "customer_type").groupBy("customer_type").agg(
        _sum0("total_amount").alias("revenue")
    )
    overall = revenue.select(F.sum("revenue")).scalar()
    return revenue.withColumn(
        "share_pct", F.try_divide(F.col("revenue") * 100.0, F.nullif(overall, F.lit(0.0)))
    )


def category_sales(df: DataFrame, customer_type: str | None = None) -> DataFrame:
    """Total spend per full category text, for one customer type (``None``: all)."""
    return (
        _known(slice_sales(df, customer_type), "category")
        .groupBy("category")
        .agg(_sum0("total_amount").alias("total_spent"))
    )


# Calendar groupings of ``avg_sale_by_period``: name and bucket expression.
def _period_buckets() -> list[tuple[str, Column]]:
    ts = F.col("timestamp")
    return [
        ("hour", F.hour(ts).cast("string")),
        ("month", F.month(ts).cast("string")),
        ("weekday", F.date_format(ts, "EEEE")),
    ]


def period_buckets(df: DataFrame) -> DataFrame:
    """Each row with a timestamp, once per calendar grouping: adds ``period`` and ``bucket``."""
    buckets = F.array(
        *[F.struct(F.lit(p).alias("period"), b.alias("bucket")) for p, b in _period_buckets()]
    )
    return df.where(F.col("timestamp").isNotNull()).withColumn("_pb", F.explode(buckets)).select(
        "*", "_pb.period", "_pb.bucket"
    ).drop("_pb")


def avg_sale_by_period(df: DataFrame, customer_type: str | None = None) -> DataFrame:
    """Mean total and row count by hour of day, month of year and weekday, in one result.

    All three groupings share one scan and one shuffle: each row is expanded
    to its three (period, bucket) pairs before the partial aggregation.
    """
    return (
        period_buckets(slice_sales(df, customer_type))
        .groupBy("period", "bucket")
        .agg(F.avg("total_amount").alias("avg_total"), F.count(F.lit(1)).alias("transactions"))
    )


def city_performance(
    df: DataFrame, customer_type: str | None = None, cities: Sequence[str] | None = None
) -> DataFrame:
    """Per city: total spend, transactions (rows with a customer id), distinct customers, units."""
    return (
        _known(slice_sales(df, customer_type, cities), "city")
        .groupBy("city")
        .agg(
            _sum0("total_amount").alias("total_spent"),
            F.count("customer_id").alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
            _sum0("quantity").alias("total_quantity"),
        )
    )


def customer_lifetime_value(
    df: DataFrame, customer_type: str | None = None, cities: Sequence[str] | None = None
) -> DataFrame:
    """Per customer name (namesakes merge): spend, units, transactions, average transaction."""
    return (
        _known(slice_sales(df, customer_type, cities), "customer_name")
        .groupBy("customer_name")
        .agg(
            _sum0("total_amount").alias("total_spent"),
            _sum0("quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .withColumn("avg_transaction_value", F.try_divide(F.col("total_spent"), F.col("transactions")))
    )


def top_lifetime_value(df: DataFrame, n: int = 20, **slice_args) -> DataFrame:
    """The ``n`` customer names with the highest lifetime spend, ties by name."""
    return (
        customer_lifetime_value(df, **slice_args)
        .orderBy(F.col("total_spent").desc(), F.col("customer_name").asc())
        .limit(n)
    )


def approx_distinct_customers(df: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Estimated distinct customers per city from a HyperLogLog++ sketch.

    The sketch has a fixed size per group and merges across tasks, so the
    cost does not grow with the number of distinct customers. With the
    default 1% relative standard deviation, a 5% bound holds with a wide
    margin.
    """
    return df.groupBy("city").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )
