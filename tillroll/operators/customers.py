"""Customer-level features for churn modelling and segmentation.

Transactions are aggregated to one row per customer before any model
work, so everything downstream runs on a table that is orders of
magnitude smaller than the sales. The aggregations combine on the map
side; the distinct counts are planned by Spark as a two-step aggregation,
so even the wholesale account that holds a tenth of the sales reaches the
reducers as one row per (task, distinct value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.quantiles import exact_lower_quantile
from tillroll.sources.tables import checkpointed

# How a customer is identified for churn: the same person in two cities is two rows.
ACTIVITY_KEYS = ("customer_id", "customer_name", "city", "customer_type")
# Default churn rule: inactive too long, buying too rarely, or spending below the median.
INACTIVE_DAYS = 60
MIN_TRANSACTIONS = 50
SPEND_QUANTILE = 0.5
# Train/test split: salt of the hash and the share of customers in training, in percent.
SPLIT_SALT = "42"
TRAIN_PERCENT = 70


def customer_activity(df: DataFrame, keys: Sequence[str] = ACTIVITY_KEYS) -> DataFrame:
    """Per customer: transactions, mean and total spend, last purchase, distinct products and categories."""
    return df.groupBy(*keys).agg(
        F.count("transaction_id").alias("total_transactions"),
        F.avg("total_amount").alias("avg_transaction_amount"),
        F.sum("total_amount").alias("total_purchase_amount"),
        F.max("timestamp").alias("last_purchase_date"),
        F.count_distinct("product_name").alias("unique_products_purchased"),
        F.count_distinct("category").alias("unique_categories"),
    )


def latest_date(df: DataFrame) -> Column:
    """The latest ``transaction_date`` of ``df``, as a scalar subquery.

    Spark runs the subquery once and inlines the result as a literal, so it
    attaches the end of the data to every row without a join.
    """
    return df.select(F.max("transaction_date")).scalar()


def customer_recency(activity: DataFrame, as_of: Column) -> DataFrame:
    """Activity rows plus ``recency_days``: days from the last purchase's date to ``as_of``.

    ``as_of`` is the end of the data, not the wall clock, so the result
    does not depend on the day the job runs.
    """
    return activity.withColumn(
        "recency_days", F.datediff(as_of, F.to_date(F.col("last_purchase_date")))
    )


# Rank accuracy of the approximate median: rank error at most n / accuracy (0.1% of the rows).
MEDIAN_ACCURACY = 1000


def median_customer_spend(activity: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median of ``total_purchase_amount`` from Spark's quantile sketch.

    The sketch merges across tasks, so the cost does not grow with the
    number of distinct amounts; its rank error is at most ``n / accuracy``.
    """
    return activity.agg(
        F.percentile_approx("total_purchase_amount", 0.5, accuracy).alias("median_spend")
    )


def churn_labels(
    recency: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
    min_transactions: int = MIN_TRANSACTIONS,
    spend_quantile: float = SPEND_QUANTILE,
) -> DataFrame:
    """Add ``churn``: 1 when inactive too long, buying too rarely, or spending below the median.

    The median is exact: the smallest spend with at least half the rows at
    or below it. Finding it takes a few passes over the customer rows, so
    they are checkpointed first. A NULL comparison counts as false. The label is a rule over
    the customer's own features, not a forecast, so a model that learns it
    measures how well it recovers the rule.
    """
    recency = checkpointed(recency)
    threshold = exact_lower_quantile(recency, "total_purchase_amount", spend_quantile)
    churned = (
        (F.col("recency_days") > inactive_days)
        | (F.col("total_transactions") < min_transactions)
        | (F.col("total_purchase_amount") < F.lit(threshold))
    )
    return recency.withColumn("churn", F.when(churned, 1).otherwise(0))


def split_bucket(customer_id: Column, salt: str = SPLIT_SALT) -> Column:
    """0-99 from the first 8 hex digits of ``md5('<salt>:<customer_id>')``.

    A hash of the id, so the split is the same whatever the partitioning,
    row order or engine, and a customer never straddles the split.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), customer_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def train_test_split(
    df: DataFrame, salt: str = SPLIT_SALT, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``split``: ``'train'`` for ``train_percent`` of the customer ids, else ``'test'``."""
    in_train = split_bucket(F.col("customer_id"), salt) < train_percent
    return df.withColumn("split", F.when(in_train, F.lit("train")).otherwise(F.lit("test")))


def segment_features(df: DataFrame) -> DataFrame:
    """Per customer id: mean spend, purchase count, mean quantity, distinct categories."""
    return (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.avg("total_amount").alias("avg_purchase_amount"),
            F.count(F.lit(1)).alias("purchase_frequency"),
            F.avg("quantity").alias("avg_purchase_quantity"),
            F.count_distinct("category").alias("category_diversity"),
        )
    )


def labelled_customers(
    processed: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Activity, recency from the end of the data, churn label and split, for every customer row."""
    recency = customer_recency(customer_activity(processed), latest_date(processed))
    return train_test_split(churn_labels(recency, inactive_days, min_transactions))


def cohort_retention(df: DataFrame) -> DataFrame:
    """Customers by month of first purchase: how many buy again in each later month, and for how much.

    Sales without a timestamp are left out. They are first summed per customer
    and month, so the windows see a row per month of a customer, not per sale.
    """
    month = F.trunc(F.col("timestamp").cast("date"), "month")
    active = df.where(F.col("timestamp").isNotNull()).groupBy("customer_id", month.alias("_month")).agg(
        F.sum("total_amount").alias("_revenue")
    )
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    by_month = (
        active.withColumn("_cohort", cohort)
        .groupBy("_cohort", F.round(F.months_between("_month", "_cohort")).cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("_revenue").alias("revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_cohort"))
    return by_month.withColumn("cohort_size", size).select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
