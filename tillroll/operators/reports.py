"""Sales reports over the processed table: rankings, revenue splits, top categories.

Every report is one grouped aggregation (partial aggregation on the map
side, so a hot customer or city shrinks to one row per task before the
shuffle), followed by an ordered ``limit`` that Spark plans as a top-k
(``TakeOrderedAndProject``) instead of a full sort. Ties are broken by the
group keys so results are deterministic. Group keys are compared exactly;
a NULL key is a group of its own unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked_totals(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    alias: str,
    n: int | None,
    descending: bool = True,
) -> DataFrame:
    """Sum ``measure`` per ``keys`` and keep the ``n`` largest (or smallest) groups.

    Ties go to the smaller keys, NULL first. ``n=None`` returns every group
    in rank order.
    """
    totals = df.groupBy(*keys).agg(F.sum(measure).alias(alias))
    value = F.col(alias).desc() if descending else F.col(alias).asc()
    ordered = totals.orderBy(value, *[F.col(k).asc_nulls_first() for k in keys])
    return ordered.limit(n) if n is not None else ordered


def top_customers(df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` (customer_id, customer_name) pairs with the highest total spend."""
    return ranked_totals(df, ["customer_id", "customer_name"], "total_amount", "total_spent", n)


def top_products(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most units sold."""
    return ranked_totals(df, ["product_name"], "quantity", "total_quantity", n)


def least_purchased_products(df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` sold products with the fewest units; unsold products cannot appear."""
    return ranked_totals(df, ["product_name"], "quantity", "total_quantity", n, descending=False)


def top_cities(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cities with the highest total spend, ignoring rows without city or total."""
    known = df.where(F.col("city").isNotNull() & F.col("total_amount").isNotNull())
    return ranked_totals(known, ["city"], "total_amount", "total_spent", n)


def monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per calendar year-month (``yyyy-MM``), ascending; NULL timestamps form one row.

    Grouping is by the expression itself, so a ``month`` column added by
    :func:`~tillroll.operators.enrichment.calendar_parts` cannot capture it.
    """
    month = F.date_format(F.col("timestamp"), "yyyy-MM")
    return (
        df.groupBy(month.alias("month"))
        .agg(F.sum("total_amount").alias("total_revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def main_category(c: Column) -> Column:
    """Text before the first ``>`` (all of it when there is none), spaces trimmed."""
    return F.trim(F.substring_index(c, ">", 1))


def main_category_revenue(df: DataFrame) -> DataFrame:
    """Revenue per main category, largest first; amounts, not shares."""
    return (
        df.groupBy(main_category(F.col("category")).alias("main_category"))
        .agg(F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("main_category").asc_nulls_first())
    )


def _best_category(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per ``group``, the category with the largest ``total_spent``, ties to the smaller name.

    ``min`` over (negated total, category) picks the winner inside one
    aggregation; the input is already one row per (group, category).
    """
    best = F.min(F.struct((-F.col("total_spent")).alias("neg"), F.col("category").alias("category")))
    return totals.groupBy(*group).agg(best.alias("b")).select(
        *group, F.col("b.category").alias("category"), (-F.col("b.neg")).alias("total_spent")
    )


def top_category_in_city(df: DataFrame, city: str) -> DataFrame:
    """The category with the highest spend in ``city``: one row, or none for an unknown city.

    The city is bound as a literal value, so quotes in it are data.
    """
    in_city = df.where(F.col("city") == F.lit(city))
    return ranked_totals(in_city, ["category"], "total_amount", "total_spent", 1)


def category_spend_per_city(df: DataFrame) -> DataFrame:
    """``city, category, total_spent`` for every (city, category) with sales."""
    return df.groupBy("city", "category").agg(F.sum("total_amount").alias("total_spent"))


def top_category_per_city(df: DataFrame) -> DataFrame:
    """For every city, its top category by spend and that spend: all area answers at once.

    Two aggregations, no window: the first shrinks the rows to one per
    (city, category), the second picks the winner per city.
    """
    return _best_category(category_spend_per_city(df), ["city"])
