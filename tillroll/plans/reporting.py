"""Report and metric jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, builds the processed table from the
typed export in ``data_dir`` and returns the report as a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables and are what the tests compare the jobs with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, enrichment, metrics, reports
from tillroll.plans.processing import processed_sql, processed_transactions

# Dashboard defaults: the city of the area view, and the slice of the demographics view.
AREA_CITY = "Port O'Danner"
SLICE_CUSTOMER_TYPE = "B2B"
SLICE_CITIES = ("Port O'Danner", "Nørrevik", "Val d'Ossery")
CATEGORY_CUSTOMER_TYPE = "B2C"


def _with_processed(select_sql: str) -> str:
    return f"WITH p AS ({processed_sql('txn_feed')})\n{select_sql}"


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers (id and name) with the highest total spend."""
    return reports.top_customers(processed_transactions(spark, data_dir))


TOP_CUSTOMERS_SQL = _with_processed(
    """SELECT customer_id, customer_name, sum(total_amount) AS total_spent FROM p
GROUP BY customer_id, customer_name
ORDER BY total_spent DESC, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST LIMIT 100"""
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 products with the most units sold."""
    return reports.top_products(processed_transactions(spark, data_dir))


def _products_sql(order: str, n: int) -> str:
    return _with_processed(
        f"""SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM p
GROUP BY product_name ORDER BY total_quantity {order}, product_name ASC NULLS FIRST LIMIT {n}"""
    )


TOP_PRODUCTS_SQL = _products_sql("DESC", 5)


def most_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 products with the most units sold."""
    return reports.top_products(processed_transactions(spark, data_dir), n=100)


MOST_PURCHASED_PRODUCTS_SQL = _products_sql("DESC", 100)


def least_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 sold products with the fewest units sold."""
    return reports.least_purchased_products(processed_transactions(spark, data_dir))


LEAST_PURCHASED_PRODUCTS_SQL = _products_sql("ASC", 100)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 cities with the highest total spend."""
    return reports.top_cities(processed_transactions(spark, data_dir))


TOP_CITIES_SQL = _with_processed(
    """SELECT city, sum(total_amount) AS total_spent FROM p
WHERE city IS NOT NULL AND total_amount IS NOT NULL
GROUP BY city ORDER BY total_spent DESC, city ASC LIMIT 5"""
)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar year-month."""
    return reports.monthly_revenue(processed_transactions(spark, data_dir))


MONTHLY_REVENUE_SQL = _with_processed(
    """SELECT strftime(timestamp, '%Y-%m') AS month, sum(total_amount) AS total_revenue FROM p
GROUP BY 1"""
)


def main_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per main category (the category text before the first '>')."""
    return reports.main_category_revenue(processed_transactions(spark, data_dir))


MAIN_CATEGORY_REVENUE_SQL = _with_processed(
    """SELECT trim(CASE WHEN strpos(category, '>') > 0 THEN substr(category, 1, strpos(category, '>') - 1)
                 ELSE category END, ' ') AS main_category,
       sum(total_amount) AS revenue FROM p GROUP BY 1"""
)


def top_category_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category with the highest spend in the area city (a value with an apostrophe)."""
    return reports.top_category_in_city(processed_transactions(spark, data_dir), AREA_CITY)


TOP_CATEGORY_IN_CITY_SQL = _with_processed(
    """SELECT category, sum(total_amount) AS total_spent FROM p WHERE city = 'Port O''Danner'
GROUP BY category ORDER BY total_spent DESC, category ASC NULLS FIRST LIMIT 1"""
)


def top_category_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city, its top category by spend."""
    return reports.top_category_per_city(processed_transactions(spark, data_dir))


TOP_CATEGORY_PER_CITY_SQL = _with_processed(
    """SELECT city, category, total_spent FROM (
  SELECT city, category, total_spent,
         row_number() OVER (PARTITION BY city ORDER BY total_spent DESC, category ASC NULLS FIRST) AS rn
  FROM (SELECT city, category, sum(total_amount) AS total_spent FROM p GROUP BY city, category) t
) r WHERE rn = 1"""
)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, distinct customers, transactions and average order value."""
    return metrics.sales_kpis(processed_transactions(spark, data_dir))


SALES_KPIS_SQL = _with_processed(
    """SELECT coalesce(sum(total_amount), 0.0) AS total_revenue,
       count(DISTINCT customer_id) AS total_customers,
       count(*) AS total_transactions,
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(total_amount), 0.0) / count(*) END
         AS avg_order_value
FROM p"""
)


def cities_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose total spend is above zero."""
    return metrics.cities_with_sales(processed_transactions(spark, data_dir))


CITIES_WITH_SALES_SQL = _with_processed(
    """SELECT city FROM p WHERE city IS NOT NULL GROUP BY city
HAVING coalesce(sum(total_amount), 0) > 0"""
)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct customer types and cities offered as filter choices."""
    return metrics.dimension_values(processed_transactions(spark, data_dir))


DIMENSION_VALUES_SQL = _with_processed(
    """SELECT DISTINCT 'customer_type' AS dimension, customer_type AS value FROM p
UNION
SELECT DISTINCT 'city' AS dimension, city AS value FROM p"""
)


def customer_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and percentage share of revenue per customer type."""
    return metrics.customer_type_share(processed_transactions(spark, data_dir))


CUSTOMER_TYPE_SHARE_SQL = _with_processed(
    """SELECT customer_type, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE 100.0 * revenue / sum(revenue) OVER () END
         AS share_pct
FROM (SELECT customer_type, coalesce(sum(total_amount), 0.0) AS revenue FROM p
      WHERE customer_type IS NOT NULL GROUP BY customer_type) t"""
)


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per full category for business-to-consumer sales."""
    return metrics.category_sales(processed_transactions(spark, data_dir), CATEGORY_CUSTOMER_TYPE)


CATEGORY_SALES_SQL = _with_processed(
    """SELECT category, coalesce(sum(total_amount), 0.0) AS total_spent FROM p
WHERE customer_type = 'B2C' AND category IS NOT NULL GROUP BY category"""
)


def avg_sale_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale amount by hour of day, month of year and weekday."""
    return metrics.avg_sale_by_period(processed_transactions(spark, data_dir))


AVG_SALE_BY_PERIOD_SQL = _with_processed(
    """SELECT 'hour' AS period, CAST(hour(timestamp) AS VARCHAR) AS bucket,
       avg(total_amount) AS avg_total, count(*) AS transactions
FROM p WHERE timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(timestamp) AS VARCHAR), avg(total_amount), count(*)
FROM p WHERE timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'weekday', dayname(timestamp), avg(total_amount), count(*)
FROM p WHERE timestamp IS NOT NULL GROUP BY 2"""
)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: total spend, transactions, distinct customers and units sold."""
    return metrics.city_performance(processed_transactions(spark, data_dir))


CITY_PERFORMANCE_SQL = _with_processed(
    """SELECT city, coalesce(sum(total_amount), 0.0) AS total_spent,
       count(customer_id) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM p WHERE city IS NOT NULL GROUP BY city"""
)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime spend, units, transactions and average transaction per customer name."""
    return metrics.customer_lifetime_value(processed_transactions(spark, data_dir))


_LIFETIME_SQL = """SELECT customer_name, coalesce(sum(total_amount), 0.0) AS total_spent,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, count(*) AS transactions,
       coalesce(sum(total_amount), 0.0) / count(*) AS avg_transaction_value
FROM p WHERE customer_name IS NOT NULL GROUP BY customer_name"""
CUSTOMER_LIFETIME_VALUE_SQL = _with_processed(_LIFETIME_SQL)


def top_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customer names with the highest lifetime spend."""
    return metrics.top_lifetime_value(processed_transactions(spark, data_dir))


TOP_LIFETIME_VALUE_SQL = _with_processed(
    f"SELECT * FROM ({_LIFETIME_SQL}) t ORDER BY total_spent DESC, customer_name ASC LIMIT 20"
)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per city."""
    return metrics.approx_distinct_customers(processed_transactions(spark, data_dir))


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-to-business sales in three named cities (names with apostrophes and accents)."""
    return enrichment.slice_sales(
        processed_transactions(spark, data_dir), SLICE_CUSTOMER_TYPE, SLICE_CITIES
    )


SLICE_SALES_SQL = _with_processed(
    """SELECT * FROM p WHERE customer_type = 'B2B'
AND city IN ('Port O''Danner', 'Nørrevik', 'Val d''Ossery')"""
)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table with date, hour, month of year and weekday name."""
    return enrichment.calendar_parts(processed_transactions(spark, data_dir))


CALENDAR_PARTS_SQL = _with_processed(
    """SELECT *, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(month(timestamp) AS INTEGER) AS month, dayname(timestamp) AS day_of_week FROM p"""
)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase and months since: customers still buying, and their spend."""
    return customers.cohort_retention(processed_transactions(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = _with_processed(
    """, s AS (
  SELECT customer_id, total_amount, date_trunc('month', timestamp) AS m,
         min(date_trunc('month', timestamp)) OVER (PARTITION BY customer_id) AS c
  FROM p WHERE timestamp IS NOT NULL),
sizes AS (SELECT c, count(DISTINCT customer_id) AS cohort_size FROM s GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(total_amount) AS revenue
FROM s JOIN sizes USING (c) GROUP BY c, m, cohort_size"""
)
