"""Dashboard jobs: answer every request of a view against the processed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import requests
from tillroll.plans.processing import processed_sql, processed_transactions
from tillroll.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return processed_transactions(spark, data_dir), read_table(spark, data_dir, "dashboard_requests")


def area_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 'most purchased category in this area' request, answered."""
    return requests.area_category_requests(*_inputs(spark, data_dir))


AREA_CATEGORY_REQUESTS_SQL = f"""
WITH p AS ({processed_sql()}),
best AS (
  SELECT city, category, total_spent FROM (
    SELECT city, category, total_spent,
           row_number() OVER (PARTITION BY city ORDER BY total_spent DESC, category ASC NULLS FIRST) AS rn
    FROM (SELECT city, category, sum(total_amount) AS total_spent FROM p GROUP BY city, category) t) r
  WHERE rn = 1)
SELECT r.request_id, r.area, b.category, b.total_spent
FROM dashboard_requests r LEFT JOIN best b ON b.city = r.area
WHERE r.view = 'area'"""


def dashboard_slice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every demographics request, answered per requested city."""
    return requests.dashboard_slice_requests(*_inputs(spark, data_dir))


DASHBOARD_SLICE_REQUESTS_SQL = f"""
WITH p AS ({processed_sql()}),
r AS (SELECT request_id, customer_type AS want_type, cities FROM dashboard_requests
      WHERE view = 'demographics'),
wanted AS (
  SELECT DISTINCT r.request_id, p.city, p.transaction_id
  FROM r JOIN p
    ON (r.want_type IS NULL OR p.customer_type = r.want_type)
   AND (r.cities IS NULL OR len(r.cities) = 0 OR list_contains(r.cities, p.city))
  WHERE p.city IS NOT NULL)
SELECT w.request_id, w.city, sum(p.total_amount) AS total_spent,
       count(p.customer_id) AS transactions, count(DISTINCT p.customer_id) AS customers,
       CAST(sum(p.quantity) AS BIGINT) AS total_quantity
FROM wanted w JOIN p USING (transaction_id)
GROUP BY w.request_id, w.city"""


def advanced_period_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advanced-view request, answered per hour, weekday or month bucket."""
    return requests.advanced_period_requests(*_inputs(spark, data_dir))


ADVANCED_PERIOD_REQUESTS_SQL = f"""
WITH p AS ({processed_sql()}),
r AS (SELECT request_id, customer_type AS want_type,
             CASE time_period WHEN 'hourly' THEN 'hour' WHEN 'daily' THEN 'weekday'
                              WHEN 'monthly' THEN 'month' END AS period
      FROM dashboard_requests WHERE view = 'advanced'),
b AS (SELECT customer_type, total_amount, 'hour' AS period, CAST(hour(timestamp) AS VARCHAR) AS bucket
      FROM p WHERE timestamp IS NOT NULL
      UNION ALL
      SELECT customer_type, total_amount, 'month', CAST(month(timestamp) AS VARCHAR) FROM p
      WHERE timestamp IS NOT NULL
      UNION ALL
      SELECT customer_type, total_amount, 'weekday', dayname(timestamp) FROM p WHERE timestamp IS NOT NULL)
SELECT r.request_id, b.bucket, avg(b.total_amount) AS avg_total, count(*) AS transactions
FROM r JOIN b ON b.period = r.period AND (r.want_type IS NULL OR b.customer_type = r.want_type)
GROUP BY r.request_id, b.bucket"""
