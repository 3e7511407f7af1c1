"""Streaming jobs run over a complete delivery log.

Each job starts its Structured Streaming query on the log in ``data_dir``
with an available-now trigger, waits until the log is processed, and
returns the final result. Outputs and checkpoints go to fresh folders
below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.processing import processed_sql
from tillroll.sources.tables import new_work_path, stream_path
from tillroll.streaming import deliveries, live_kpis


def _run_processed_table_stream(spark: SparkSession, data_dir: str) -> str:
    root = new_work_path(spark, "stream-processed")
    query = deliveries.start_processed_table_stream(
        spark, stream_path(data_dir, "txn_arrivals"), f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return f"{root}/table"


def streaming_transaction_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table kept current by the delivery stream, after the whole log."""
    return deliveries.read_current_table(spark, _run_processed_table_stream(spark, data_dir))


_LATEST_DELIVERY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) AS rn
  FROM txn_arrivals WHERE transaction_id IS NOT NULL) t
WHERE rn = 1"""

STREAMING_TRANSACTION_ETL_SQL = f"""
WITH latest AS ({_LATEST_DELIVERY_SQL}),
p AS ({processed_sql("latest")})
SELECT p.*, latest.arrived_at FROM p JOIN latest USING (transaction_id)"""


def live_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales KPIs of the streamed processed table, after the last micro-batch.

    The KPI stream keeps its own state, so each batch updates the totals
    from its deltas instead of re-reading the table.
    """
    root = new_work_path(spark, "stream-kpis")
    query = live_kpis.start_live_kpi_stream(
        spark, stream_path(data_dir, "txn_arrivals"), f"{root}/kpis", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return live_kpis.latest_kpis(spark, f"{root}/kpis")


LIVE_SALES_KPIS_SQL = f"""
WITH s AS ({STREAMING_TRANSACTION_ETL_SQL})
SELECT coalesce(sum(total_amount), 0.0) AS total_revenue, count(DISTINCT customer_id) AS total_customers,
       count(*) AS total_transactions,
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(total_amount), 0.0) / count(*) END
         AS avg_order_value
FROM s"""


def streaming_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions per event-time hour from the delivery stream.

    The newest hours are still open when the log ends; what they have so far
    comes from the deliveries that the stream keeps for them.
    """
    root = new_work_path(spark, "stream-hourly")
    source = stream_path(data_dir, "txn_arrivals")
    query = deliveries.start_hourly_revenue_stream(spark, source, f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return deliveries.read_hourly_revenue(spark, f"{root}/sink").unionByName(deliveries.open_hours(spark, f"{root}/sink"))


STREAMING_HOURLY_REVENUE_SQL = f"""
WITH on_time AS (
  SELECT * FROM txn_arrivals
  WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL
    AND arrived_at < date_trunc('hour', timestamp) + INTERVAL 3 HOUR),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) AS rn FROM on_time) t
  WHERE rn = 1),
p AS ({processed_sql("latest")})
SELECT date_trunc('hour', timestamp) AS window_start, count(*) AS transactions, sum(total_amount) AS revenue
FROM p GROUP BY 1"""

