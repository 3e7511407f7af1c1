"""Jobs over the live delivery log (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import arrivals
from tillroll.plans.processing import apply_row_rules, processed_sql, processed_transactions
from tillroll.sources.tables import (
    latest_version,
    new_work_path,
    read_table,
    read_version,
    write_next_version,
)
from tillroll.streaming.deliveries import revenue_lateness


def upsert_job(spark: SparkSession, table_root: str, log: DataFrame) -> int:
    """Merge the delivery log into the newest version of the processed table at ``table_root``.

    The merged table is written as the next version in one commit; returns
    its number.
    """
    previous = latest_version(spark, table_root)
    if previous is None:
        raise ValueError(f"no committed processed table under {table_root}")
    current = read_version(spark, table_root, previous, S.PROCESSED_SCHEMA)
    merged = arrivals.upsert_processed(current, log, apply_row_rules)
    return write_next_version(merged, table_root, previous)


def _upserted_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The export's processed table, and the next version with the delivery log merged in."""
    root = new_work_path(spark, "processed-versions")
    write_next_version(processed_transactions(spark, data_dir), root, None)
    version = upsert_job(spark, root, read_table(spark, data_dir, "txn_arrivals"))
    return tuple(read_version(spark, root, v, S.PROCESSED_SCHEMA) for v in (0, version))


def arrivals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table of the export after the delivery log is merged in by transaction id.

    The export's processed table is written as version 0, the upsert job
    writes version 1, and that version is returned.
    """
    return _upserted_versions(spark, data_dir)[1]


def sales_before_and_after(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The export's processed sales, and the same after the delivery log is merged in by transaction id.

    The export is deduplicated and written once, with the sales that a delivery replaces marked. The mark
    is made where the deduplication has already brought each id together, so the sales are shuffled
    once for both. The second table has the rows of ``arrivals_upsert``.
    """
    log = read_table(spark, data_dir, "txn_arrivals")
    marked, path = arrivals.mark_delivered(processed_transactions(spark, data_dir), log), new_work_path(spark, "marked-sales")
    marked.write.parquet(path)
    marked = spark.read.schema(marked.schema).parquet(path)
    delivered = apply_row_rules(arrivals.latest_deliveries(log)).select(*S.PROCESSED_COLUMNS)
    return marked.drop("delivered"), marked.where("not delivered").drop("delivered").unionByName(delivered)


_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT transaction_id, timestamp, customer_id, customer_name, city, customer_type, product_name,
         category, price, quantity, total_amount,
         row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) AS rn
  FROM txn_arrivals WHERE transaction_id IS NOT NULL) t
WHERE rn = 1"""

ARRIVALS_UPSERT_SQL = processed_sql(
    "(SELECT f.* FROM txn_feed f WHERE f.transaction_id IS NULL OR f.transaction_id NOT IN "
    "(SELECT transaction_id FROM txn_arrivals WHERE transaction_id IS NOT NULL)\n"
    "UNION ALL " + _LATEST_SQL + ")"
)


def restated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delivery log changes the revenue reported per month, and through how many transactions."""
    return arrivals.restated_revenue(*_upserted_versions(spark, data_dir))


RESTATED_MONTHLY_REVENUE_SQL = f"""
WITH old AS (SELECT transaction_id, strftime(timestamp, '%Y-%m') AS month, total_amount FROM ({processed_sql('txn_feed')}) t),
new AS (SELECT transaction_id, strftime(timestamp, '%Y-%m') AS month, total_amount FROM ({ARRIVALS_UPSERT_SQL}) t)
SELECT coalesce(old.month, new.month) AS month,
       coalesce(sum(old.total_amount), 0) AS reported_revenue, coalesce(sum(new.total_amount), 0) AS restated_revenue,
       count(*) FILTER (WHERE old.transaction_id IS NULL) AS added,
       count(*) FILTER (WHERE new.transaction_id IS NULL) AS removed,
       count(*) FILTER (WHERE old.total_amount <> new.total_amount) AS changed
FROM old FULL JOIN new ON old.transaction_id = new.transaction_id AND coalesce(old.month, '') = coalesce(new.month, '')
GROUP BY 1"""


def hourly_revenue_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, revenue counted on time against revenue known only from later deliveries."""
    return revenue_lateness(read_table(spark, data_dir, "txn_arrivals"))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival slot: deliveries, late deliveries, worst lateness and re-deliveries."""
    return arrivals.arrival_lateness_profile(read_table(spark, data_dir, "txn_arrivals"))


ARRIVAL_LATENESS_PROFILE_SQL = """
SELECT batch_no, count(*) AS deliveries,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND arrived_at - timestamp > INTERVAL 1 HOUR)
         AS late_deliveries,
       max(CAST(floor(epoch_us(arrived_at) / 1000000.0 - epoch_us(timestamp) / 1000000.0) AS BIGINT))
         AS max_lateness_seconds,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND delivery_id > first_delivery)
         AS repeated_deliveries
FROM (SELECT *, min(delivery_id) OVER (PARTITION BY transaction_id) AS first_delivery FROM txn_arrivals) a
GROUP BY batch_no"""
