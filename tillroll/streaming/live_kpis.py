"""Running sales KPIs over the delivery log, maintained incrementally.

Beside the totals, the stream keeps the few facts they depend on, as two
small tables that grow by one change set per micro-batch:

1. Per transaction id: the latest delivery seen, whether it passes the
   processing rules, its customer and its total. A newer delivery retracts
   the old contribution (if it counted) and adds the new one (if it
   passes).
2. Per customer: how many of their transactions currently count, so a
   customer enters the distinct count when that goes from 0 to 1 and leaves
   it when it returns to 0.

A batch looks up only the transactions and customers that it changes. The
running totals after it are the previous totals plus its deltas, written to
a folder named after the batch, as its change sets are, so a replayed batch
rewrites the same rows. All of it is joins and aggregations of Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import KEY_COLUMNS, clamp_negatives, fill_defaults, flag_consistent_totals
from tillroll.operators.enrichment import valid_sale
from tillroll.sources.tables import committed_numbers
from tillroll.streaming.deliveries import COMPACT_EVERY, change_log, read_delivery_stream

_SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("counts", T.BooleanType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
    ]
)
KPI_SCHEMA = T.StructType(
    [
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def delivery_contributions(deliveries: DataFrame) -> DataFrame:
    """Per delivery with an id: whether it passes the processing rules, its customer and total.

    The rules are evaluated as a column (keys present, then fill, clamp and
    the validity test), so no join is needed on the stream.
    """
    checked = flag_consistent_totals(
        clamp_negatives(fill_defaults(deliveries.where(F.col("transaction_id").isNotNull())))
    )
    counts = valid_sale()
    for key in KEY_COLUMNS:
        counts = counts & F.col(key).isNotNull()
    return checked.select("transaction_id", "delivery_id", "customer_id", "total_amount", counts.alias("counts"))


def _latest_contributions(rows: DataFrame) -> DataFrame:
    """Per transaction id, the contribution of its delivery with the highest ``delivery_id``."""
    latest = F.max(F.struct("delivery_id", "counts", "customer_id", "total_amount")).alias("_l")
    return rows.groupBy("transaction_id").agg(latest).select("transaction_id", "_l.*")


def _per_customer(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"))


def customer_changes(newest: DataFrame, known: DataFrame) -> DataFrame:
    """Per customer, the revenue and transactions that ``newest`` contributions add to those of ``known`` ones.

    A delivery older than the known one changes nothing; a newer one takes the known contribution back.
    """
    before = known.join(newest.select("transaction_id"), "transaction_id", "left_semi")
    before = _latest_contributions(before).select("transaction_id", F.struct("*").alias("old"))
    both = newest.select("transaction_id", F.struct("*").alias("new")).join(before, "transaction_id", "left")

    def change(version: str, sign: int):
        return F.struct(
            F.col(f"{version}.counts").alias("counts"),
            F.col(f"{version}.customer_id").alias("customer_id"),
            (F.col(f"{version}.total_amount") * sign).alias("revenue"),
            F.lit(sign).cast("long").alias("transactions"),
        )

    newer = both.where("old is null or old.delivery_id < new.delivery_id")
    changes = newer.select(F.explode(F.array(change("new", 1), change("old", -1))).alias("c")).select("c.*")
    return _per_customer(changes.where("counts"))


def _kpi_changes(changes: DataFrame, known: DataFrame) -> DataFrame:
    """One row: the change of revenue, transactions and distinct customers."""
    before = _per_customer(known.join(changes.select("customer_id"), "customer_id", "left_semi"))
    counted = F.coalesce(F.col("before"), F.lit(0))
    both = changes.join(before.select("customer_id", F.col("transactions").alias("before")), "customer_id", "left")
    entered = (counted + F.col("transactions") > 0).cast("long") - (counted > 0).cast("long")
    return both.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(entered), F.lit(0)).alias("total_customers"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("total_transactions"),
    )


def _add_batch(kpi_root: str, compact_every: int):
    # Readers of the totals skip folders whose name begins with an underscore.
    sales, customers = f"{kpi_root}/_sales", f"{kpi_root}/_customers"

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = stored(_latest_contributions(batch), f"{sales}/changes/batch_id={batch_id}")
        changes = customer_changes(newest, change_log(spark, sales, _SALES_SCHEMA, batch_id - 1))
        changes = stored(changes, f"{customers}/changes/batch_id={batch_id}")
        totals = _kpi_changes(changes, change_log(spark, customers, _CUSTOMERS_SCHEMA, batch_id - 1))
        earlier = [b for b in committed_numbers(spark, kpi_root, "batch_id") if b < batch_id]
        if earlier:
            before = spark.read.schema(KPI_SCHEMA).parquet(f"{kpi_root}/batch_id={earlier[-1]}")
            # Both sides are one row.
            totals = totals.unionByName(before.select(totals.columns)).agg(*(F.sum(c).alias(c) for c in totals.columns))
        average = F.try_divide(F.col("total_revenue"), F.col("total_transactions"))
        totals.withColumn("avg_order_value", average).write.mode("overwrite").parquet(f"{kpi_root}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            stored(_latest_contributions(change_log(spark, sales, _SALES_SCHEMA, batch_id)), f"{sales}/base/upto={batch_id}")
            stored(_per_customer(change_log(spark, customers, _CUSTOMERS_SCHEMA, batch_id)), f"{customers}/base/upto={batch_id}")

    return run


def start_live_kpi_stream(
    spark: SparkSession,
    source: str,
    kpi_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain running sales KPIs of the delivery log at ``kpi_root``, one row per batch.

    Every ``compact_every`` batches the change sets are folded into a base, so lookups stay bounded.
    """
    writer = (
        delivery_contributions(read_delivery_stream(spark, source, max_files_per_trigger))
        .writeStream.foreachBatch(_add_batch(kpi_root, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_kpi_history(spark: SparkSession, kpi_root: str) -> DataFrame:
    """Running KPIs after each batch, with ``batch_id``."""
    return spark.read.schema(KPI_SCHEMA).parquet(kpi_root)


def latest_kpis(spark: SparkSession, kpi_root: str) -> DataFrame:
    """The KPIs after the last committed batch."""
    history = read_kpi_history(spark, kpi_root)
    last = history.select(F.max("batch_id")).scalar()
    return history.where(F.col("batch_id") == last).drop("batch_id")
