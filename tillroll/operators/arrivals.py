"""The live delivery log: latest versions, merges into the sales, arrival profile.

A delivery is a transaction message with its place in the log
(``delivery_id``) and arrival time. Messages can come late, be delivered
again, or correct an earlier sale; the latest delivery of a transaction id
is its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S

MICROS_PER_SECOND = 1_000_000
# Deliveries later than this after the sale are counted as late.
LATE_AFTER_SECONDS = 3600


def latest_deliveries(arrivals: DataFrame, columns=S.TRANSACTION_COLUMNS, extra=()) -> DataFrame:
    """The latest delivery (highest ``delivery_id``) of every non-NULL transaction id.

    ``max`` over a struct led by ``delivery_id`` picks it inside one
    aggregation that combines on the map side, so a transaction delivered
    many times costs one row per map task in the shuffle.
    """
    carried = [c for c in (*columns, *extra) if c not in ("transaction_id", "delivery_id")]
    latest = F.max(F.struct("delivery_id", *carried)).alias("_latest")
    picked = arrivals.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(latest)
    return picked.select(
        *[F.col(c) if c == "transaction_id" else F.col(f"_latest.{c}") for c in (*columns, *extra)]
    )


def merge_deliveries(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``current`` transactions with every delivered id replaced by its latest delivery.

    Rows of ``current`` whose id was delivered are dropped (an anti join on
    the id) and the latest deliveries are added, so inserts and replacements
    happen in one relation. The result still has to pass the processing
    rules; a latest delivery that fails them removes the transaction.
    """
    latest = latest_deliveries(arrivals)
    current = current.select(*S.TRANSACTION_COLUMNS)
    # Rows without an id can never be replaced; they bypass the join instead of
    # all hashing to the one partition of the NULL key.
    without_id = current.where(F.col("transaction_id").isNull())
    kept = current.where(F.col("transaction_id").isNotNull()).join(
        latest.select("transaction_id"), "transaction_id", "left_anti"
    )
    return kept.unionByName(without_id).unionByName(latest)


def upsert_processed(processed: DataFrame, arrivals: DataFrame, rules) -> DataFrame:
    """The processed table with the delivery log merged in by transaction id.

    Processing works per transaction id, so merging into the processed table
    equals reprocessing the export with the deliveries substituted: rows of
    delivered ids are replaced by their latest delivery after ``rules`` (the
    per-row processing rules), and a latest delivery that fails them removes
    the transaction. Inserts, replacements and removals form one relation,
    written in one commit by the caller. Merging the same deliveries again
    changes nothing.
    """
    latest = latest_deliveries(arrivals)
    kept = processed.join(latest.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(rules(latest).select(*processed.columns))


def mark_delivered(processed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Processed sales plus ``delivered``: whether the delivery log holds a version of the transaction."""
    latest = arrivals.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    marked = processed.join(latest.withColumn("delivered", F.lit(True)), "transaction_id", "left")
    return marked.withColumn("delivered", F.coalesce("delivered", F.lit(False))).select(*processed.columns, "delivered")


def arrival_lateness_profile(arrivals: DataFrame) -> DataFrame:
    """Per arrival slot: deliveries, late ones, worst lateness (s), re-deliveries.

    Lateness is ``arrived_at - timestamp`` floored to whole seconds
    (negative when the shop's clock ran ahead). A re-delivery is a row whose
    transaction id appeared at a smaller ``delivery_id``: every id has
    exactly one first delivery, so a slot's re-deliveries are its rows with
    an id minus the first deliveries that fell in it. Both sides are plain
    aggregations that combine on the map side, so an id delivered very many
    times never gathers into one task, as a window over the id would.
    """
    lateness_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("arrived_at"))
    per_slot = arrivals.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(lateness_us > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("late_deliveries"),
        F.max(F.floor(lateness_us / F.lit(MICROS_PER_SECOND))).cast("bigint").alias("max_lateness_seconds"),
        F.count("transaction_id").alias("_with_id"),
    )
    first = F.min(F.struct("delivery_id", "batch_no")).alias("_first")
    firsts = (
        arrivals.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(first)
        .groupBy(F.col("_first.batch_no").alias("batch_no"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_slot.join(firsts, "batch_no", "left").select(
        "batch_no",
        "deliveries",
        "late_deliveries",
        "max_lateness_seconds",
        (F.col("_with_id") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated_deliveries"),
    )


def restated_revenue(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Revenue per month in two versions of the processed table, and the transactions that differ.

    A transaction that moved to another month counts as removed from the one
    and added to the other. Both versions are stacked and grouped, so months
    and ids that are NULL need no join.
    """

    def sales(df: DataFrame, is_new: bool) -> DataFrame:
        amount, none = F.col("total_amount"), F.lit(None).cast("double")
        return df.select(
            "transaction_id",
            F.date_format("timestamp", "yyyy-MM").alias("month"),
            (none if is_new else amount).alias("old"),
            (amount if is_new else none).alias("new"),
        )

    by_sale = sales(reported, False).union(sales(restated, True)).groupBy("transaction_id", "month").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    return by_sale.groupBy("month").agg(
        F.coalesce(F.sum("old"), F.lit(0.0)).alias("reported_revenue"),
        F.coalesce(F.sum("new"), F.lit(0.0)).alias("restated_revenue"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
    )
