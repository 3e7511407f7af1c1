"""Structured Streaming jobs over the live delivery log.

Two jobs read the log with a declared schema and record their progress in
a checkpoint, so a stopped job resumes after its last committed batch:

* :func:`start_processed_table_stream` keeps a processed-transactions table
  current. Each micro-batch writes the change it makes (the processed latest
  delivery of each id it holds, or a tombstone when that delivery fails the
  rules) to a folder named after the batch; the table is the latest version
  of each id over a compacted base and the later change sets. Rerunning a
  batch after a stop rewrites that same folder from the same inputs, so
  every delivery is applied exactly once.
* :func:`start_hourly_revenue_stream` reports revenue per event-time hour.
  A delivery counts only if it arrives within two hours after its hour
  closes. Each micro-batch adds its deliveries to the hours that are still
  open and reports the hours whose deadline the log's arrival time has
  passed, so a shop clock that runs ahead closes nothing early.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema as S
from tillroll.operators.arrivals import latest_deliveries
from tillroll.plans.processing import apply_row_rules
from tillroll.sources.tables import committed_numbers

# A delivery counts for its hour if it arrives before the hour's start plus this much.
HOUR_DEADLINE = "3 hours"

STREAM_TABLE_COLUMNS = S.PROCESSED_COLUMNS + ("arrived_at",)


def read_delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log at ``path`` (Parquet files) as a stream with the declared schema."""
    reader = spark.readStream.schema(S.ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# --- current processed table ------------------------------------------------------------
#
# Layout under the table root:
#   changes/batch_id=<n>/   the processed latest delivery of every id delivered in batch n,
#                           and a tombstone for each id whose latest delivery fails the rules
#   base/upto=<n>/          a compacted snapshot of everything up to batch n
# The current table is, per id, the row with the highest delivery_id among the newest base
# and the change sets after it, kept if it is not a tombstone.

_LIVE = "_live"
# Fold change sets into a new base snapshot after this many micro-batches.
COMPACT_EVERY = 8

_TABLE_SCHEMA = T.StructType(
    S.PROCESSED_SCHEMA.fields
    + [
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField(_LIVE, T.BooleanType()),
    ]
)


def change_set(batch: DataFrame) -> DataFrame:
    """The changes one batch of deliveries makes, by transaction id.

    Each id's latest delivery in the batch, processed, with ``_live`` true;
    an id whose latest delivery fails the processing rules gets a tombstone
    (``_live`` false) that removes any earlier version. Cost: the batch only.
    """
    latest = latest_deliveries(batch, extra=("arrived_at", "delivery_id"))
    kept = apply_row_rules(latest).withColumn(_LIVE, F.lit(True))
    removed = latest.join(kept.select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", "delivery_id", F.lit(False).alias(_LIVE)
    )
    return kept.select(*_TABLE_SCHEMA.fieldNames()).unionByName(removed, allowMissingColumns=True)


def _merge_latest(rows: DataFrame) -> DataFrame:
    """Per id, the row with the highest ``delivery_id`` (tombstones included)."""
    carried = [c for c in _TABLE_SCHEMA.fieldNames() if c not in ("transaction_id", "delivery_id")]
    latest = F.max(F.struct("delivery_id", *carried)).alias("_l")
    return rows.groupBy("transaction_id").agg(latest).select(
        "transaction_id", *[F.col(f"_l.{c}").alias(c) for c in ("delivery_id", *carried)]
    )


def change_log(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Rows of the newest base below ``root`` and of the change sets after it (up to batch ``upto``)."""
    bases = [b for b in committed_numbers(spark, f"{root}/base", "upto") if upto is None or b <= upto]
    parts = []
    after = -1
    if bases:
        after = bases[-1]
        parts.append(spark.read.schema(schema).parquet(f"{root}/base/upto={after}"))
    batches = [n for n in committed_numbers(spark, f"{root}/changes", "batch_id") if after < n and (upto is None or n <= upto)]
    if batches:  # by name: a folder that is still being written has no success marker
        parts.append(spark.read.schema(schema).parquet(*(f"{root}/changes/batch_id={n}" for n in batches)))
    if not parts:
        return spark.createDataFrame([], schema).limit(0)  # known to be empty when planned, so joins with it vanish
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return rows


def _merged(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Newest base plus later change sets (up to batch ``upto``), latest version per id."""
    return _merge_latest(change_log(spark, root, _TABLE_SCHEMA, upto))


def read_current_table(spark: SparkSession, root: str) -> DataFrame:
    """The streamed processed table as of the last committed batch."""
    return _merged(spark, root).where(F.col(_LIVE)).select(*STREAM_TABLE_COLUMNS)


def _upsert_batch(root: str, compact_every: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Overwriting this batch's own folder makes a replay after a stop idempotent.
        change_set(batch).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            _merged(spark, root, upto=batch_id).write.mode("overwrite").parquet(f"{root}/base/upto={batch_id}")

    return run


def start_processed_table_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the processed table at ``table_root`` current from the delivery log at ``source``.

    Each micro-batch writes only its own change set, so its cost follows
    the batch, not the table; every ``compact_every`` batches the changes
    are folded into a base snapshot so reads stay bounded. Running KPIs of
    the table are kept by :mod:`tillroll.streaming.live_kpis`. With
    ``available_now`` the query processes what is in the log and stops.
    """
    writer = (
        read_delivery_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_upsert_batch(table_root, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- hourly revenue ---------------------------------------------------------------------


def hour_start(ts: Column) -> Column:
    """Start of the hour of a zone-less timestamp, built from its fields so no time zone applies."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def _on_time(df: DataFrame) -> DataFrame:
    hour = hour_start(F.col("timestamp"))
    deadline = hour + F.expr(f"INTERVAL {HOUR_DEADLINE}")
    return (
        df.where(F.col("transaction_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("window_start", hour)
        .withColumn("deadline", deadline)
        .where(F.col("arrived_at") < F.col("deadline"))
    )


def _revenue_per_window(kept: DataFrame, keys: list[str]) -> DataFrame:
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("revenue")
    )


_OPEN_COLUMNS = [c for c in S.TRANSACTION_COLUMNS if c != "transaction_id"]


def _latest_per_hour(on_time: DataFrame) -> DataFrame:
    """Per hour and transaction id, the delivery with the highest ``delivery_id``."""
    latest = F.max(F.struct("delivery_id", *_OPEN_COLUMNS)).alias("_l")
    return on_time.groupBy("window_start", "transaction_id").agg(latest).select(
        "window_start", "transaction_id", *[F.col(f"_l.{c}").alias(c) for c in ("delivery_id", *_OPEN_COLUMNS)]
    )


def _revenue(latest: DataFrame) -> DataFrame:
    kept = _revenue_per_window(apply_row_rules(latest), ["window_start"])
    return kept.select("window_start", "transactions", "revenue")


def hourly_revenue(deliveries: DataFrame) -> DataFrame:
    """Batch form: revenue and count per hour of the latest on-time delivery of each id in that hour.

    The defining semantics of the stream, over a complete log.
    """
    return _revenue(_latest_per_hour(_on_time(deliveries)))


def revenue_lateness(deliveries: DataFrame) -> DataFrame:
    """Per hour, what was counted on time, what only later deliveries say, and the final revenue.

    Each sale of an hour has two versions: its latest on-time delivery and its
    latest of all. A version that fails the processing rules counts nowhere.
    """
    hour = hour_start(F.col("timestamp"))
    rows = deliveries.where("transaction_id is not null and timestamp is not null").withColumn("window_start", hour)
    late = F.col("arrived_at") >= F.col("window_start") + F.expr(f"INTERVAL {HOUR_DEADLINE}")
    version = F.struct("delivery_id", late.alias("late"), *_OPEN_COLUMNS)
    both = rows.groupBy("window_start", "transaction_id").agg(F.max(F.when(~late, version)).alias("on_time"), F.max(version).alias("final"))
    versions = F.array(*(F.struct(F.lit(k == "final").alias("is_final"), F.col(k).alias("v")) for k in ("on_time", "final")))
    each = both.select("window_start", "transaction_id", F.explode(versions).alias("e")).where("e.v is not null")
    kept = apply_row_rules(each.select("window_start", "transaction_id", "e.is_final", "e.v.*"))

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("total_amount"))), F.lit(0.0))

    final, missed = F.col("is_final"), F.col("is_final") & F.col("late")
    return kept.groupBy("window_start").agg(
        F.count_if(~final).alias("on_time_transactions"), total(~final).alias("on_time_revenue"),
        F.count_if(missed).alias("late_transactions"), total(missed).alias("late_revenue"), total(final).alias("final_revenue"),
    )


def _close_hours(source: str, root: str):
    """Process one batch: add its on-time deliveries to the open hours, and report those that are over.

    An hour is over when the log has arrived at its deadline, whatever the
    clocks of the shops say. Deliveries of open hours are kept in one folder
    per batch, made from the folder before it, so a replayed batch gives the
    same result. A file read late may hold on-time deliveries of hours that
    have been reported; those hours are computed again from the log, and the
    new row replaces the old one. Folders that no replay can need are removed
    if this run made them.
    """
    made: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = batch.agg(F.max("arrived_at")).first()[0]
        rows = _on_time(batch).select("window_start", "transaction_id", "delivery_id", *_OPEN_COLUMNS)
        earlier = [n for n in committed_numbers(spark, f"{root}/clock", "batch_id") if n < batch_id]
        reported = F.lit(False)
        if earlier:
            before = spark.read.parquet(f"{root}/clock/batch_id={earlier[-1]}").first()[0]
            clock = max((c for c in (clock, before) if c is not None), default=None)
            reported = _is_over(before)
        again = rows.where(reported).select("window_start").distinct()
        rows = rows.where(~reported)
        if earlier:
            rows = rows.unionByName(_open_deliveries(spark, root, earlier[-1]))
        state = f"{root}/open/batch_id={batch_id}"
        _latest_per_hour(rows).withColumn("over", _is_over(clock)).write.mode("overwrite").parquet(state)
        hours = _revenue(spark.read.parquet(state).where("over").drop("over"))
        first, last = again.agg(F.min("window_start"), F.max("window_start")).first()
        if first is not None:
            log = spark.read.schema(batch.schema).parquet(source)
            log = log.where((F.col("timestamp") >= _ntz_literal(first)) & (F.col("timestamp") < _ntz_literal(last + datetime.timedelta(hours=1))))
            hours = hours.unionByName(again.join(hourly_revenue(log), "window_start", "left"))
        hours.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{root}/hours/batch_id={batch_id}")
        spark.range(1).select(_ntz_literal(clock).alias("clock")).write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")
        made.append(batch_id)
        while len(made) > 2:
            folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/open/batch_id={made.pop(0)}")
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return run


def _is_over(clock: datetime.datetime | None) -> Column:
    """Whether the log has arrived at the deadline of a row's hour."""
    if clock is None:
        return F.lit(False)
    return F.col("window_start") + F.expr(f"INTERVAL {HOUR_DEADLINE}") <= _ntz_literal(clock)


def _open_deliveries(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{root}/open/batch_id={batch_id}").where("not over").drop("over")


def start_hourly_revenue_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Report ``window_start, transactions, revenue`` per hour below ``sink``, each hour once it is final.

    Files may be read out of order: an hour that gets more on-time deliveries is reported anew. Read the result with
    :func:`read_hourly_revenue`, and hours that aren't over yet with :func:`open_hours`.
    """
    writer = (
        read_delivery_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_close_hours(source, sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


_HOURS = "window_start timestamp_ntz, transactions long, revenue double"


def read_hourly_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """Hours reported as final so far by :func:`start_hourly_revenue_stream`."""
    batches = committed_numbers(spark, f"{sink}/hours", "batch_id")
    if not batches:
        return spark.createDataFrame([], _HOURS)
    rows = spark.read.schema(f"{_HOURS}, batch long").parquet(*(f"{sink}/hours/batch_id={n}" for n in batches))
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct("transactions", "revenue"), "batch").alias("r"))
    return latest.select("window_start", "r.*").where("transactions is not null")


def open_hours(spark: SparkSession, sink: str) -> DataFrame:
    """Revenue so far of the hours whose deadline the log hasn't reached."""
    batches = committed_numbers(spark, f"{sink}/open", "batch_id")
    if not batches:
        return spark.createDataFrame([], _HOURS)
    return _revenue(_open_deliveries(spark, sink, batches[-1]))


def _ntz_literal(value: datetime.datetime | None) -> Column:
    """A zone-less timestamp literal: parsed from text, so no time zone is applied."""
    return F.lit(value.isoformat(sep=" ") if value else None).cast(T.TimestampNTZType())
