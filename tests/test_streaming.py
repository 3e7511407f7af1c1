"""Delivery streams: results independent of batch boundaries and restarts."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.arrivals import merge_deliveries
from tillroll.plans.processing import process_transactions
from tillroll.sources.tables import read_table
from tillroll.streaming import deliveries


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _log_as_files(spark, odd_dir, pieces: int, written: int | None = None):
    """The delivery log cut into ``pieces`` files in delivery order, as a shop would send it.

    Only the first ``written`` pieces are written; the returned function writes the rest.
    """
    log = read_table(spark, odd_dir, "txn_arrivals")
    folder = tempfile.mkdtemp(prefix="run-")
    ranked = log.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("delivery_id")))

    def write(first: int, last: int) -> None:
        for i in range(first, last + 1):
            ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")

    written = pieces if written is None else written
    write(1, written)
    return folder + "/part-*", log, lambda: write(written + 1, pieces)


def _batch_table(log):
    latest = deliveries.latest_deliveries(log, extra=("arrived_at", "delivery_id"))
    return deliveries.apply_row_rules(latest).select(*deliveries.STREAM_TABLE_COLUMNS)


def test_processed_stream_equals_batch_and_survives_restart(spark, odd_dir):
    source, log, deliver_rest = _log_as_files(spark, odd_dir, 5, written=2)
    root = tempfile.mkdtemp(prefix="run-")
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"
    # The first run sees two files and stops; the restart picks up the other three.
    deliveries.start_processed_table_stream(
        spark, source, table, checkpoint, max_files_per_trigger=1
    ).awaitTermination()
    deliver_rest()
    deliveries.start_processed_table_stream(
        spark, source, table, checkpoint, max_files_per_trigger=2
    ).awaitTermination()
    assert _same(deliveries.read_current_table(spark, table), _batch_table(log))


def test_stream_table_matches_single_batch_merge(spark, odd_dir):
    source, log, _ = _log_as_files(spark, odd_dir, 3)
    root = tempfile.mkdtemp(prefix="run-")
    deliveries.start_processed_table_stream(
        spark, source, f"{root}/t", f"{root}/c", max_files_per_trigger=1
    ).awaitTermination()
    streamed = deliveries.read_current_table(spark, f"{root}/t")
    assert streamed.select("transaction_id").distinct().count() == streamed.count()
    # Merging the log into an empty export is the same as the stream's table.
    empty = log.limit(0).select(*[c for c in log.columns if c not in ("delivery_id", "arrived_at", "batch_no")])
    batch = process_transactions(merge_deliveries(empty, log))
    assert _same(streamed.drop("arrived_at"), batch)


def test_hourly_stream_emits_final_hours_like_the_batch(spark, odd_dir):
    source, log, _ = _log_as_files(spark, odd_dir, 6)
    root = tempfile.mkdtemp(prefix="run-")
    deliveries.start_hourly_revenue_stream(
        spark, source, f"{root}/sink", f"{root}/c", max_files_per_trigger=1
    ).awaitTermination()
    emitted = deliveries.read_hourly_revenue(spark, f"{root}/sink")
    assert emitted.count() > 0
    expected = deliveries.hourly_revenue(log)
    both = emitted.alias("e").join(expected.alias("b"), "window_start", "left")
    mismatched = both.where(
        F.col("b.transactions").isNull()
        | (F.col("e.transactions") != F.col("b.transactions"))
        | (F.abs(F.col("e.revenue") - F.col("b.revenue")) > 1e-6)
    )
    assert mismatched.isEmpty()
    still_open = deliveries.open_hours(spark, f"{root}/sink")
    assert _same(
        emitted.union(still_open).select("window_start", "transactions"), expected.select("window_start", "transactions")
    )
    assert emitted.select("window_start").distinct().count() == emitted.count()


def test_a_clock_that_runs_ahead_closes_no_hour_early(spark, odd_dir):
    log = read_table(spark, odd_dir, "txn_arrivals")
    first = log.where("transaction_id is not null and timestamp is not null").orderBy("delivery_id").first()["delivery_id"]
    # Made up for this test: one early delivery is dated two days after it arrived.
    ahead = F.when(F.col("delivery_id") == first, F.col("timestamp") + F.expr("INTERVAL 48 HOURS")).otherwise(F.col("timestamp"))
    log = log.withColumn("timestamp", ahead)
    folder, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    log.repartitionByRange(6, "delivery_id").sortWithinPartitions("delivery_id").write.parquet(f"{folder}/log")
    for size in (1, 6):
        sink = f"{root}/sink-{size}"
        deliveries.start_hourly_revenue_stream(
            spark, f"{folder}/log", sink, f"{root}/c-{size}", max_files_per_trigger=size
        ).awaitTermination()
        found = deliveries.read_hourly_revenue(spark, sink).union(deliveries.open_hours(spark, sink))
        expected = deliveries.hourly_revenue(log)
        assert _same(found.select("window_start", "transactions"), expected.select("window_start", "transactions"))


def test_unfinished_batches_are_not_read(spark, odd_dir):
    source, log, _ = _log_as_files(spark, odd_dir, 2)
    root = tempfile.mkdtemp(prefix="run-")
    deliveries.start_processed_table_stream(spark, source, f"{root}/t", f"{root}/c").awaitTermination()
    before = deliveries.read_current_table(spark, f"{root}/t").count()
    # Made up for this test: a batch folder without the marker that it is complete.
    late = log.limit(5).withColumn("transaction_id", F.concat(F.lit("new"), F.col("delivery_id")))
    deliveries.change_set(late).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/t/changes/batch_id=99"
    )
    assert deliveries.read_current_table(spark, f"{root}/t").count() == before


def test_compaction_keeps_the_table(spark, odd_dir):
    source, log, _ = _log_as_files(spark, odd_dir, 5)
    root = tempfile.mkdtemp(prefix="run-")
    deliveries.start_processed_table_stream(
        spark, source, f"{root}/t", f"{root}/c", max_files_per_trigger=1, compact_every=2
    ).awaitTermination()
    assert _same(deliveries.read_current_table(spark, f"{root}/t"), _batch_table(log))
    # The newest base covers batch 3; batch 4 is read from its change set.
    import os

    assert sorted(os.listdir(f"{root}/t/base")) == ["upto=1", "upto=3"]


def test_upsert_laws(spark, odd_dir):
    from tillroll.operators.arrivals import upsert_processed
    from tillroll.plans.processing import apply_row_rules, processed_transactions

    log = read_table(spark, odd_dir, "txn_arrivals")
    processed = processed_transactions(spark, odd_dir).persist()
    once = upsert_processed(processed, log, apply_row_rules).persist()
    again = upsert_processed(once, log, apply_row_rules)
    cut = log.approxQuantile("delivery_id", [0.5], 0.0)[0]
    first = upsert_processed(processed, log.where(F.col("delivery_id") <= cut), apply_row_rules)
    in_parts = upsert_processed(first, log.where(F.col("delivery_id") > cut), apply_row_rules)
    assert _same(once, again)
    assert _same(once, in_parts)
    # The same as reprocessing the export with the deliveries substituted.
    feed = read_table(spark, odd_dir, "txn_feed")
    assert _same(once, process_transactions(merge_deliveries(feed, log)))


def test_hourly_stream_resumes_without_double_counting(spark, odd_dir):
    source, log, deliver_rest = _log_as_files(spark, odd_dir, 6, written=3)
    root = tempfile.mkdtemp(prefix="run-")
    sink, checkpoint = f"{root}/sink", f"{root}/c"
    deliveries.start_hourly_revenue_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    deliver_rest()
    deliveries.start_hourly_revenue_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    resumed = deliveries.read_hourly_revenue(spark, sink)

    whole_source, _, _ = _log_as_files(spark, odd_dir, 6)
    other = tempfile.mkdtemp(prefix="run-")
    deliveries.start_hourly_revenue_stream(
        spark, whole_source, f"{other}/sink", f"{other}/c", max_files_per_trigger=1
    ).awaitTermination()
    uninterrupted = deliveries.read_hourly_revenue(spark, f"{other}/sink")
    assert resumed.select("window_start").distinct().count() == resumed.count()
    assert _same(resumed.select("window_start", "transactions"), uninterrupted.select("window_start", "transactions"))


def test_live_kpis_follow_the_table_across_batches_and_restarts(spark, odd_dir):
    from tillroll.operators.metrics import sales_kpis
    from tillroll.streaming import live_kpis

    source, log, deliver_rest = _log_as_files(spark, odd_dir, 5, written=2)
    root = tempfile.mkdtemp(prefix="run-")
    kpis, checkpoint = f"{root}/kpis", f"{root}/c"
    live_kpis.start_live_kpi_stream(spark, source, kpis, checkpoint, max_files_per_trigger=1).awaitTermination()
    deliver_rest()
    live_kpis.start_live_kpi_stream(spark, source, kpis, checkpoint, max_files_per_trigger=2).awaitTermination()
    history = live_kpis.read_kpi_history(spark, kpis)
    assert sorted(r["batch_id"] for r in history.collect()) == [0, 1, 2, 3]
    got = live_kpis.latest_kpis(spark, kpis).first()
    expected = sales_kpis(_batch_table(log)).first()
    assert got["total_customers"] == expected["total_customers"]
    assert got["total_transactions"] == expected["total_transactions"]
    assert got["total_revenue"] == pytest.approx(expected["total_revenue"], rel=1e-12)
    assert got["avg_order_value"] == pytest.approx(expected["avg_order_value"], rel=1e-12)


def test_live_kpis_take_back_replaced_deliveries(spark):
    from rows import BASE
    from tillroll import schema as S
    from tillroll.operators.metrics import sales_kpis
    from tillroll.streaming import live_kpis

    # Made up for this test: (delivery, transaction, customer, quantity) per batch. Sales change customers,
    # become invalid and valid again, and one delivery is read after a newer one.
    batches = [
        [(1, "a", 1, 2), (2, "b", 1, 1), (3, None, 3, 1)],
        [(5, "a", 2, 3), (6, "c", 3, 1), (7, "c", 4, 1)],
        [(4, "a", 5, 9), (8, "b", 1, 0), (9, "c", None, 1)],
        [(10, "b", 2, 4), (11, "d", 1, 1)],
        [(12, "a", 2, 0), (13, "b", 2, 0)],
    ]
    source, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    log = None
    for n, batch in enumerate(batches):
        rows = []
        for delivery, transaction, customer, quantity in batch:
            row = BASE | {"transaction_id": transaction, "customer_id": customer, "quantity": quantity, "total_amount": 10.0 * quantity}
            row |= {"delivery_id": delivery, "arrived_at": BASE["timestamp"], "batch_no": n}
            rows.append(tuple(row[c] for c in S.ARRIVAL_SCHEMA.fieldNames()))
        part = spark.createDataFrame(rows, S.ARRIVAL_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{source}/log")
        log = part if log is None else log.union(part)
        live_kpis.start_live_kpi_stream(spark, f"{source}/log", f"{root}/kpis", f"{root}/c", compact_every=2).awaitTermination()
        assert live_kpis.latest_kpis(spark, f"{root}/kpis").first() == sales_kpis(_batch_table(log)).first()
    assert live_kpis.read_kpi_history(spark, f"{root}/kpis").count() == len(batches)


def test_stream_jobs_on_an_empty_log(spark):
    from tillroll import schema as S
    from tillroll.plans import streams

    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], S.ARRIVAL_SCHEMA).write.parquet(f"{folder}/txn_arrivals.parquet")
    assert streams.streaming_transaction_etl(spark, folder).count() == 0
    assert streams.streaming_hourly_revenue(spark, folder).count() == 0
    kpis = streams.live_sales_kpis(spark, folder).collect()
    assert [tuple(r) for r in kpis] == [(0.0, 0, 0, None)]
