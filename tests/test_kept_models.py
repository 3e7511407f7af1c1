"""Jobs with kept models, label limits and lateness per hour: their laws on the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from local import data_root
from pyspark.sql import functions as F
from tillroll.operators.arrivals import mark_delivered
from tillroll.plans import kept_models, live, modelling, streams
from tillroll.plans.processing import processed_transactions
from tillroll.sources.tables import read_table
from tillroll.streaming import deliveries


def test_kept_churn_model_scores_as_the_fitted_one(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    sales = processed_transactions(spark, odd_dir)
    kept_models.keep_churn_model(sales, folder)
    kept = {tuple(r)[:4]: r.churn_probability for r in kept_models.churn_scores(sales, folder).collect()}
    fitted = {tuple(r)[:4]: r.churn_probability for r in modelling.score_all_customers(spark, odd_dir).collect()}
    assert kept == {k: v if v is None else pytest.approx(v, abs=1e-6) for k, v in fitted.items()}
    # Made up for this test: one customer moves to a city without training rows.
    one = sales.where("timestamp is not null").limit(1).withColumn("city", F.lit("Nowhere"))
    assert kept_models.churn_scores(one, folder).first().churn_probability is not None


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sales_before_and_after_deliveries_move_the_export_once(spark, odd_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.catalog.clearCache()  # a cached export would be planned in another way
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        marked = mark_delivered(processed_transactions(spark, odd_dir), read_table(spark, odd_dir, "txn_arrivals"))
        history, current = live.sales_before_and_after(spark, odd_dir)
        # One exchange of the export and one of the log; then only the log is exchanged.
        assert [df._jdf.queryExecution().executedPlan().toString().count("Exchange ") for df in (marked, history, current)] == [2, 0, 1]
    finally:
        spark.conf.set(threshold, before)
    assert _same(history, processed_transactions(spark, odd_dir))
    assert _same(current, live.arrivals_upsert(spark, odd_dir))


def test_live_segments_place_customers_by_their_sales_after_the_deliveries(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    kept_models.keep_segments(processed_transactions(spark, odd_dir), folder)
    before = {r.customer_id: r.cluster for r in modelling.customer_segments(spark, odd_dir).collect()}
    after = kept_models.nearest_segments(live.arrivals_upsert(spark, odd_dir), folder).collect()
    found = {tuple(r) for r in kept_models.live_customer_segments(spark, odd_dir).collect()}
    assert found == {(r.customer_id, r.cluster, before.get(r.customer_id)) for r in after} and found


def test_forecast_ranks_customers_who_stop(spark):
    sales = processed_transactions(spark, os.path.join(data_root(), "sf0.1"))
    found = kept_models.forecast_churn(sales, tempfile.mkdtemp(prefix="run-"))
    assert found.auc > 0.75 and 0 < found.f1 <= 1


def test_forecast_features_use_no_later_sales(spark, odd_dir):
    sales = processed_transactions(spark, odd_dir)
    last = sales.agg(F.max("transaction_date")).first()[0]
    later = F.datediff(F.lit(last), "transaction_date") < kept_models.FORECAST_DAYS
    changed = sales.withColumn("total_amount", F.when(later, 1e9).otherwise(F.col("total_amount")))
    before, after = ({tuple(r) for r in kept_models.forecast_features(s).drop("spend").collect()} for s in (sales, changed))
    assert before == after and before
    assert kept_models.forecast_features(changed).agg(F.max("spend")).first()[0] < 1e9


def test_label_limits_move_the_churned_share(spark, odd_dir):
    found = kept_models.label_sensitivity(processed_transactions(spark, odd_dir), (30, 60), (50, 100)).collect()
    churned = {(r.inactivity_days, r.min_transactions): r.churned for r in found}
    assert churned[30, 50] >= churned[60, 50] <= churned[60, 100]
    assert churned[60, 50] == modelling.churn_labels(spark, odd_dir).where("churn = 1").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_on_time_revenue_equals_the_hourly_stream(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = live.hourly_revenue_lateness(spark, data_dir).collect()
    on_time = {r.window_start: (r.on_time_transactions, pytest.approx(r.on_time_revenue)) for r in rows if r.on_time_transactions}
    assert {r[0]: (r[1], r[2]) for r in streams.streaming_hourly_revenue(spark, data_dir).collect()} == on_time
    assert any(r.late_transactions for r in rows)


def test_files_read_out_of_order_report_each_hour_once(spark, odd_dir):
    log = read_table(spark, odd_dir, "txn_arrivals")
    cuts = log.agg(F.percentile("delivery_id", F.array(*(F.lit(x / 4) for x in range(5))))).first()[0]
    source, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for part in (0, 2, 1, 3):  # written, and so read, with the middle parts swapped
        last = F.col("delivery_id") <= cuts[4] if part == 3 else F.col("delivery_id") < cuts[part + 1]
        log.where((F.col("delivery_id") >= cuts[part]) & last).coalesce(1).write.mode("append").parquet(f"{source}/log")
    query = deliveries.start_hourly_revenue_stream(spark, f"{source}/log", f"{root}/hours", f"{root}/c", max_files_per_trigger=1)
    query.awaitTermination()
    found = deliveries.read_hourly_revenue(spark, f"{root}/hours").union(deliveries.open_hours(spark, f"{root}/hours")).collect()
    expected = {r[0]: r[1] for r in deliveries.hourly_revenue(log).collect()}
    assert {r[0]: r[1] for r in found} == expected and len(found) == len(expected)
