"""Report and metric semantics on hand-built rows."""

from __future__ import annotations

import datetime

from rows import frame, txn
from tillroll.operators import metrics, reports, requests
from tillroll.plans.processing import process_transactions


def _processed(spark, rows):
    return process_transactions(frame(spark, rows))


def test_namesakes_split_by_id_merge_by_name(spark):
    df = _processed(spark, [txn(transaction_id="a", customer_id=1), txn(transaction_id="b", customer_id=2)])
    assert reports.top_customers(df).count() == 2
    assert metrics.customer_lifetime_value(df).count() == 1


def test_city_with_apostrophe_and_unknown_city(spark):
    df = _processed(spark, [txn(city="Port O'Danner")])
    assert reports.top_category_in_city(df, "Port O'Danner").count() == 1
    assert reports.top_category_in_city(df, "Nowhere' OR '1'='1").count() == 0


def test_main_category_without_separator_and_trimmed(spark):
    rows = [txn(transaction_id="a", category="Books>Fiction"), txn(transaction_id="b", category="Books > Poetry"),
            txn(transaction_id="c", category="Fiction")]
    out = {r["main_category"]: r["revenue"] for r in reports.main_category_revenue(_processed(spark, rows)).collect()}
    assert out == {"Books": 40.0, "Fiction": 20.0}


def test_monthly_revenue_keeps_years_apart(spark):
    rows = [txn(transaction_id="a", timestamp=datetime.datetime(2023, 1, 5)),
            txn(transaction_id="b", timestamp=datetime.datetime(2024, 1, 5))]
    df = _processed(spark, rows)
    assert [r["month"] for r in reports.monthly_revenue(df).collect()] == ["2023-01", "2024-01"]
    months = metrics.avg_sale_by_period(df).where("period = 'month'").collect()
    assert [(r["bucket"], r["transactions"]) for r in months] == [("1", 2)]


def test_ties_break_by_key(spark):
    rows = [txn(transaction_id=t, product_name=p) for t, p in [("a", "B"), ("b", "A"), ("c", "C")]]
    out = [r["product_name"] for r in reports.top_products(_processed(spark, rows), n=2).collect()]
    assert out == ["A", "B"]


def test_kpis_on_empty_input(spark):
    r = metrics.sales_kpis(_processed(spark, [])).first()
    assert (r["total_revenue"], r["total_customers"], r["total_transactions"], r["avg_order_value"]) == (0.0, 0, 0, None)


def test_top_category_per_city_agrees_with_single_city(spark, small_dir):
    from tillroll.plans.processing import processed_transactions

    p = processed_transactions(spark, small_dir).persist()
    every = {r["city"]: (r["category"], r["total_spent"]) for r in reports.top_category_per_city(p).collect()}
    for city in sorted(every)[:5]:
        one = reports.top_category_in_city(p, city).first()
        assert every[city] == (one["category"], one["total_spent"])
    p.unpersist()


def test_share_adds_up_to_100(spark, small_dir):
    from tillroll.plans.processing import processed_transactions

    shares = metrics.customer_type_share(processed_transactions(spark, small_dir)).collect()
    assert abs(sum(r["share_pct"] for r in shares) - 100.0) < 1e-9


def test_approx_distinct_within_bound(spark, medium_dir):
    from pyspark.sql import functions as F

    from tillroll.plans.processing import processed_transactions

    p = processed_transactions(spark, medium_dir)
    approx = metrics.approx_distinct_customers(p)
    exact = p.groupBy("city").agg(F.count_distinct("customer_id").alias("exact"))
    joined = approx.join(exact, "city").collect()
    assert joined
    assert all(abs(r["approx_customers"] - r["exact"]) <= max(1, 0.05 * r["exact"]) for r in joined)


def test_requests_bind_values_literally(spark):
    p = _processed(spark, [txn(city="Port O'Danner"), txn(transaction_id="b", city="Fernhill", customer_type="B2B")])
    reqs = spark.createDataFrame(
        [
            (1, datetime.datetime(2024, 11, 1), "area", None, None, None, "Port O'Danner"),
            (2, datetime.datetime(2024, 11, 1), "area", None, None, None, "port o'danner"),
            (3, datetime.datetime(2024, 11, 1), "demographics", "b2b", None, [], None),
            (4, datetime.datetime(2024, 11, 1), "demographics", None, None, ["Fernhill", "Fernhill"], None),
            (5, datetime.datetime(2024, 11, 1), "advanced", "B2C", "hourly", None, None),
            (6, datetime.datetime(2024, 11, 1), "advanced", None, "weekly", None, None),
        ],
        "request_id long, requested_at timestamp_ntz, view string, customer_type string, "
        "time_period string, cities array<string>, area string",
    )
    area = {r["request_id"]: r["category"] for r in requests.area_category_requests(p, reqs).collect()}
    assert area == {1: "Toys > Kites", 2: None}
    slices = [(r["request_id"], r["city"]) for r in requests.dashboard_slice_requests(p, reqs).collect()]
    assert slices == [(4, "Fernhill")]
    periods = [(r["request_id"], r["bucket"]) for r in requests.advanced_period_requests(p, reqs).collect()]
    assert periods == [(5, "10")]


def _rank_ok(values, v, p, slack):
    """Whether ``v`` is a value whose rank is within ``slack`` of ceil(p * n)."""
    import math

    ordered = sorted(values)
    target = math.ceil(p * len(ordered))
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


def test_numeric_summary_quartiles_within_bound(spark, medium_dir):
    from tillroll.operators.profiling import numeric_summary
    from tillroll.plans.processing import processed_transactions

    p = processed_transactions(spark, medium_dir).persist()
    summary = {r["measure"]: r for r in numeric_summary(p).collect()}
    for measure in ("price", "quantity", "total_amount"):
        values = [float(r[0]) for r in p.select(measure).collect() if r[0] is not None]
        row = summary[measure]
        assert row["n"] == len(values) and row["min"] == min(values) and row["max"] == max(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, row[col], q, 0.001 * len(values) + 1)
    p.unpersist()


def test_median_spend_within_bound(spark, medium_dir):
    from tillroll.operators.customers import customer_activity, median_customer_spend
    from tillroll.plans.processing import processed_transactions

    activity = customer_activity(processed_transactions(spark, medium_dir)).persist()
    values = [r[0] for r in activity.select("total_purchase_amount").collect()]
    median = median_customer_spend(activity).first()["median_spend"]
    assert _rank_ok(values, median, 0.5, 0.01 * len(values) + 1)
    activity.unpersist()
