"""Physical plan shapes the library relies on at scale."""

from __future__ import annotations

import pytest

from tillroll.operators import cleaning, profiling, reports
from tillroll.plans import dashboard, processing, reporting
from tillroll.sources.tables import read_table


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tree(df) -> str:
    """Just the operator tree of the formatted plan, each node named once."""
    return _formatted(df).split("\n\n")[0]


@pytest.mark.parametrize(
    "job",
    [reporting.top_customers, reporting.city_performance, reporting.avg_sale_by_period,
     dashboard.dashboard_slice_requests, reporting.monthly_revenue],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _formatted(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("n", [5, 100])
def test_rankings_are_top_k(spark, small_dir, n):
    processed = processing.processed_transactions(spark, small_dir)
    plan = _formatted(reports.top_products(processed, n=n))
    assert "TakeOrderedAndProject" in plan


def test_missing_profile_scans_once(spark, small_dir):
    plan = _tree(profiling.missing_value_profile(read_table(spark, small_dir, "txn_feed")))
    assert plan.count("Scan parquet") == 1


def test_request_filters_reach_the_scan(spark, small_dir):
    plan = _formatted(dashboard.area_category_requests(spark, small_dir))
    assert "PushedFilters: [IsNotNull(view), EqualTo(view,area)]" in plan


def test_dedupe_combines_before_the_shuffle(spark, small_dir):
    df = cleaning.dedupe_transactions(read_table(spark, small_dir, "txn_feed"))
    tree = _tree(df)
    assert tree.count("Exchange") == 1
    assert "WindowGroupLimit" in tree.split("Exchange")[1]  # below the shuffle


def test_reports_prune_columns_after_processing(spark, small_dir):
    processed = processing.processed_transactions(spark, small_dir)
    plan = _formatted(reports.top_cities(processed))
    # Only the aggregation's columns cross the second shuffle.
    exchange = plan.split("Exchange")[1]
    assert "customer_name" not in exchange.split("Arguments")[0]


def test_settings_scale_with_input():
    from tillroll.session import settings_for

    small = settings_for(10 * 1024**2, total_cores=8)
    huge = settings_for(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == 409600
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
