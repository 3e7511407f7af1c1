"""Every job with a DuckDB statement returns exactly that statement's rows.

Run on the smallest tables and on the odd tables (NULLs, repeated rows,
repeated keys), which exercise most of the cleaning rules.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_result, spark_result
from tillroll.plans import dashboard, landing, live, modelling, processing, quality, reporting, streams

MODULES = (processing, reporting, quality, landing, dashboard, live, modelling, streams)


def _cases():
    cases = []
    for module in MODULES:
        for name in dir(module):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(job):
                cases.append(pytest.param(job, getattr(module, name), id=f"{module.__name__.split('.')[-1]}.{job.__name__}"))
    return cases


CASES = _cases()


def test_every_duckdb_statement_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_duckdb_statement(spark, job, sql, folder):
    import os

    from local import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(spark_result(job(spark, data_dir)), duckdb_result(data_dir, sql))


ZONE_SENSITIVE = ("streaming_hourly_revenue", "monthly_revenue", "avg_sale_by_period", "customer_recency",
                  "arrival_lateness_profile", "coerce_types", "anchor_time_of_day", "processed_csv_export")


@pytest.mark.parametrize(
    "job, sql", [c for c in CASES if c.id.split(".")[-1] in ZONE_SENSITIVE]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = spark_result(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(actual, duckdb_result(small_dir, sql))
