"""Cleaning and processing rules on hand-built rows, one case per rule."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from rows import frame, txn
from tillroll.operators import cleaning
from tillroll.plans.processing import process_transactions


def _ids(df):
    return sorted(r["transaction_id"] for r in df.select("transaction_id").collect())


# Each case changes one valid row (price 10, quantity 2, total 20); True means it survives processing.
PROCESSING_CASES = [
    ({"customer_id": None}, False),
    ({"city": None}, True),
    ({"city": "NULL"}, True),
    ({"timestamp": None}, True),
    ({"customer_type": " b2c "}, True),
    ({"category": "Toys   >  Kites"}, True),
    ({"quantity": None}, False),
    ({"price": float("nan")}, False),
    ({"price": -10.0, "total_amount": -20.0}, False),
    ({"total_amount": 25.0}, False),
    ({"quantity": 1, "total_amount": 10.01}, True),
    ({"price": 100.0, "quantity": 1, "total_amount": 100.01}, False),
]


@pytest.mark.parametrize("change, kept", PROCESSING_CASES)
def test_processing_case(spark, change, kept):
    out = process_transactions(frame(spark, [txn(**change)])).collect()
    assert len(out) == (1 if kept else 0)


def test_processing_normalises_and_derives(spark):
    rows = [
        txn(transaction_id="A", city=None, customer_type=" b2c ", category="Toys \t  >\n Kites "),
        txn(transaction_id="B", timestamp=None, customer_type="\tb2b"),
    ]
    out = {r["transaction_id"]: r for r in process_transactions(frame(spark, rows)).collect()}
    assert out["A"]["city"] == "Unknown"
    assert out["A"]["customer_type"] == "B2C"
    assert out["A"]["category"] == "Toys > Kites "
    assert out["A"]["unit_price"] == 10.0
    assert out["A"]["transaction_date"] == datetime.date(2024, 3, 1)
    # A tab is not a space: trimming keeps it, so the type stays distinct.
    assert out["B"]["customer_type"] == "\tB2B"
    assert out["B"]["transaction_date"] is None


def test_fill_defaults_leaves_text_markers(spark):
    rows = [txn(city="", customer_name="NULL", category=None, price=None, quantity=None, total_amount=float("nan"))]
    r = cleaning.fill_defaults(frame(spark, rows)).first()
    assert (r["city"], r["customer_name"], r["category"]) == ("", "NULL", "Uncategorized")
    assert (r["price"], r["quantity"], r["total_amount"]) == (0.0, 0, 0.0)


def test_drop_missing_keys_keeps_blank_text(spark):
    rows = [txn(transaction_id=""), txn(customer_type=" "), txn(customer_type=None), txn(transaction_id=None)]
    assert cleaning.drop_missing_keys(frame(spark, rows)).count() == 2


def test_clamp_keeps_null_and_nan(spark):
    rows = [txn(price=-1.0, quantity=-3, total_amount=None), txn(transaction_id="B", price=float("nan"))]
    out = {r["transaction_id"]: r for r in cleaning.clamp_negatives(frame(spark, rows)).collect()}
    assert (out["TX_1"]["price"], out["TX_1"]["quantity"], out["TX_1"]["total_amount"]) == (0.0, 0, None)
    assert math.isnan(out["B"]["price"])


def test_flag_null_and_nan(spark):
    rows = [
        txn(transaction_id="null", total_amount=None),
        txn(transaction_id="nan", price=float("nan")),
        txn(transaction_id="ok"),
    ]
    out = {r["transaction_id"]: r["is_valid_transaction"] for r in cleaning.flag_consistent_totals(frame(spark, rows)).collect()}
    assert out == {"null": None, "nan": False, "ok": True}


def test_survivor_is_earliest_then_smallest_with_nulls_last(spark):
    t = datetime.datetime(2024, 3, 1, 10, 30)
    rows = [
        txn(timestamp=t + datetime.timedelta(hours=1), customer_name="A"),
        txn(timestamp=None, customer_name="A"),
        txn(timestamp=t, customer_name=None),
        txn(timestamp=t, customer_name="Zed"),
        txn(timestamp=t, customer_name="Zed", price=float("nan")),
        txn(transaction_id=None, customer_name="n1"),
        txn(transaction_id=None, customer_name="n0"),
    ]
    out = {r["transaction_id"]: r for r in cleaning.dedupe_transactions(frame(spark, rows)).collect()}
    assert out["TX_1"]["customer_name"] == "Zed" and out["TX_1"]["price"] == 10.0
    # All NULL ids form one group.
    assert out[None]["customer_name"] == "n0"
    assert len(out) == 2


def test_dedupe_is_idempotent_and_independent_of_partitioning(spark, odd_dir):
    from tillroll.sources.tables import read_table

    feed = read_table(spark, odd_dir, "txn_feed")
    once = cleaning.dedupe_transactions(feed)
    twice = cleaning.dedupe_transactions(once)
    shuffled = cleaning.dedupe_transactions(feed.repartition(13, F.rand(7)))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(once).isEmpty()
    assert once.select("transaction_id").distinct().count() == once.count()


def test_processing_is_idempotent(spark, odd_dir):
    from tillroll import schema as S
    from tillroll.sources.tables import read_table

    once = process_transactions(read_table(spark, odd_dir, "txn_feed"))
    again = process_transactions(once.select(*S.TRANSACTION_COLUMNS))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_empty_input(spark):
    df = process_transactions(frame(spark, []))
    assert df.count() == 0


def test_processing_job_logs_the_input_profile(spark, odd_dir, caplog):
    import logging
    import tempfile

    from tillroll.operators.profiling import missing_value_profile
    from tillroll.plans.processing import run_processing_job
    from tillroll.sources.tables import read_table

    source = read_table(spark, odd_dir, "txn_feed")
    with caplog.at_level(logging.INFO, logger="tillroll.plans.processing"):
        written = run_processing_job(spark, source, tempfile.mkdtemp(prefix="run-") + "/p")
    logged = {}
    for record in caplog.records:
        if record.getMessage().startswith("missing "):
            column, count = record.getMessage()[len("missing "):].split(": ")
            logged[column] = int(count)
    expected = {r["column_name"]: r["missing"] for r in missing_value_profile(source).collect()}
    assert logged == expected
    assert written.count() == process_transactions(source).count()


def test_a_rerun_replaces_the_published_table_and_a_stopped_one_leaves_it(spark, odd_dir):
    import tempfile

    from tillroll.plans.processing import published_transactions, run_processing_job
    from tillroll.sources.tables import read_table

    source, root = read_table(spark, odd_dir, "txn_feed"), tempfile.mkdtemp(prefix="run-")
    first = {tuple(r) for r in run_processing_job(spark, source, root).collect()}
    run_processing_job(spark, source, root)
    assert {tuple(r) for r in published_transactions(spark, root).collect()} == first
    stops = F.when(F.col("city").isNotNull(), F.raise_error(F.lit("stopped"))).otherwise(F.col("product_name"))
    with pytest.raises(Exception, match="stopped"):
        run_processing_job(spark, source.withColumn("product_name", stops), root)
    assert {tuple(r) for r in published_transactions(spark, root).collect()} == first
    run_processing_job(spark, source.where("city is null"), root)
    assert published_transactions(spark, root).count() < len(first)
