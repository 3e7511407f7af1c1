"""Churn and segmentation: exact helpers against brute force, models on planted data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.quantiles import exact_lower_quantile
from tillroll.operators import evaluation, features


@pytest.mark.parametrize("n, distinct", [(1, 1), (2, 2), (7, 3), (1000, 1000), (5001, 40)])
def test_exact_quantile_matches_sorting(spark, n, distinct):
    rng = random.Random(n)
    values = [float(rng.randrange(distinct)) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    for q in (0.0, 0.25, 0.5, 0.9, 1.0):
        k = max(1, math.ceil(q * n))
        assert exact_lower_quantile(df, "x", q) == sorted(values)[k - 1]


def test_exact_quantile_of_nothing(spark):
    assert exact_lower_quantile(spark.createDataFrame([], "x double"), "x", 0.5) is None


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(6), rng.randrange(2)) for _ in range(300)]
    df = spark.createDataFrame(pairs + [(None, 1)], "s int, churn int")
    assert evaluation.area_under_roc(df, "s") == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_auc_needs_both_classes(spark):
    assert evaluation.area_under_roc(spark.createDataFrame([(1, 1), (2, 1)], "s int, churn int"), "s") is None


def _brute_f1(pairs):
    n = len(pairs)
    total = 0.0
    for c in (0, 1):
        tp = sum(1 for p, y in pairs if p == c and y == c)
        pp = sum(1 for p, _ in pairs if p == c)
        ty = sum(1 for _, y in pairs if y == c)
        prec = tp / pp if pp else 0.0
        rec = tp / ty if ty else 0.0
        total += (2 * prec * rec / (prec + rec) if prec + rec else 0.0) * ty
    return total / n


def test_weighted_f1_matches_definition(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(200)] + [(1, 1)] * 30
    df = spark.createDataFrame(pairs, "p int, churn int")
    assert evaluation.weighted_f1(df, "p").first()["f1"] == pytest.approx(_brute_f1(pairs))
    assert evaluation.weighted_f1(spark.createDataFrame([], "p int, churn int"), "p").first()["f1"] is None


def _planted_customers(spark, n=600, seed=11):
    """Made-up customers whose churn depends only on recency, the last numeric feature listed."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        recency = rng.randrange(0, 200)
        rows.append(
            (i, f"c{i}", rng.choice(["", "Fernhill", "Oakmere"]), rng.choice(["B2B", "B2C"]),
             float(rng.randrange(1, 90)), rng.uniform(10, 500), rng.uniform(100, 9000),
             recency, float(rng.randrange(1, 20)), float(rng.randrange(1, 8)),
             1 if recency > 100 else 0, "train" if i % 10 < 7 else "test")
        )
    rows.append((n, "new", "Unseen Town", "B2B", 5.0, 50.0, 250.0, 10, 2.0, 1.0, 0, "test"))
    schema = ("customer_id long, customer_name string, city string, customer_type string, "
              "total_transactions double, avg_transaction_amount double, total_purchase_amount double, "
              "recency_days int, unique_products_purchased double, unique_categories double, churn int, split string")
    return spark.createDataFrame(rows, schema)


def test_unseen_city_encodes_as_zeros(spark):
    prepared = features.prepare_churn_features(_planted_customers(spark))
    slots = features.one_hot_slots(prepared).where("customer_name = 'new' AND column_name = 'city'").first()
    assert slots["hot_slot"] is None and slots["size"] == 3
    vec = prepared.rows.where("customer_name = 'new'").select(features.as_array("features")).first()["features"]
    assert vec[6 + 2:] == [0.0, 0.0, 0.0]


def test_fitting_without_any_measured_customer_is_an_error(spark):
    df = _planted_customers(spark).withColumn("recency_days", F.lit(None).cast("int"))
    with pytest.raises(Exception):
        features.prepare_churn_features(df).rows.count()


def test_city_of_an_unmeasured_customer_has_a_slot(spark):
    """A customer without a dated sale has no recency, but their city counts for the encoding."""
    rows = _planted_customers(spark, n=60)
    alone = rows.where("split = 'train'").limit(1).withColumn("city", F.lit("Faraway"))
    rows = rows.union(alone.withColumn("recency_days", F.lit(None).cast(rows.schema["recency_days"].dataType)).select(rows.columns))
    prepared = features.prepare_churn_features(rows)
    cities = prepared.labels["city"]
    assert "Faraway" in cities
    size = len(features.CHURN_NUMERIC_FEATURES) + len(cities) + len(prepared.labels["customer_type"])
    vectors = [r["features"] for r in prepared.rows.select("city", "features").collect() if r["city"] != "Faraway"]
    assert {v.size for v in vectors} == {size}
    unmeasured = prepared.rows.where("city = 'Faraway'").select("features", "scaled_features").collect()
    assert [tuple(r) for r in unmeasured] == [(None, None)]


def _three_groups(spark):
    """Made-up customers in three well-separated groups of purchase behaviour."""
    rng = random.Random(2)
    rows = []
    for g, (amount, freq, qty, div) in enumerate([(50, 5, 2, 1), (500, 40, 20, 6), (2000, 120, 80, 12)]):
        for i in range(60):
            rows.append((g * 1000 + i, amount * rng.uniform(0.95, 1.05), freq + rng.randrange(3),
                         qty * rng.uniform(0.95, 1.05), div + rng.randrange(2)))
    return spark.createDataFrame(
        rows, "customer_id long, avg_purchase_amount double, purchase_frequency long, "
        "avg_purchase_quantity double, category_diversity long"
    )
