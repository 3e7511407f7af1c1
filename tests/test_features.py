"""Feature vectors and scores, checked against plain Python on the smallest tables."""

from __future__ import annotations

import math
import statistics

import pytest

from tillroll.operators.features import CHURN_NUMERIC_FEATURES
from tillroll.plans import modelling

KEYS = ("customer_id", "customer_name", "city", "customer_type")


def _key(r):
    return tuple(r[k] for k in KEYS)


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return [r.asDict() for r in modelling.train_test_split(spark, small_dir).collect()]


@pytest.fixture(scope="module")
def indexes(spark, small_dir):
    out = {}
    for r in modelling.index_categories(spark, small_dir).collect():
        if r["value"] is not None:
            out.setdefault(r["column_name"], {})[r["value"]] = r["label_index"]
    return out


def _expected_vector(row, indexes):
    vec = [float(row[c]) for c in CHURN_NUMERIC_FEATURES]
    for column in ("customer_type", "city"):
        slots = [0.0] * len(indexes[column])
        slot = indexes[column].get(row[column])
        if slot is not None:
            slots[slot] = 1.0
        vec.extend(slots)
    return vec


def test_assembled_vectors(spark, small_dir, labelled, indexes):
    got = {_key(r): r["features"] for r in modelling.assemble_features(spark, small_dir).collect()}
    assert len(got) == len(labelled)
    for row in labelled:
        assert got[_key(row)] == _expected_vector(row, indexes)


def test_scaled_vectors_use_training_stddev(spark, small_dir, labelled, indexes):
    vectors = {_key(r): _expected_vector(r, indexes) for r in labelled}
    train = [vectors[_key(r)] for r in labelled if r["split"] == "train"]
    stds = [statistics.stdev(col) if len(col) > 1 else 0.0 for col in zip(*train)]
    got = {_key(r): r["scaled_features"] for r in modelling.scale_features(spark, small_dir).collect()}
    for key, vec in vectors.items():
        expected = [v / s if s else 0.0 for v, s in zip(vec, stds)]
        assert got[key] == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_scores_agree_across_queries(spark, small_dir, labelled):
    test_scores = {_key(r): r for r in modelling.churn_logistic_regression(spark, small_dir).collect()}
    everyone = {_key(r): r for r in modelling.score_all_customers(spark, small_dir).collect()}
    assert len(everyone) == len(labelled)
    assert set(test_scores) == {_key(r) for r in labelled if r["split"] == "test"}
    for key, r in test_scores.items():
        assert everyone[key]["churn_probability"] == pytest.approx(r["probability"], abs=1e-12)
        assert r["prediction"] == int(r["probability"] > 0.5)
    card = modelling.churn_scorecard(spark, small_dir).collect()
    assert len(card) == len(test_scores)
    for r in card:
        assert math.isclose(r["churn_probability"] + r["no_churn_probability"], 1.0)
        assert r["predicted_churn"] == ("Yes" if r["churn_probability"] > 0.5 else "No")


def test_model_comparison_laws(spark, small_dir, labelled):
    rows = {r["model"]: r for r in modelling.churn_model_comparison(spark, small_dir).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    for r in rows.values():
        assert r["train_rows"] + r["test_rows"] == len(labelled)
        assert r["auc"] is None or 0.0 <= r["auc"] <= 1.0
        assert 0.0 <= r["f1"] <= 1.0


def test_feature_importance_names_every_slot(spark, small_dir, indexes):
    names = [r["feature"] for r in modelling.feature_importance(spark, small_dir).collect()]
    expected = list(CHURN_NUMERIC_FEATURES)
    for column in ("customer_type", "city"):
        expected += [f"{column}={v}" for v, _ in sorted(indexes[column].items(), key=lambda kv: kv[1])]
    assert sorted(names) == sorted(expected)
