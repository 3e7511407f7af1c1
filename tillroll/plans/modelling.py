"""Churn and segmentation jobs over a folder of input tables.

Customer rows are derived from the processed sales with the default churn
rule (60 days, 50 transactions, exact median spend) and split 70/30 by a
salted hash of the customer id. Deterministic steps have DuckDB statements
(``*_SQL``); fitted models are checked by their quality laws instead.

Jobs that fit a model keep it, with its feature preparation, at its fixed place
below the shared work folder (``published_path``). ``sources.models`` loads it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import churn, customers, features, segments
from tillroll.operators.customers import ACTIVITY_KEYS
from tillroll.operators.evaluation import area_under_roc, weighted_f1 as weighted_f1_of
from tillroll.operators.features import as_array
from tillroll.plans.processing import processed_sql, processed_transactions
from tillroll.sources.models import keep_models
from tillroll.sources.tables import checkpointed, published_path

PREPARATION = "churn-preparation"
LOGISTIC_MODEL = "churn-logistic-regression"
FOREST_MODEL = "churn-random-forest"
COMPARED_MODELS = "churn-comparison"
SEGMENTS = "customer-segments"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.labelled_customers(processed_transactions(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str) -> features.ChurnFeatures:
    return features.prepare_churn_features(_labelled(spark, data_dir))


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).where(F.col("split") == "test")


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer (id, name, city, type): transactions, spend, last purchase, variety."""
    return customers.customer_activity(processed_transactions(spark, data_dir))


_ACTIVITY_SQL = """
SELECT customer_id, customer_name, city, customer_type,
       count(transaction_id) AS total_transactions, avg(total_amount) AS avg_transaction_amount,
       sum(total_amount) AS total_purchase_amount, max(timestamp) AS last_purchase_date,
       count(DISTINCT product_name) AS unique_products_purchased,
       count(DISTINCT category) AS unique_categories
FROM p GROUP BY customer_id, customer_name, city, customer_type"""
CUSTOMER_ACTIVITY_SQL = f"WITH p AS ({processed_sql()})\n{_ACTIVITY_SQL}"

_RECENCY_SQL = f"""
WITH p AS ({processed_sql()}),
a AS ({_ACTIVITY_SQL})
SELECT a.*, CAST(date_diff('day', CAST(last_purchase_date AS DATE),
                           (SELECT max(transaction_date) FROM p)) AS INTEGER) AS recency_days
FROM a"""


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer activity plus days since the last purchase, from the end of the data."""
    processed = processed_transactions(spark, data_dir)
    activity = customers.customer_activity(processed)
    return customers.customer_recency(activity, customers.latest_date(processed))


CUSTOMER_RECENCY_SQL = _RECENCY_SQL


def median_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of customer total spend, the churn threshold."""
    return customers.median_customer_spend(customer_activity(spark, data_dir))


_LABELS_SQL = f"""
WITH r AS ({_RECENCY_SQL}),
ranked AS (SELECT total_purchase_amount AS v, row_number() OVER (ORDER BY total_purchase_amount) AS rn,
                  count(*) OVER () AS n FROM r WHERE total_purchase_amount IS NOT NULL),
m AS (SELECT min(v) AS median FROM ranked WHERE rn >= ceil(0.5 * n))
SELECT r.*, CASE WHEN coalesce(recency_days > 60, false) OR coalesce(total_transactions < 50, false)
                   OR coalesce(total_purchase_amount < (SELECT median FROM m), false)
                 THEN 1 ELSE 0 END AS churn
FROM r"""


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer recency rows labelled churned by the default rule."""
    processed = processed_transactions(spark, data_dir)
    recency = customers.customer_recency(
        customers.customer_activity(processed), customers.latest_date(processed)
    )
    return customers.churn_labels(recency)


CHURN_LABELS_SQL = _LABELS_SQL

_SPLIT_SQL = f"""
WITH l AS ({_LABELS_SQL})
SELECT l.*, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70
                 THEN 'train' ELSE 'test' END AS split
FROM l"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customer rows with a reproducible 70/30 split by hashed customer id."""
    return _labelled(spark, data_dir)


TRAIN_TEST_SPLIT_SQL = _SPLIT_SQL


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer type and city numbered by training frequency, plus the shared unseen index."""
    return features.category_indexes(spark, features.encode_categories(_labelled(spark, data_dir)))


INDEX_CATEGORIES_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
v AS (SELECT 'customer_type' AS column_name, customer_type AS value FROM s WHERE split = 'train'
      UNION ALL SELECT 'city', city FROM s WHERE split = 'train'),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS INTEGER)
         AS label_index
FROM c
UNION ALL
SELECT column_name, NULL, CAST(count(*) AS INTEGER) FROM c GROUP BY column_name"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row: size and hot slot of the customer type and city encodings."""
    return features.one_hot_slots(features.encode_categories(_labelled(spark, data_dir)))


ONE_HOT_ENCODE_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
idx AS ({INDEX_CATEGORIES_SQL.replace("WITH s AS (" + _SPLIT_SQL + "),", "WITH")}),
sizes AS (SELECT column_name, count(value) AS size FROM idx GROUP BY column_name)
SELECT s.customer_id, s.customer_name, s.city, s.customer_type, z.column_name,
       CAST(z.size AS INTEGER) AS size, i.label_index AS hot_slot
FROM s CROSS JOIN sizes z
LEFT JOIN idx i ON i.column_name = z.column_name
 AND i.value = CASE z.column_name WHEN 'city' THEN s.city ELSE s.customer_type END"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row: the six numeric measures and both one-hot encodings in one vector."""
    prepared = _prepared(spark, data_dir)
    return prepared.rows.select(*ACTIVITY_KEYS, "split", as_array("features"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row: the feature vector divided by the training standard deviations."""
    prepared = _prepared(spark, data_dir)
    return prepared.rows.select(*ACTIVITY_KEYS, "split", as_array("scaled_features"))


def churn_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row: split, churn label and scaled features ready for model fitting.

    The fitted preparation is kept as ``PREPARATION``, to prepare new customers alike.
    """
    prepared = _prepared(spark, data_dir)
    keep_models(spark, published_path(spark, PREPARATION), {"model": prepared.model})
    return prepared.rows.select(*ACTIVITY_KEYS, "split", "churn", as_array("scaled_features"))


def churn_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split churn probabilities and predictions of the logistic regression, which is kept as ``LOGISTIC_MODEL``."""
    prepared = _prepared(spark, data_dir)
    model = churn.fit_logistic_regression(prepared)
    keep_models(spark, published_path(spark, LOGISTIC_MODEL), {"model": churn.scoring_pipeline(model, prepared)})
    return churn.test_scores(model, prepared)


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split churn probabilities and predictions of the random forest, which is kept as ``FOREST_MODEL``."""
    prepared = _prepared(spark, data_dir)
    model = churn.fit_random_forest(prepared)
    keep_models(spark, published_path(spark, FOREST_MODEL), {"model": churn.scoring_pipeline(model, prepared)})
    return churn.test_scores(model, prepared)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of recency days as a churn score on the test split."""
    auc = area_under_roc(_test(spark, data_dir), "recency_days")
    return spark.createDataFrame([(auc,)], T.StructType([T.StructField("auc", T.DoubleType())]))


ROC_AUC_SQL = f"""
WITH t AS (SELECT recency_days AS score, churn FROM ({_SPLIT_SQL}) s
           WHERE split = 'test' AND recency_days IS NOT NULL),
pos AS (SELECT score FROM t WHERE churn = 1), neg AS (SELECT score FROM t WHERE churn = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
                  FROM pos p CROSS JOIN neg n)
                 / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc"""


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of predicting churn when a customer has under 50 transactions."""
    test = _test(spark, data_dir).withColumn(
        "_predicted", (F.col("total_transactions") < customers.MIN_TRANSACTIONS).cast("int")
    )
    return weighted_f1_of(test, "_predicted")


WEIGHTED_F1_SQL = f"""
WITH t AS (SELECT CASE WHEN total_transactions < 50 THEN 1 ELSE 0 END AS p, churn AS y
           FROM ({_SPLIT_SQL}) s WHERE split = 'test'),
c AS (SELECT k, count(*) FILTER (WHERE p = k AND y = k) AS tp, count(*) FILTER (WHERE p = k) AS np,
             count(*) FILTER (WHERE y = k) AS ny, (SELECT count(*) FROM t) AS n
      FROM t CROSS JOIN (VALUES (0), (1)) v(k) GROUP BY k),
f AS (SELECT k, ny, n,
             CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS pr,
             CASE WHEN ny = 0 THEN 0.0 ELSE tp / ny END AS re FROM c)
SELECT CASE WHEN max(n) = 0 OR max(n) IS NULL THEN NULL
            ELSE sum(CASE WHEN pr + re = 0 THEN 0.0 ELSE 2 * pr * re / (pr + re) END * ny) / max(n) END AS f1
FROM f"""


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true churn label on the test split: customers, mean transactions, spend and recency."""
    return churn.churn_summary(_labelled(spark, data_dir))


CHURN_SUMMARY_SQL = f"""
SELECT churn, count(*) AS count, avg(total_transactions) AS avg_transactions,
       avg(total_purchase_amount) AS avg_purchase_amount, avg(recency_days) AS avg_recency_days
FROM ({_SPLIT_SQL}) s WHERE split = 'test' GROUP BY churn"""


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute logistic coefficient per feature slot, largest first."""
    prepared = _prepared(spark, data_dir)
    model = churn.fit_logistic_regression(prepared)
    return churn.feature_importance(spark, model, prepared)


def churn_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test customer: Yes/No churn prediction and both class probabilities."""
    prepared = _prepared(spark, data_dir)
    return churn.churn_scorecard(churn.test_scores(churn.fit_logistic_regression(prepared), prepared))


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled customer row, training and test, scored by the logistic model."""
    prepared = _prepared(spark, data_dir)
    scored = churn.score(churn.fit_logistic_regression(prepared), prepared.rows)
    return scored.select(
        *ACTIVITY_KEYS,
        "split",
        F.col("probability").alias("churn_probability"),
        F.col("prediction").alias("predicted_churn"),
    )


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC and weighted F1 of logistic regression and random forest on one split.

    Both models are kept as ``COMPARED_MODELS``, with this table as ``quality``, the feature importances of
    the logistic model as ``importances`` and the test customers' means per label as ``labels``.
    """
    prepared = _prepared(spark, data_dir)
    table, reports = churn.compare_models(spark, prepared)
    models = {r.name: churn.scoring_pipeline(r.model, prepared) for r in reports}
    keep_models(spark, published_path(spark, COMPARED_MODELS), models, {
        "quality": table,
        "importances": churn.feature_importance(spark, reports[0].model, prepared),
        "labels": churn.churn_summary(prepared.rows),
    })
    return table


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id: mean spend, purchase count, mean quantity, categories bought."""
    return customers.segment_features(processed_transactions(spark, data_dir))


_SEGMENT_FEATURES_SQL = """
SELECT customer_id, avg(total_amount) AS avg_purchase_amount, count(*) AS purchase_frequency,
       avg(quantity) AS avg_purchase_quantity, count(DISTINCT category) AS category_diversity
FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id"""
SEGMENT_FEATURES_SQL = f"WITH p AS ({processed_sql()})\n{_SEGMENT_FEATURES_SQL}"


def _standardized(spark: SparkSession, data_dir: str) -> features.StandardizedSegments:
    # Scaling and clustering read the customer rows many times; read them from a checkpoint.
    return features.standardize_segment_features(checkpointed(segment_features(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four segmentation features over all customers."""
    return features.z_scores(_standardized(spark, data_dir).rows)


STANDARDIZE_FEATURES_SQL = f"""
WITH p AS ({processed_sql()}), f AS ({_SEGMENT_FEATURES_SQL})
SELECT customer_id,
""" + ",\n".join(
    f"""  CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0
       ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS z_{c}"""
    for c in features.SEGMENT_FEATURES
) + "\nFROM f"


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment among three k-means clusters of standardized features.

    Scaler and centroids are kept as ``SEGMENTS``, with a ``summary`` per segment.
    """
    standardized = _standardized(spark, data_dir)
    seg = segments.fit_segments(standardized.rows)
    model = PipelineModel(stages=[*standardized.model.stages, seg.model])
    keep_models(spark, published_path(spark, SEGMENTS), {"model": model}, {"summary": segments.segment_summary(seg.rows)})
    return seg.rows.select("customer_id", "cluster")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: customers and mean unscaled features."""
    seg = segments.fit_segments(_standardized(spark, data_dir).rows)
    return segments.segment_summary(seg.rows)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the three-segment clustering."""
    seg = segments.fit_segments(_standardized(spark, data_dir).rows)
    value = segments.silhouette(seg.rows)
    return spark.createDataFrame(
        [(float(value),)], T.StructType([T.StructField("silhouette", T.DoubleType())])
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of k-means segmentations for k = 2 to 5."""
    return segments.segment_count_sweep(spark, _standardized(spark, data_dir).rows)
