"""Jobs that keep fitted models in a folder, and jobs that score with what was kept.

A churn model is kept as one Spark ML pipeline: category encoding, scaling and
classifier. Segments are kept as the fitted scaler and k-means centroids. Scoring
jobs load them and fit nothing, so a row's result depends on that row alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn, customers, features, segments
from tillroll.operators.customers import ACTIVITY_KEYS
from tillroll.operators.evaluation import area_under_roc, weighted_f1
from tillroll.plans.live import sales_before_and_after
from tillroll.plans.processing import processed_transactions
from tillroll.sources.models import keep_models, kept_model
from tillroll.sources.tables import checkpointed, new_work_path

INACTIVITY_DAYS = (30, 60, 120)
TRANSACTION_LIMITS = (25, 50, 100)
FORECAST_DAYS = 60


def keep_churn_model(processed: DataFrame, folder: str) -> None:
    """Fit the logistic churn model on processed sales and save it with its feature preparation in ``folder``."""
    prepared = features.prepare_churn_features(customers.labelled_customers(processed))
    model = churn.scoring_pipeline(churn.fit_logistic_regression(prepared), prepared)
    keep_models(processed.sparkSession, folder, {"model": model})


def churn_scores(processed: DataFrame, folder: str) -> DataFrame:
    """Score every customer of processed sales with the churn model kept in ``folder``.

    Customers without a dated sale have no recency, so their scores are NULL.
    """
    model = kept_model(processed.sparkSession, folder)
    activity = checkpointed(customers.customer_activity(processed))
    # The end of the data is the last purchase of all customers, so the sales are read only once.
    activity = customers.customer_recency(activity, activity.select(F.max(F.to_date("last_purchase_date"))).scalar())
    keep = [*ACTIVITY_KEYS, "total_transactions", "total_purchase_amount", "recency_days"]
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(activity.where(features.measured())).select(
        *keep, p.alias("churn_probability"), (p > churn.THRESHOLD).cast("int").alias("predicted_churn")
    )
    unscored = activity.where(~features.measured()).select(
        *keep, F.lit(None).cast("double").alias("churn_probability"), F.lit(None).cast("int").alias("predicted_churn")
    )
    return scored.unionByName(unscored)


def live_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of customers after the live deliveries, by the model kept from the export."""
    folder = new_work_path(spark, "churn-model")
    history, current = sales_before_and_after(spark, data_dir)
    keep_churn_model(history, folder)
    return churn_scores(current, folder)


def keep_segments(processed: DataFrame, folder: str) -> None:
    """Segment the customers of processed sales, and save scaler, centroids and a summary per segment in ``folder``."""
    standardized = features.standardize_segment_features(checkpointed(customers.segment_features(processed)))
    fitted = segments.fit_segments(standardized.rows)
    model = PipelineModel(stages=[*standardized.model.stages, fitted.model])
    keep_models(processed.sparkSession, folder, {"model": model}, {"summary": segments.segment_summary(fitted.rows)})


def nearest_segments(processed: DataFrame, folder: str) -> DataFrame:
    """``customer_id, cluster``: the segment kept in ``folder`` whose centroid is nearest, the lower number on a tie."""
    *scaling, kmeans = kept_model(processed.sparkSession, folder).stages
    rows = PipelineModel(stages=scaling).transform(customers.segment_features(processed))
    centroids = sorted(c.tolist() for c in kmeans.clusterCenters())
    z = vector_to_array(F.col("z"))
    distances = F.array(*(sum((z[i] - x) * (z[i] - x) for i, x in enumerate(c)) for c in centroids))
    rows = rows.select("customer_id", distances.alias("distances"))
    return rows.select("customer_id", (F.array_position("distances", F.array_min("distances")) - 1).cast("int").alias("cluster"))


def live_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of customers after the live deliveries, by the centroids kept from the export, and their segments before."""
    folder = new_work_path(spark, "segments")
    # k-means starts from rows chosen by their place, so it is fitted as in customer_segments, not on the written table.
    keep_segments(processed_transactions(spark, data_dir), folder)
    history, current = sales_before_and_after(spark, data_dir)
    before = nearest_segments(history, folder).withColumnRenamed("cluster", "previous_cluster")
    return nearest_segments(current, folder).join(before, "customer_id", "left")


@dataclass
class Forecast:
    """Customers with their probability to stop buying, and how well it ranks and classifies those held out."""

    rows: DataFrame
    auc: float | None
    f1: float | None


_FORECAST_FEATURES = (
    "transactions", "recency_days", "tenure_days", "active_days", "recent_30", "recent_60", "recent_90", "products", "spend", "mean_gap", "overdue",
)


def forecast_features(sales: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Per customer who bought by the cut-off, ``days`` before the last sale: features of those sales, and ``stopped``."""
    sales = sales.where("timestamp is not null and customer_id is not null").crossJoin(
        # One row: the cut-off date.
        F.broadcast(sales.where("timestamp is not null").agg(F.date_sub(F.max("transaction_date"), days).alias("cutoff")))
    )
    past = F.col("transaction_date") <= F.col("cutoff")
    age = F.datediff("cutoff", "transaction_date")
    known = sales.groupBy("customer_id").agg(
        F.count_if(past).alias("transactions"),
        F.min(F.when(past, age)).alias("recency_days"),
        F.max(F.when(past, age)).alias("tenure_days"),
        F.count_distinct(F.when(past, F.col("transaction_date"))).alias("active_days"),
        *(F.count_if(past & (age < n)).alias(f"recent_{n}") for n in (30, 60, 90)),
        F.count_distinct(F.when(past, F.col("product_name"))).alias("products"),
        F.sum(F.when(past, F.col("total_amount"))).alias("spend"),
        (~F.bool_or(~past)).cast("int").alias("stopped"),
    )
    gap = (F.col("tenure_days") - F.col("recency_days")) / F.greatest(F.col("active_days") - 1, F.lit(1))
    return known.where("transactions > 0").withColumn("mean_gap", gap).withColumn("overdue", F.col("recency_days") / (F.col("mean_gap") + 1))


def forecast_churn(sales: DataFrame, folder: str, days: int = FORECAST_DAYS) -> Forecast:
    """Learn from sales before the cut-off who buys nothing in the ``days`` after it.

    The pipeline is kept in ``folder``/model and its quality on the test split in ``folder``/quality. Where all
    training customers have one label, that label is everybody's probability and no model is kept.
    """
    rows = checkpointed(customers.train_test_split(forecast_features(sales, days)))
    train = rows.where("split = 'train'")
    labels = [r[0] for r in train.select("stopped").distinct().collect()]
    if len(labels) < 2:
        rows = rows.withColumn("stop_probability", F.lit(float(labels[0]) if labels else None).cast("double"))
    else:
        logs = [F.log1p(F.greatest(F.col(c), F.lit(0))).alias(f"log_{c}") for c in _FORECAST_FEATURES]
        names = [f"log_{c}" for c in _FORECAST_FEATURES]
        model = Pipeline(stages=[
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
            LogisticRegression(featuresCol="scaled", labelCol="stopped", regParam=0.01, maxIter=50),
        ]).fit(train.select("*", *logs))
        model.write().overwrite().save(f"{folder}/model")
        rows = PipelineModel.load(f"{folder}/model").transform(rows.select("*", *logs))
        rows = rows.withColumn("stop_probability", vector_to_array("probability")[1])
    test = rows.where("split = 'test'").select(F.col("stopped").alias("churn"), "stop_probability", (F.col("stop_probability") > 0.5).cast("int").alias("predicted"))
    auc, f1 = area_under_roc(test, "stop_probability"), weighted_f1(test, "predicted").first()["f1"]
    spark = sales.sparkSession
    spark.createDataFrame([(auc, f1)], "auc double, f1 double").write.mode("overwrite").parquet(f"{folder}/quality")
    return Forecast(rows.select("customer_id", "split", "transactions", "recency_days", "stopped", "stop_probability"), auc, f1)


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every customer to buy nothing in the last 60 days, from earlier sales only."""
    return forecast_churn(processed_transactions(spark, data_dir), new_work_path(spark, "forecast")).rows


def label_sensitivity(processed: DataFrame, days=INACTIVITY_DAYS, limits=TRANSACTION_LIMITS) -> DataFrame:
    """Churned share and test quality of both classifiers for each pair of label limits.

    Features don't depend on the label, so they are prepared once. A model's AUC is NULL where the scored test rows
    have one label, and 0.5 where only the training rows do.
    """
    prepared = features.prepare_churn_features(customers.labelled_customers(processed))
    spend = prepared.rows.select("total_purchase_amount", "churn", "recency_days", "total_transactions")
    threshold = customers.exact_lower_quantile(checkpointed(spend), "total_purchase_amount", customers.SPEND_QUANTILE)
    rows = prepared.rows.persist()
    found = []
    try:
        for inactive in days:
            for least in limits:
                churned = (F.col("recency_days") > inactive) | (F.col("total_transactions") < least) | (F.col("total_purchase_amount") < F.lit(threshold))
                labelled = features.ChurnFeatures(
                    prepared.model, rows.withColumn("churn", F.when(churned, 1).otherwise(0)), prepared.numeric, prepared.categorical
                )
                scorable = F.col("scaled_features").isNotNull()
                n, ones, train, test = labelled.rows.agg(
                    F.count("*"), F.sum("churn"),
                    *(F.count_distinct(F.when(scorable & (F.col("split") == s), F.col("churn"))) for s in ("train", "test")),
                ).first()
                if test < 2 or train < 2:
                    quality = [None if test < 2 else 0.5] * 2
                else:
                    fits = (churn.fit_logistic_regression, churn.fit_random_forest)
                    quality = [churn.evaluate(fit.__name__, fit(labelled), labelled).auc for fit in fits]
                found.append((inactive, least, n, ones or 0, (ones or 0) / n if n else None, *quality))
    finally:
        rows.unpersist()
    schema = "inactivity_days int, min_transactions int, customers long, churned long, churn_share double, logistic_auc double, forest_auc double"
    return processed.sparkSession.createDataFrame(found, schema)


def churn_label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the share of churned customers and the quality of both models move with the label's limits."""
    return label_sensitivity(processed_transactions(spark, data_dir))
