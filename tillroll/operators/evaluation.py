"""Quality measures of binary churn scores and predictions."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def area_under_roc(df: DataFrame, score: str, label: str = "churn") -> float | None:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``.

    Equals the share of (positive, negative) pairs in which the positive
    scores higher, ties counting one half. Spark's evaluator computes it
    without binning (``numBins=0``) from a distributed sort of the scores.
    Rows with a NULL score are ignored; None when a class is absent.
    """
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    )
    counts = scored.agg(
        F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored)


def _f1(tp: Column, predicted: Column, actual: Column) -> Column:
    precision = F.coalesce(F.try_divide(tp, predicted), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, actual), F.lit(0.0))
    return F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))


def weighted_f1(df: DataFrame, prediction: str, label: str = "churn") -> DataFrame:
    """One row: F1 of each class weighted by the class's share of true labels.

    Precision, recall and F1 are 0 where undefined; NULL when there are no
    rows. One aggregation of the confusion counts, then arithmetic.
    """
    p, y = F.col(prediction), F.col(label)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[
            c
            for k in (0, 1)
            for c in (
                F.count_if((p == k) & (y == k)).alias(f"tp{k}"),
                F.count_if(p == k).alias(f"pred{k}"),
                F.count_if(y == k).alias(f"true{k}"),
            )
        ],
    )
    weighted = sum(
        _f1(F.col(f"tp{k}"), F.col(f"pred{k}"), F.col(f"true{k}")) * F.col(f"true{k}") for k in (0, 1)
    )
    return counts.select(F.try_divide(weighted, F.col("n")).alias("f1"))
