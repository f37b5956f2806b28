"""Classification metrics over scored rows, as one-row DataFrames.

Counting metrics (accuracy, error rate, confusion counts, weighted F1) are
plain aggregations: one partial count per task, then a handful of rows per
class.  ROC area uses Spark ML's ``BinaryClassificationEvaluator``: with
``numBins=0`` it sorts the distinct scores across the cluster (a range
partitioned sort with per-partition prefix counts) and integrates the exact
ROC curve, where tied scores count one half; with ``numBins`` > 0 it
down-samples the curve to about that many points.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _one_value(df: DataFrame, name: str, value: float | None) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.DoubleType())])
    return df.sparkSession.createDataFrame([(value,)], schema)


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs: ``label, prediction, reviews``."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("reviews"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows with prediction equal to label; null for no rows."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"))


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows with prediction different from label; null for no rows."""
    miss = (F.col(label) != F.col(prediction)).cast("double")
    return scored.agg(F.avg(miss).alias("error_rate"))


def misclassified(scored: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from their label."""
    return scored.where(F.col(label) != F.col(prediction))


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class F1 averaged with weights equal to class support.

    For each label value c: F1 = 2 tp / (labelled c + predicted c), which is
    2PR/(P+R), and 0 when tp is 0.  Null for no rows.  Works from the
    confusion counts, at most (classes x classes) rows.
    """
    cm = confusion_matrix(scored, label, prediction).select(
        F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p"), "reviews"
    )
    by_label = cm.groupBy("l").agg(
        F.sum("reviews").alias("n_label"),
        F.sum(F.when(F.col("l") == F.col("p"), F.col("reviews")).otherwise(0)).alias("tp"),
    )
    by_pred = cm.groupBy(F.col("p").alias("l")).agg(F.sum("reviews").alias("n_pred"))
    per_class = by_label.join(by_pred, "l", "left").select(
        "n_label",
        (F.lit(2.0) * F.col("tp") / (F.col("n_label") + F.coalesce(F.col("n_pred"), F.lit(0)))).alias(
            "f1"
        ),
    )
    return per_class.agg(
        (F.sum(F.col("f1") * F.col("n_label")) / F.sum("n_label")).alias("weighted_f1")
    )


def class_counts(scored: DataFrame, label: str = "label") -> tuple[int, int]:
    """(positives, negatives) among rows, label 1.0 positive."""
    row = scored.agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("neg"),
    ).first()
    return int(row.pos or 0), int(row.neg or 0)


def curve_area(scored: DataFrame, label: str = "label", score: str = "score", num_bins: int = 0,
               curve: str = "areaUnderROC") -> float | None:
    """Area under the ROC curve, or with ``areaUnderPR`` under the precision-recall curve.

    None without positive rows, for the ROC curve also without negative ones.
    ``num_bins=0`` is exact; rows with equal scores enter the curve together.  The two input
    columns are cached for the class count and the evaluator's passes, and
    released afterwards.
    """
    data = scored.select(F.col(label).cast("double").alias("label"),
                         F.col(score).cast("double").alias("score")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pos, neg = class_counts(data)
        if pos == 0 or (neg == 0 and curve == "areaUnderROC"):
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName=curve, numBins=num_bins
        )
        return float(evaluator.evaluate(data))
    finally:
        data.unpersist()


def roc_auc_value(scored: DataFrame, label: str = "label", score: str = "score",
                  num_bins: int = 0) -> float | None:
    """Area under the ROC curve; None when either class is absent."""
    return curve_area(scored, label, score, num_bins)


def pr_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row ``auc``: the exact area under the precision-recall curve; null without positive rows."""
    return _one_value(scored, "auc", curve_area(scored, label, score, curve="areaUnderPR"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            num_bins: int = 0) -> DataFrame:
    """One row ``auc``; see ``roc_auc_value``."""
    return _one_value(scored, "auc", roc_auc_value(scored, label, score, num_bins))


def majority_share(scored: DataFrame, label: str = "label") -> DataFrame:
    """Share of the most common label: the accuracy of always guessing it."""
    counts = scored.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg((F.max("n") / F.sum("n")).alias("majority_accuracy"))
