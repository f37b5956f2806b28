"""Classifiers with the settings the sentiment jobs use, and their outputs.

All are Spark ML estimators; training is distributed (gradient or split
statistics are aggregated across partitions per iteration), and scoring is a
projection that ships the fitted model to the tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 42


def logistic(max_iter: int = 1000, intercept: bool = True, features: str = "features",
             label: str = "label") -> LogisticRegression:
    """Unregularised logistic regression (L-BFGS), threshold 0.5."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
                              fitIntercept=intercept, tol=1e-6)


def linear_svm(max_iter: int = 1000, reg: float = 0.01, features: str = "features",
               label: str = "label") -> LinearSVC:
    """Hinge loss + reg/2 * ||w||^2, no intercept, unscaled features.

    Labels 0/1 stand for -1/+1; predicts 1 when the margin is positive.
    """
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                     fitIntercept=False, standardization=False, threshold=0.0)


def random_forest(num_trees: int = 15, max_depth: int = 5, max_bins: int = 32,
                  features: str = "features", label: str = "label",
                  seed: int = SEED) -> RandomForestClassifier:
    """Gini forest with bootstrap samples and sqrt feature subsets."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                  bootstrap=True, featureSubsetStrategy="auto", seed=seed)


def perceptron(layers: list[int], max_iter: int, features: str = "features", label: str = "label",
               seed: int = SEED) -> MultilayerPerceptronClassifier:
    """Sigmoid hidden layers, softmax output, L-BFGS."""
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=layers,
                                          maxIter=max_iter, seed=seed, tol=1e-6)


def score_columns(predictions: DataFrame, kind: str) -> DataFrame:
    """Add ``score`` (ranking score of class 1) and ``probability_1`` where defined.

    Probabilistic models rank by P(class 1); the SVM ranks by its margin.
    """
    if kind == "svm":
        margin = vector_to_array("rawPrediction")[1]
        return predictions.withColumn("score", margin).withColumn(
            "probability_1", F.lit(None).cast("double")
        )
    p1 = vector_to_array("probability")[1]
    return predictions.withColumn("score", p1).withColumn("probability_1", p1)


def coefficient_table(spark: SparkSession, model, with_intercept: bool) -> DataFrame:
    """``feature_index, coefficient`` of a linear model; intercept as index -1.

    The weight vector is as wide as the feature space, so it is built on the
    driver from the model it already holds.
    """
    rows = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    if with_intercept:
        rows.append((-1, float(model.intercept)))
    schema = T.StructType([
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("coefficient", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def logistic_loss_bounds(model, rows: DataFrame) -> tuple[float, float]:
    """Loss of an unregularised logistic model on ``rows``, and a bound below which no model's loss can be.

    The bound comes from the dual problem: probabilities of error that balance
    every feature out prove a least loss, their entropy.  Those of the model
    nearly do, and one Newton step (from a matrix as wide as the features, made
    in one pass) balances them exactly.  Far from the minimum the step can
    leave the range of probabilities; the bound is then 0, as it is for
    separable rows, whose loss has no minimum above 0.
    """
    sign = 2 * F.col(model.getLabelCol()) - 1
    margin = sign * vector_to_array("rawPrediction")[1]
    x = vector_to_array(model.getFeaturesCol())
    if model.getFitIntercept():
        x = F.concat(x, F.array(F.lit(1.0)))
    scored = model.transform(rows).select(x.alias("x"), sign.alias("sign"), margin.alias("margin")).withColumn(
        "error", 1 / (1 + F.exp("margin")))
    # The last column carries the imbalance, so one matrix of products holds all that the step needs.
    spread = F.sqrt(F.col("error") * (1 - F.col("error")))
    scaled = F.concat(F.transform("x", lambda v: v * spread), F.array(F.col("sign") * F.exp(-F.col("margin") / 2)))
    usable = scored.where(spread > 0).select(array_to_vector(scaled).alias("v"))
    products = RowMatrix(MLUtils.convertVectorColumnsFromML(usable, "v")).computeGramianMatrix().toArray()
    step = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]
    turn = F.col("sign") * F.aggregate(F.zip_with("x", F.lit(step.tolist()), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    balanced = scored.withColumn("turn", turn).select(
        "margin", (F.col("error") * (1 - (1 - F.col("error")) * F.col("turn"))).alias("p"))
    part = lambda p: F.when(p > 0, -p * F.log(p)).otherwise(0.0)
    loss, bound, valid = balanced.agg(
        F.sum(F.greatest(-F.col("margin"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin")))),
        F.sum(part(F.col("p")) + part(1 - F.col("p"))), F.every(F.col("p").between(0, 1))).first()
    return loss, bound if valid else 0.0
