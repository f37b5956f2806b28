"""Hash splits and metrics on hand-made rows."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from reviewlens.functions.splits import fold_of, is_train, split_bucket
from reviewlens.operators import metrics as mt

# Made-up scored rows: (label, score, prediction).
SCORED = [(1.0, 0.9, 1.0), (0.0, 0.7, 1.0), (1.0, 0.6, 1.0), (0.0, 0.6, 1.0),
          (1.0, 0.4, 0.0), (0.0, 0.3, 0.0), (0.0, 0.2, 0.0), (0.0, 0.1, 0.0)]


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(SCORED, "label double, score double, prediction double")


def test_metric_golden_values(scored):
    assert mt.roc_auc(scored).first().auc == pytest.approx(0.766667, abs=1e-6)
    assert mt.pr_auc(scored).first().auc == pytest.approx(0.683333, abs=1e-6)
    assert mt.pr_auc(scored.where("label = 0")).first().auc is None
    assert mt.pr_auc(scored.where("label = 1")).first().auc == pytest.approx(1)
    assert mt.weighted_f1(scored).first().weighted_f1 == pytest.approx(0.630952, abs=1e-6)
    assert mt.accuracy(scored).first().accuracy == pytest.approx(0.625)
    assert mt.error_rate(scored).first().error_rate == pytest.approx(0.375)
    cm = {(r.label, r.prediction): r.reviews for r in mt.confusion_matrix(scored).collect()}
    assert cm == {(1.0, 1.0): 2, (0.0, 1.0): 2, (1.0, 0.0): 1, (0.0, 0.0): 3}
    assert mt.misclassified(scored).count() == 3


def test_metrics_agree_with_spark_evaluators(scored):
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert mt.weighted_f1(scored).first().weighted_f1 == pytest.approx(f1)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(scored)
    assert mt.roc_auc(scored).first().auc == pytest.approx(auc)
    binned = mt.roc_auc(scored, num_bins=1000).first().auc
    assert abs(binned - 0.766667) <= 0.005


def test_metrics_on_empty_and_one_class(spark):
    empty = spark.createDataFrame([], "label double, score double, prediction double")
    assert mt.accuracy(empty).first().accuracy is None
    assert mt.error_rate(empty).first().error_rate is None
    assert mt.weighted_f1(empty).first().weighted_f1 is None
    one_class = spark.createDataFrame([(1.0, 0.3, 0.0), (1.0, 0.8, 1.0)],
                                      "label double, score double, prediction double")
    assert mt.roc_auc(one_class).first().auc is None


def test_split_is_stable_under_repartitioning(spark):
    ids = spark.range(2000).select(F.format_string("rv%09d", "id").alias("review_id"))
    a = ids.select("review_id", split_bucket("review_id").alias("b"), fold_of("review_id").alias("f"))
    b = ids.repartition(7).select("review_id", split_bucket("review_id").alias("b"),
                                  fold_of("review_id").alias("f"))
    assert a.exceptAll(b).count() == 0
    share = ids.select(F.avg(is_train("review_id").cast("double"))).first()[0]
    assert 0.75 < share < 0.85
    folds = {r.f for r in a.select("f").distinct().collect()}
    assert folds == {0, 1, 2, 3, 4}


def test_split_bucket_known_value(spark):
    df = spark.createDataFrame([("rv000000358",)], "review_id string")
    # md5('42:rv000000358') starts with hex digits whose value mod 100 is 42.
    assert df.select(split_bucket("review_id")).first()[0] == 42
