"""Learned jobs on the smallest tables: shapes, finiteness, internal consistency."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import learning


@pytest.fixture(scope="module")
def tiny():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_logistic_coefficients_and_holdout_scores(spark, tiny):
    coef = learning.train_logistic(spark, tiny).collect()
    assert len(coef) == 701 and {r.feature_index for r in coef} == set(range(-1, 700))
    assert all(math.isfinite(r.coefficient) for r in coef)
    scores = learning.predict_holdout(spark, tiny)
    n_test = learning.labelled_corpus(spark, tiny).where("NOT is_train").count()
    assert scores.count() == n_test
    bad = scores.where(
        (F.abs(F.col("probability") - 1 / (1 + F.exp(-F.col("raw_score")))) > 0)
        | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    )
    assert bad.count() == 0


def test_forest_grid_has_one_best_point(spark, tiny):
    grid = learning.forest_grid_search(spark, tiny).collect()
    assert len(grid) == 18 and sum(r.best for r in grid) == 1
    assert all(r.folds == 5 for r in grid)
    best = max(grid, key=lambda r: (r.mean_auc, -r.max_depth, -r.max_bins, -r.num_trees))
    assert best.best


def test_cross_validation_covers_training_rows(spark, tiny):
    folds = learning.cross_validate(spark, tiny).collect()
    n_train = learning.labelled_corpus(spark, tiny).where("is_train").count()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n_held for r in folds) == n_train
    assert all(r.n_fit + r.n_held == n_train for r in folds)
    assert all(0 <= r.weighted_f1 <= 1 for r in folds)


def test_folds_share_one_cached_copy(spark, tiny):
    feats, cached = learning.Features("tfidf", 50, None), []
    before = spark.sparkContext._jsc.getPersistentRDDs().size()

    def task(fold, fit_rows, held_rows):
        sizes = fit_rows.count(), held_rows.count()
        cached.append(spark.sparkContext._jsc.getPersistentRDDs().size() - before)
        return (fold, *sizes)

    for fitted in (None, learning.corpus_features(spark, tiny, feats)):
        rows = learning.over_folds(spark, tiny, feats, [task, task], 4, fitted)
        n_train = learning.labelled_corpus(spark, tiny).where("is_train").count()
        assert sorted(r[0] for r in rows) == sorted([*range(5)] * 2)
        assert all(fit + held == n_train for _, fit, held in rows)
    assert max(cached) == 1


def test_cross_validation_of_another_classifier(spark, tiny):
    feats = learning.Features("tfidf", 200, None)
    folds = learning.cross_validated(spark, tiny, feats, "forest", num_trees=5).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in folds)
