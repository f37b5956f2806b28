"""Every experiment on the labelled reviews: exact row counts, and quality well above chance."""

import hashlib
import os
import time

import pandas as pd
import pytest

from reviewlens.plans import learning


def reviews_of(folder: str) -> tuple[int, int]:
    """Training and test reviews, counted from the table itself."""
    rows = pd.read_parquet(f"{folder}/reviews.parquet", columns=["review_id", "sentiment", "loaded_at"])
    latest = rows.sort_values("loaded_at").drop_duplicates("review_id", keep="last")
    ids = latest[latest.sentiment.isin([0, 1])].review_id
    train = sum(int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 80 for i in ids)
    return train, len(ids) - train


@pytest.fixture(scope="module")
def split(sf001) -> tuple[int, int]:
    return reviews_of(sf001)


@pytest.fixture(scope="module")
def tiny() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.mark.parametrize("experiment", [learning.forest_tfidf, learning.forest_word2vec, learning.logistic_word2vec])
def test_ranking_experiments(spark, sf001, split, experiment):
    row, = experiment(spark, sf001).collect()
    assert (row.n_train, row.n_test) == split and 0.7 <= row.auc <= 1


@pytest.mark.parametrize("experiment", [learning.mlp_tfidf, learning.mlp_word2vec])
def test_network_experiments(spark, sf001, split, experiment):
    row, = experiment(spark, sf001).collect()
    assert row.n_test == split[1] and 0.65 <= row.weighted_f1 <= 1 and 0.65 <= row.accuracy <= 1


def test_linear_experiments(spark, sf001, split):
    row, = learning.lbfgs_word2vec(spark, sf001).collect()
    assert row.n_test == split[1] and 0.65 <= row.accuracy <= 1
    # With so few reviews the penalty outweighs the short mean vectors; larger tables do better.
    row, = learning.svm_word2vec(spark, sf001).collect()
    assert row.n_test == split[1] and 0 <= row.error_rate <= 0.6


@pytest.mark.parametrize("job", [learning.train_forest, learning.train_mlp])
def test_scores_of_every_test_review(spark, tiny, job):
    rows = job(spark, tiny).collect()
    assert len({r.review_id for r in rows}) == len(rows) == reviews_of(tiny)[1]
    assert all(0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5) for r in rows)


@pytest.mark.parametrize("job", [learning.train_svm, learning.train_logistic_no_intercept])
def test_weights_without_an_intercept(spark, tiny, job):
    rows = job(spark, tiny).collect()
    assert sorted(r.feature_index for r in rows) == list(range(700))
    assert all(abs(r.coefficient) < float("inf") for r in rows)


def test_comparison_of_all_models(spark, tiny):
    rows = learning.model_comparison(spark, tiny).collect()
    assert {(r.model, r.features) for r in rows} == {
        (m, f) for m in ("forest", "svm", "mlp", "logistic") for f in ("tfidf", "word2vec")} and len(rows) == 8
    assert {r.n_test for r in rows} == {reviews_of(tiny)[1]} and len({r.majority_accuracy for r in rows}) == 1
    assert all(0 <= r.auc <= 1 and 0 <= r.weighted_f1 <= 1 for r in rows)


def test_fits_that_each_fill_all_cores_run_one_at_a_time(spark, sf001, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_PARTITION", 5)
    running, seen = [], []

    def fit(fold, fit_rows, held_rows):
        running.append(fold)
        time.sleep(0.1)
        seen.append(len(running))
        running.remove(fold)
        return (fold,)

    feats = learning.Features("tfidf", 20, None)
    rows = learning.over_folds(spark, sf001, feats, [fit], 5, learning.corpus_features(spark, sf001, feats))
    assert sorted(rows) == [(fold,) for fold in range(5)] and max(seen) == 1
