"""Learned features and classifiers: consistency with Spark ML and a separable corpus."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Word2Vec
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import functions as F

from reviewlens.operators import features as ft
from reviewlens.operators import models as md
from reviewlens.operators.word2vec import keep_vectors
from reviewlens.plans import learning
from reviewlens.session import run_folder

POS = ["superb", "moving", "delight", "masterful", "charming", "gripping"]
NEG = ["dreadful", "tedious", "clumsy", "hollow", "grating", "lifeless"]
SHARED = ["movie", "scene", "actor", "plot", "story", "camera"]


@pytest.fixture(scope="module")
def separable(spark):
    """Made-up reviews: six words from the label's pool, four shared ones."""
    rows = []
    for i in range(200):
        label = i % 2
        pool = POS if label else NEG
        words = [pool[(i * 7 + k) % 6] for k in range(6)] + [SHARED[(i + k) % 6] for k in range(4)]
        rows.append((f"r{i:04d}", float(label), " ".join(words)))
    return spark.createDataFrame(rows, "review_id string, label double, text string").withColumn(
        "is_train", F.col("review_id") < "r0160")


def test_hashed_counts_sum_to_token_counts(spark):
    docs = spark.createDataFrame([("a", "the film the end"), ("b", None), ("c", "")],
                                 "review_id string, text string")
    counts = ft.hashed_counts(docs, 16, ["end"])
    totals = {r.review_id: r.t for r in counts.groupBy("review_id").agg(F.sum("count").alias("t")).collect()}
    assert totals == {"a": 3.0, "c": 1.0}


def test_idf_table_matches_spark_idf(spark):
    docs = spark.createDataFrame(
        [("a", "best film great acting"), ("b", "best plot great music"), ("c", "best waste"),
         ("d", "waste waste minutes"), ("e", "great film")], "review_id string, text string")
    counts = ft.hashed_counts(docs, 1000, [])
    table = {r.bucket: r.idf for r in ft.idf_table(counts, docs.count(), 1000).collect()}
    assert len(table) == 1000
    tok = ft.ReviewTokens(inputCol="text", outputCol="tokens").transform(docs)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1000).transform(tok)
    idf = IDF(inputCol="tf", outputCol="v").fit(tf).idf.toArray()
    assert np.allclose([table[i] for i in range(1000)], idf)
    h = HashingTF(numFeatures=1000)
    assert table[h.indexOf("best")] == pytest.approx(0.405465, abs=1e-6)
    assert table[h.indexOf("waste")] == pytest.approx(0.693147, abs=1e-6)


def test_document_vector_is_token_mean(spark, separable):
    model = ft.fit_word2vec(separable, 8, ["movie"], seed=1)
    vectors = {r.word: np.array(r.vector) for r in ft.word_vector_table(model, separable).collect()}
    assert "movie" not in vectors and len(vectors) == 17
    row = model.transform(separable.limit(1)).select("text", "features").first()
    tokens = [t for t in row.text.lower().split(" ") if t != "movie"]
    expected = sum(vectors[t] for t in tokens) / len(tokens)
    assert np.allclose(row.features.toArray(), expected, rtol=1e-6)


def test_word_vectors_of_a_limited_model(spark, separable):
    # Made-up words that occur once each: they share the rows that the frequent words leave.
    rare = spark.range(100).select(F.concat(F.lit("r"), "id").alias("review_id"), F.lit(0.0).alias("label"),
                                   F.concat(F.lit("story once"), "id", F.lit(" \n plot")).alias("text"), F.lit(True).alias("is_train"))
    docs = separable.unionByName(rare)
    model = ft.fit_word2vec(docs, 8, [], seed=1, max_rows=32)
    assert model.stages[-1].getVectors().count() <= 32
    vectors = {r.word: np.array(r.vector) for r in ft.word_vector_table(model, docs).collect()}
    tokens = {r.t for r in ft.ReviewTokens(inputCol="text", outputCol="tokens").transform(docs).select(
        F.explode("tokens").alias("t")).collect()}
    assert set(vectors) == tokens and len(tokens) > 100
    own = {tuple(vectors[w]) for w in POS + NEG + SHARED}
    assert len(own) == 18 and not own & {tuple(vectors[f"once{i}"]) for i in range(100)}
    folder = f"{run_folder(spark, 'test_limited_model')}/model"
    model.write().save(folder)
    for row in PipelineModel.load(folder).transform(docs).where("review_id in ('r0001', 'r7')").collect():
        words = row.text.lower().replace("\n", " ").split(" ")
        assert np.allclose(row.features.toArray(), sum(vectors[w] for w in words) / len(words), rtol=1e-6)


def test_a_fitted_model_leaves_its_vectors_in_the_shared_folder(spark, separable):
    model = ft.fit_word2vec(separable, 8, [], seed=1)
    assert not any(isinstance(stage, JavaModel) for stage in model.stages)
    vectors = {r.word: np.array(r.vector) for r in ft.word_vector_table(model, separable).collect()}
    # Made-up texts: a word that was never learned adds zeros but counts.
    docs = spark.createDataFrame([("a", "plot unheard plot"), ("b", "unheard"), ("c", None)], "review_id string, text string")
    found = {r.review_id: r.features.toArray() for r in model.transform(docs).collect()}
    assert np.allclose(found["a"], vectors["plot"] * 2 / 3, rtol=1e-6)
    assert not found["b"].any() and len(found["b"]) == 8
    assert len(found["c"]) == 8 and np.isfinite(found["c"]).all()


def test_training_holds_no_vectors_on_the_driver(spark, separable, monkeypatch):
    def refuse(*_):
        raise AssertionError("Spark ML's Word2Vec gathers all vectors on the driver")

    monkeypatch.setattr(Word2Vec, "fit", refuse)
    # Trained in three parts and two passes, of which the second starts from the mean vectors of the first.
    model = ft.fit_word2vec(separable, 16, [], seed=1, num_partitions=3, passes=2)
    vectors = {r.word: np.array(r.vector) for r in ft.word_vector_table(model, separable).collect()}
    assert set(vectors) == set(POS + NEG + SHARED) and all(np.isfinite(v).all() for v in vectors.values())


def test_words_of_like_contexts_have_like_vectors(spark):
    # Made-up texts: cats and dogs are found among the same words, and so are cars and vans.
    rng = np.random.default_rng(5)
    themes = [(("cat", "dog"), ("fur", "paw", "tail", "vet")), (("car", "van"), ("road", "fuel", "wheel", "brake"))]
    rows = [(" ".join(rng.choice([*things, *words], 12)),) for _ in range(1500) for things, words in themes]
    docs = spark.createDataFrame(rows, "text string")
    vectors = {r.word: np.array(r.vector) for r in ft.word_vector_table(ft.fit_word2vec(docs, 20, [], passes=3), docs).collect()}
    cosine = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert min(cosine("cat", "dog"), cosine("car", "van")) > 0.8 > 0.3 > max(cosine("cat", "car"), cosine("dog", "van"))


def test_a_corpus_of_one_word_or_none(spark):
    for text in ("plot plot", None):
        docs = spark.createDataFrame([("a", text)], "review_id string, text string")
        features = ft.fit_word2vec(docs, 4, []).transform(docs).first().features.toArray()
        assert len(features) == 4 and np.isfinite(features).all()


def test_mean_vectors_equal_those_of_spark_ml(spark, separable):
    tokens = ft.ReviewTokens(inputCol="text", outputCol="tokens").transform(separable)
    fitted = Word2Vec(inputCol="tokens", outputCol="features", vectorSize=30, minCount=0, seed=1).fit(tokens)
    means = lambda model: {r.review_id: r.features.toArray().tolist() for r in model.transform(tokens).collect()}
    assert means(keep_vectors(fitted, tokens)) == means(fitted)


def test_entries_of_sparse_vectors(spark):
    rows = [("a", Vectors.sparse(10**6, {3: 1.5, 999_999: 2.0})), ("b", Vectors.sparse(10**6, {})), ("c", Vectors.sparse(10**6, {0: 0.0, 1: 1e-30}))]
    df = spark.createDataFrame(rows, ["k", "v"])
    found = ft.nonzero_entries(df, "k", "v", "i", "x")
    assert sorted(map(tuple, found.collect())) == [("a", 3, 1.5), ("a", 999_999, 2.0), ("c", 1, 1e-30)]


def test_entries_of_a_large_batch_come_in_small_parts():
    vectors = pa.StructArray.from_arrays(
        [pa.array([[i, i + 1] for i in range(1000)], pa.list_(pa.int32())), pa.array([[0.0, i + 1.0] for i in range(1000)])],
        ["indices", "values"])
    batch = pa.RecordBatch.from_arrays([pa.array([f"r{i}" for i in range(1000)]), vectors], ["k", "v"])
    parts = list(ft._entry_lister(["k", "i", "x"])(iter([batch])))
    assert max(map(len, parts)) <= ft.LISTED_ROWS
    assert [tuple(row.values()) for row in pa.Table.from_batches(parts).to_pylist()] == [(f"r{i}", i + 1, i + 1.0) for i in range(1000)]


@pytest.mark.parametrize("name", ["logistic", "svm", "forest", "mlp"])
@pytest.mark.parametrize("family", ["tfidf", "word2vec"])
def test_classifiers_learn_separable_reviews(spark, separable, name, family):
    feats = learning.Features(family, 50 if family == "tfidf" else 20, None)
    train, test = separable.where("is_train"), separable.where("NOT is_train")
    fm = feats.fit(train, [])
    tr, te = learning.featurise(fm, train), learning.featurise(fm, test)
    params = {"layers": [feats.width, 10, 2], "max_iter": 200} if name == "mlp" else {}
    if name == "svm":
        params = {"reg": 0.0}
    model = learning.estimator(name, feats.width, **params).fit(tr)
    pred = learning.scored(model, te, name)
    assert pred.count() == 40
    res = learning.summary(pred)
    assert res["accuracy"] >= 0.95
    tr.unpersist()
    te.unpersist()


def test_coefficient_table(spark, separable):
    fm = learning.Features("tfidf", 30, None).fit(separable, [])
    tr = learning.featurise(fm, separable)
    model = md.logistic(max_iter=50).fit(tr)
    table = md.coefficient_table(spark, model, True)
    assert table.count() == 31 and table.where("feature_index = -1").count() == 1
    tr.unpersist()


def least_loss(x, y):
    """Minimum of the logistic loss by damped Newton steps."""
    x, sign, w = np.hstack([x, np.ones((len(x), 1))]), 2 * y - 1, np.zeros(x.shape[1] + 1)
    loss = lambda w: np.logaddexp(0, -sign * (x @ w)).sum()
    for _ in range(50):
        error = 1 / (1 + np.exp(sign * (x @ w)))
        step = np.linalg.solve((x * (error * (1 - error))[:, None]).T @ x, x.T @ (error * sign))
        while loss(w + step) > loss(w) + 1e-12:
            step = step / 2
        w = w + step
    return loss(w)


def test_logistic_training_comes_within_a_thousandth_of_the_least_loss(spark):
    # Made-up rows whose labels depend on the features only in part, so that a minimum exists.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 12)) * rng.uniform(0.05, 3, 12)
    y = (x[:, 0] + x[:, 1] + rng.normal(size=600) * 2 > 0).astype(float)
    rows = spark.createDataFrame([(float(b), Vectors.dense(a)) for a, b in zip(x, y)], ["label", "features"]).repartition(3)
    exact = least_loss(x, y)
    loss, bound = md.logistic_loss_bounds(md.logistic().fit(rows), rows)
    assert bound <= exact * (1 + 1e-9) and exact <= loss * (1 + 1e-9)
    assert loss - bound <= 1e-3 * loss
    early_loss, early_bound = md.logistic_loss_bounds(md.logistic(max_iter=2).fit(rows), rows)
    assert early_bound <= exact < early_loss


def test_sentiment_training_comes_within_a_thousandth_of_the_least_loss(spark, sf001):
    docs = learning.labelled_corpus(spark, sf001).where("is_train")
    rows = learning.featurise(ft.fit_word2vec(docs, 20, ["the"]), docs)
    try:
        loss, bound = md.logistic_loss_bounds(md.logistic().fit(rows), rows)
    finally:
        rows.unpersist()
    assert 0 < bound <= loss <= bound * 1.001
