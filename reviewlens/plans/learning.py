"""Training, tuning and scoring jobs over the labelled corpus.

Every job splits the corpus by a seeded hash of the review id (about 80/20),
caches the featurised rows once for all models that share them, and releases
them at the end.  Reports of test quality fit their features on training rows
only; jobs that return fitted models or their scores use the features of the
whole corpus, which need no labels.  Folds for
cross-validation come from a second, differently salted hash of the id.

Scalar results (AUC, F1, counts) are computed by Spark and returned as
one-row DataFrames; nothing row-sized is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from reviewlens.functions.splits import fold_of, is_train
from reviewlens.operators import features as ft
from reviewlens.operators import metrics as mt
from reviewlens.operators import models as md
from reviewlens.operators import neighbours
from reviewlens.operators.corpus import apply_changes, curated_reviews
from reviewlens.operators.vocabulary import bounded_vocabulary
from reviewlens.plans import model_store as store
from reviewlens.plans.reports import STANDARD, load_corpus, top_vocabulary
from reviewlens.session import run_folder
from reviewlens.sources.tables import read_stop_words, read_table

SEED = 42
FOLDS = 5
# The forest grid of the tuning jobs: depth x bins x trees.
GRID_DEPTHS = (2, 4, 6)
GRID_BINS = (20, 60)
GRID_TREES = (5, 15, 20)


# -- data ---------------------------------------------------------------------

def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, movie_id, label (double), text, is_train, fold``."""
    docs = load_corpus(spark, data_dir)
    return docs.select(
        "review_id", "movie_id", F.col("label").cast("double").alias("label"), "text",
        is_train("review_id").alias("is_train"), fold_of("review_id", FOLDS).alias("fold"),
    )


@dataclass(frozen=True)
class Features:
    """A feature family: 'tfidf' (hashed counts x IDF) or 'word2vec' (mean vector)."""

    kind: str
    width: int
    stop_list: str | None = STANDARD
    #: Training passes of Word2Vec: narrow vectors need several on a small corpus.
    passes: int = 1

    def stop_words(self, spark: SparkSession, data_dir: str) -> list[str]:
        return read_stop_words(spark, data_dir, self.stop_list) if self.stop_list else []

    def fit(self, docs: DataFrame, stop_words: list[str]) -> PipelineModel:
        if self.kind == "tfidf":
            return ft.tfidf_pipeline(self.width, stop_words).fit(docs)
        return ft.fit_word2vec(docs, self.width, stop_words, seed=SEED, passes=self.passes)


# Iterative trainers (L-BFGS, tree growing) run one Spark job per iteration,
# and each job pays a per-task cost.  Cached training rows are therefore
# split by volume: one partition per this many rows.
ROWS_PER_PARTITION = 20_000


def featurise(model: PipelineModel, docs: DataFrame, *keep: str) -> DataFrame:
    """Apply a fitted feature model; keep what training needs; cache, sized by rows."""
    parts = max(1, -(-docs.count() // ROWS_PER_PARTITION))
    out = model.transform(docs).select("review_id", "label", "features", *keep).repartition(parts)
    return out.persist(StorageLevel.MEMORY_AND_DISK)


# -- models -------------------------------------------------------------------

def estimator(name: str, width: int, **params):
    """Classifier by name with the job's settings; ``params`` override."""
    if name == "forest":
        return md.random_forest(**params)
    if name == "svm":
        return md.linear_svm(**params)
    if name == "mlp":
        return md.perceptron(params.get("layers", [width, 10, 2]), params.get("max_iter", 700))
    if name == "logistic":
        return md.logistic(**params)
    raise ValueError(f"unknown model {name!r}")


def kind_of(name: str) -> str:
    """How a model ranks rows: by margin (svm) or by probability."""
    return "svm" if name == "svm" else "probabilistic"


def scored(model, rows: DataFrame, name: str) -> DataFrame:
    """Predictions with ``score`` (ranking score of class 1) added."""
    return md.score_columns(model.transform(rows), kind_of(name))


def summary(pred: DataFrame) -> dict:
    """n, auc, weighted_f1, accuracy and majority accuracy of scored rows.

    One aggregation gives the confusion counts (at most 4 rows); AUC is the
    exact ROC area with ties counted one half.
    """
    cm = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()
    n = sum(r.n for r in cm)
    labels = {r.label for r in cm}
    by_label = {c: sum(r.n for r in cm if r.label == c) for c in labels}
    by_pred = {c: sum(r.n for r in cm if r.prediction == c) for c in labels}
    tp = {c: sum(r.n for r in cm if r.label == c and r.prediction == c) for c in labels}
    f1 = (sum(2.0 * tp[c] / (by_label[c] + by_pred[c]) * by_label[c] for c in labels) / n) if n else None
    acc = (sum(tp.values()) / n) if n else None
    majority = (max(by_label.values()) / n) if n else None
    return {"n": n, "auc": mt.roc_auc_value(pred, "label", "score"), "weighted_f1": f1,
            "accuracy": acc, "majority_accuracy": majority}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table built from rows computed on the driver."""
    return spark.createDataFrame(rows, schema)


def run_parallel(tasks: list[Callable[[], object]], parallelism: int) -> list:
    """Run independent Spark jobs from a few driver threads (as CrossValidator does)."""
    if parallelism <= 1:
        return [t() for t in tasks]
    spark = SparkSession.getActiveSession()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(t)) for t in tasks]
        return [f.result() for f in futures]


def side_by_side(rows: DataFrame, most: int) -> int:
    """How many fits on cached ``rows`` run at once: enough to keep all cores busy, and ``most`` at most.

    Each fit keeps a copy of the rows in its own form, so more would only push
    each other's copies, and ``rows``, out of memory.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(most, -(-2 * cores // rows.rdd.getNumPartitions()))


# -- one model on the holdout split ---------------------------------------------

def holdout_run(spark: SparkSession, data_dir: str, feats: Features, name: str,
                **params) -> tuple[dict, int, int]:
    """Fit features and one model on training rows; summary on test rows."""
    data = labelled_corpus(spark, data_dir)
    stop = feats.stop_words(spark, data_dir)
    train, test = data.where("is_train"), data.where("NOT is_train")
    fm = feats.fit(train, stop)
    tr, te = featurise(fm, train), featurise(fm, test)
    try:
        model = estimator(name, feats.width, **params).fit(tr)
        result = summary(scored(model, te, name))
        return result, tr.count(), te.count()
    finally:
        tr.unpersist()
        te.unpersist()


def _auc_report(spark: SparkSession, data_dir: str, feats: Features, name: str, **params) -> DataFrame:
    """One row: training and test counts and the test ROC area of one model."""
    res, n_train, n_test = holdout_run(spark, data_dir, feats, name, **params)
    return _rows(spark, [(n_train, n_test, res["auc"])], "n_train bigint, n_test bigint, auc double")


def forest_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-tree forest on 1,500-bucket TF-IDF (stop words kept): test AUC."""
    return _auc_report(spark, data_dir, Features("tfidf", 1500, None), "forest")


def forest_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-tree forest on 300-wide mean word vectors: test AUC."""
    return _auc_report(spark, data_dir, Features("word2vec", 300, passes=5), "forest")


def logistic_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on 700-wide word vectors: test AUC."""
    return _auc_report(spark, data_dir, Features("word2vec", 700), "logistic")


def lbfgs_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression without intercept on 700-wide word vectors: test accuracy."""
    res, _, n_test = holdout_run(spark, data_dir, Features("word2vec", 700), "logistic", intercept=False)
    return _rows(spark, [(n_test, res["accuracy"])], "n_test bigint, accuracy double")


def svm_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (hinge, L2 0.01, no intercept) on 700-wide word vectors: test error."""
    res, _, n_test = holdout_run(spark, data_dir, Features("word2vec", 700), "svm")
    err = None if res["accuracy"] is None else 1.0 - res["accuracy"]
    return _rows(spark, [(n_test, err)], "n_test bigint, error_rate double")


def mlp_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """[1000,10,10,2] network, 500 iterations, on 1,000-bucket TF-IDF without stop words."""
    res, _, n_test = holdout_run(spark, data_dir, Features("tfidf", 1000), "mlp",
                                 layers=[1000, 10, 10, 2], max_iter=500)
    return _rows(spark, [(n_test, res["weighted_f1"], res["accuracy"])],
                 "n_test bigint, weighted_f1 double, accuracy double")


def mlp_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """[700,10,2] network, 700 iterations, on 700-wide word vectors."""
    res, _, n_test = holdout_run(spark, data_dir, Features("word2vec", 700), "mlp",
                                 layers=[700, 10, 2], max_iter=700)
    return _rows(spark, [(n_test, res["weighted_f1"], res["accuracy"])],
                 "n_test bigint, weighted_f1 double, accuracy double")


# -- fitted-model outputs ------------------------------------------------------------

def corpus_features(spark: SparkSession, data_dir: str, feats: Features) -> PipelineModel:
    """A feature model fitted on the whole labelled corpus; word vectors come from the model store."""
    if feats.kind == "word2vec":
        return corpus_word2vec(spark, data_dir, feats.width)
    return feats.fit(load_corpus(spark, data_dir), feats.stop_words(spark, data_dir))


def _linear_weights(spark: SparkSession, data_dir: str, name: str, with_intercept: bool,
                    **params) -> tuple[PipelineModel, DataFrame]:
    """A linear model trained on 700-wide word vectors of the training rows, and its weights."""
    fm = corpus_features(spark, data_dir, Features("word2vec", 700))
    tr = featurise(fm, labelled_corpus(spark, data_dir).where("is_train"))
    try:
        model = estimator(name, 700, **params).fit(tr)
    finally:
        tr.unpersist()
    pipeline = PipelineModel(stages=[*fm.stages, model])
    return pipeline, md.coefficient_table(spark, model, with_intercept)


def train_logistic_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The holdout logistic model (features + classifier), from the model store."""
    key = store.model_key("holdout_logistic_word2vec", data_dir, width=700, rows=content_of(load_corpus(spark, data_dir)))
    return store.get_or_fit(spark, key, lambda: _linear_weights(spark, data_dir, "logistic", True)[0])


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (and intercept as index -1) of the holdout logistic model; persisted."""
    model = train_logistic_model(spark, data_dir)
    return md.coefficient_table(spark, model.stages[-1], with_intercept=True)


def train_logistic_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of logistic regression without intercept on 700-wide word vectors."""
    return _linear_weights(spark, data_dir, "logistic", False, intercept=False)[1]


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the linear SVM (hinge, L2 0.01, no intercept) on 700-wide word vectors."""
    return _linear_weights(spark, data_dir, "svm", False)[1]


def _test_scores(spark: SparkSession, data_dir: str, feats: Features, name: str, **params) -> DataFrame:
    """Test-row label, class-1 probability and prediction of one model."""
    data = labelled_corpus(spark, data_dir)
    train, test = data.where("is_train"), data.where("NOT is_train")
    fm = corpus_features(spark, data_dir, feats)
    tr = featurise(fm, train)
    try:
        model = estimator(name, feats.width, **params).fit(tr)
    finally:
        tr.unpersist()
    pred = scored(PipelineModel(stages=[*fm.stages, model]), test, name)
    return pred.select(
        "review_id", "label", F.col("probability_1").alias("probability"),
        F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every test review by a 15-tree forest on 1,500-bucket TF-IDF."""
    return _test_scores(spark, data_dir, Features("tfidf", 1500, None), "forest")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every test review by a [700,10,2] network on 700-wide word vectors."""
    return _test_scores(spark, data_dir, Features("word2vec", 700), "mlp",
                        layers=[700, 10, 2], max_iter=700)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split scores of the persisted holdout logistic model (fitted only if absent)."""
    model = train_logistic_model(spark, data_dir)
    test = labelled_corpus(spark, data_dir).where("NOT is_train")
    raw = F.col("_raw")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))
    return model.transform(test).select(
        "review_id", "label", vector_to_array("rawPrediction")[1].alias("_raw")
    ).select(
        "review_id", "label", raw.alias("raw_score"), prob.alias("probability"),
        F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


# -- word features as tables ---------------------------------------------------------

def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review and hash bucket (width 1,000): count of its stop-word-free tokens."""
    stop = read_stop_words(spark, data_dir, STANDARD)
    return ft.hashed_counts(load_corpus(spark, data_dir), 1000, stop)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hash bucket (width 1,000): document frequency and IDF over the corpus."""
    stop = read_stop_words(spark, data_dir, STANDARD)
    docs = load_corpus(spark, data_dir)
    return ft.idf_table(ft.hashed_counts(docs, 1000, stop), docs.count(), 1000)


def _tfidf(spark: SparkSession, data_dir: str, width: int, stop_list: str | None) -> DataFrame:
    """Per review and non-zero bucket: count x IDF at the given width and stop list."""
    stop = read_stop_words(spark, data_dir, stop_list) if stop_list else []
    docs = load_corpus(spark, data_dir)
    # Written once: the weights need all counts before any entry can be weighted.
    folder = run_folder(spark, "hashed_counts")
    ft.hashed_counts(docs, width, stop).write.parquet(folder)
    counts = spark.read.parquet(folder)
    return ft.tfidf_entries(counts, ft.idf_table(counts, docs.count(), width))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF entries at width 1,000 with standard stop words removed."""
    return _tfidf(spark, data_dir, 1000, STANDARD)


def tfidf_features_keep_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF entries at width 1,500 with stop words kept."""
    return _tfidf(spark, data_dir, 1500, None)


def content_of(docs: DataFrame) -> tuple:
    """What tells one set of labelled reviews from another: their number and a hash of all."""
    return tuple(docs.agg(F.count("*"), F.bit_xor(F.xxhash64("review_id", F.col("label").cast("double"), "text"))).first())


def corpus_word2vec(spark: SparkSession, data_dir: str, width: int = 700) -> PipelineModel:
    """Word2Vec over all corpus reviews, kept in the model store for scoring jobs."""
    key = store.model_key("corpus_word2vec", data_dir, width=width, rows=content_of(load_corpus(spark, data_dir)))
    stop = read_stop_words(spark, data_dir, STANDARD)
    return store.get_or_fit(
        spark, key, lambda: ft.fit_word2vec(load_corpus(spark, data_dir), width, stop, seed=SEED)
    )


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 700-wide Word2Vec vector of every token of the corpus."""
    return ft.word_vector_table(corpus_word2vec(spark, data_dir), load_corpus(spark, data_dir))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words used most like each vocabulary word, by their learned vectors."""
    terms = [row.term for row in bounded_vocabulary(top_vocabulary(spark, data_dir)).collect()]
    return neighbours.similar_words(word_vectors(spark, data_dir), terms)


def word2vec_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: the mean of the 700-wide vectors of its tokens."""
    model = corpus_word2vec(spark, data_dir)
    return model.transform(load_corpus(spark, data_dir)).select(
        "review_id", vector_to_array("features").alias("vector")
    )


# -- cross-validation ----------------------------------------------------------------

FoldTask = Callable[[int, DataFrame, DataFrame], tuple]


def over_folds(spark: SparkSession, data_dir: str, feats: Features, tasks: list[FoldTask], parallelism: int,
               fitted: PipelineModel | None = None) -> list[tuple]:
    """Run every ``task(fold, fit_rows, held_rows)`` on every fold of the training split.

    One copy of the featurised training rows is cached at a time, and folds are
    filters of it.  With ``fitted`` features all folds share the copy and all
    tasks run side by side; otherwise features are fitted on the fit rows of
    each fold in turn, and its tasks run side by side.
    """
    train = labelled_corpus(spark, data_dir).where("is_train")
    rows = []
    for folds in [range(FOLDS)] if fitted else [[fold] for fold in range(FOLDS)]:
        model = fitted or feats.fit(train.where(F.col("fold") != folds[0]), feats.stop_words(spark, data_dir))
        cached = featurise(model, train, "fold")
        try:
            rows += run_parallel(
                [lambda f=f, task=task: task(f, cached.where(F.col("fold") != f), cached.where(F.col("fold") == f))
                 for f in folds for task in tasks], side_by_side(cached, parallelism))
        finally:
            cached.unpersist()
    return rows


def grid_points() -> list[tuple[int, int, int]]:
    """The (depth, bins, trees) points of the forest grid."""
    return list(product(GRID_DEPTHS, GRID_BINS, GRID_TREES))


def forest_grid_scores(spark: SparkSession, data_dir: str, feats: Features,
                       parallelism: int | None = None, fitted: PipelineModel | None = None) -> DataFrame:
    """Held-fold AUC of every forest grid point in every fold: 18 x 5 fits, kept as a table."""
    def task(point: tuple[int, int, int]) -> FoldTask:
        depth, bins, trees = point

        def score(fold: int, fit_rows: DataFrame, held_rows: DataFrame) -> tuple:
            model = md.random_forest(num_trees=trees, max_depth=depth, max_bins=bins).fit(fit_rows)
            return depth, bins, trees, fold, mt.roc_auc_value(scored(model, held_rows, "forest"), "label", "score")
        return score

    rows = over_folds(spark, data_dir, feats, [task(point) for point in grid_points()],
                      parallelism or spark.sparkContext.defaultParallelism, fitted)
    folder = run_folder(spark, "forest_fold_scores")
    _rows(spark, rows, "max_depth int, max_bins int, num_trees int, fold int, auc double").write.parquet(folder)
    return spark.read.parquet(folder)


def grid_table(per_fold: DataFrame) -> DataFrame:
    """Per grid point: folds, mean AUC and the single best point."""
    points = per_fold.groupBy("max_depth", "max_bins", "num_trees").agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("auc").alias("mean_auc")
    )
    order = Window.orderBy(F.col("mean_auc").desc_nulls_last(), "max_depth", "max_bins", "num_trees")
    return points.withColumn("best", F.row_number().over(order) == 1)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 forest settings scored by 5-fold AUC on 1,000-bucket TF-IDF (stop words kept)."""
    feats = Features("tfidf", 1000, None)
    return grid_table(forest_grid_scores(spark, data_dir, feats, fitted=corpus_features(spark, data_dir, feats)))


def _tuned_forest(spark: SparkSession, data_dir: str, feats: Features) -> DataFrame:
    """Best grid point by 5-fold AUC, refitted on all training rows and scored on test rows."""
    table = grid_table(forest_grid_scores(spark, data_dir, feats)).where("best").first()
    res, _, n_test = holdout_run(spark, data_dir, feats, "forest", num_trees=table.num_trees,
                                 max_depth=table.max_depth, max_bins=table.max_bins)
    return _rows(spark, [(table.max_depth, table.max_bins, table.num_trees, table.mean_auc,
                          res["auc"], n_test)],
                 "max_depth int, max_bins int, num_trees int, cv_auc double, test_auc double, "
                 "n_test bigint")


def forest_tfidf_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned forest on 1,000-bucket TF-IDF (stop words kept): chosen point, CV and test AUC."""
    return _tuned_forest(spark, data_dir, Features("tfidf", 1000, None))


def forest_word2vec_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned forest on 300-wide word vectors: chosen point, CV and test AUC."""
    return _tuned_forest(spark, data_dir, Features("word2vec", 300, passes=5))


def cross_validated(spark: SparkSession, data_dir: str, feats: Features, name: str,
                    parallelism: int = FOLDS, fitted: PipelineModel | None = None, **params) -> DataFrame:
    """5-fold scores of any classifier: per fold n_fit, n_held, AUC and weighted F1.

    Features are fitted inside each fold on its fit rows unless ``fitted`` is
    given; then the five fits run as concurrent Spark jobs.
    """
    def score(fold: int, fit_rows: DataFrame, held_rows: DataFrame) -> tuple:
        model = estimator(name, feats.width, **params).fit(fit_rows)
        res = summary(scored(model, held_rows, name))
        return fold, fit_rows.count(), held_rows.count(), res["auc"], res["weighted_f1"]

    rows = over_folds(spark, data_dir, feats, [score], parallelism, fitted)
    return _rows(spark, rows, "fold int, n_fit bigint, n_held bigint, auc double, weighted_f1 double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold logistic regression on 700-wide word vectors: per-fold AUC and F1."""
    feats = Features("word2vec", 700)
    return cross_validated(spark, data_dir, feats, "logistic", fitted=corpus_features(spark, data_dir, feats))


# -- model comparison ----------------------------------------------------------------

COMPARED_MODELS = ("forest", "svm", "mlp", "logistic")
COMPARED_FEATURES = (Features("tfidf", 1000), Features("word2vec", 300, passes=5))


def _family(feats: Features) -> str:
    """Name of a feature family in result tables."""
    return feats.kind


def _fit_and_summarise(name: str, feats: Features, fit_rows: DataFrame, held_rows: DataFrame) -> dict:
    """Fit one compared model on fit rows and summarise it on held rows."""
    params = {"max_iter": 500 if feats.kind == "tfidf" else 700} if name == "mlp" else {}
    model = estimator(name, feats.width, **params).fit(fit_rows)
    return summary(scored(model, held_rows, name))


def _compare(spark: SparkSession, fit_rows: DataFrame, held_rows: DataFrame, feats: Features,
             parallelism: int) -> list[tuple[str, dict]]:
    """All compared models on one pair of featurised frames, as concurrent jobs."""
    def task(name):
        return name, _fit_and_summarise(name, feats, fit_rows, held_rows)
    return run_parallel([lambda n=n: task(n) for n in COMPARED_MODELS], side_by_side(fit_rows, parallelism))


def model_comparison(spark: SparkSession, data_dir: str, parallelism: int = len(COMPARED_MODELS)) -> DataFrame:
    """Four classifiers x two feature families on one shared split; writes the table."""
    data = labelled_corpus(spark, data_dir)
    train, test = data.where("is_train"), data.where("NOT is_train")
    rows = []
    for feats in COMPARED_FEATURES:
        fm = feats.fit(train, feats.stop_words(spark, data_dir))
        tr, te = featurise(fm, train), featurise(fm, test)
        try:
            for name, res in _compare(spark, tr, te, feats, parallelism):
                rows.append((name, _family(feats), res["n"], res["auc"], res["weighted_f1"],
                             res["accuracy"], res["majority_accuracy"]))
        finally:
            tr.unpersist()
            te.unpersist()
    out = _rows(spark, rows, "model string, features string, n_test bigint, auc double, "
                             "weighted_f1 double, accuracy double, majority_accuracy double")
    folder = run_folder(spark, "model_comparison")
    out.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def model_comparison_cv(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Four classifiers x two families x five folds, features fitted in each fold."""
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    rows = []
    for feats in COMPARED_FEATURES:
        def task(name: str, feats: Features = feats) -> FoldTask:
            def score(fold: int, fit_rows: DataFrame, held_rows: DataFrame) -> tuple:
                res = _fit_and_summarise(name, feats, fit_rows, held_rows)
                return name, _family(feats), fold, res["n"], res["auc"], res["weighted_f1"]
            return score

        rows += over_folds(spark, data_dir, feats, [task(name) for name in COMPARED_MODELS], parallelism)
    out = _rows(spark, rows, "model string, features string, fold int, n_held bigint, auc double, "
                             "weighted_f1 double")
    folder = run_folder(spark, "model_comparison_cv")
    out.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


# -- scoring new reviews -------------------------------------------------------------

def distinct_unlabeled(unlabeled: DataFrame) -> DataFrame:
    """One row per unlabelled review id: its first arrival (redeliveries dropped)."""
    w = Window.partitionBy("review_id").orderBy(F.col("loaded_at").asc(), F.col("source_file").asc())
    return unlabeled.withColumn("_arrival", F.row_number().over(w)).where("_arrival = 1").drop("_arrival")


def fit_sentiment_model(docs: DataFrame, stop_words: list[str], width: int = 700) -> PipelineModel:
    """Word2Vec features + unregularised logistic regression, as one pipeline model.

    Word vectors are fitted first; the logistic regression then trains on
    featurised rows cached and partitioned by volume (see ``featurise``).
    """
    w2v = ft.fit_word2vec(docs, width, stop_words, seed=SEED)
    rows = featurise(w2v, docs)
    try:
        classifier = md.logistic().fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*w2v.stages, classifier])


def apply_sentiment_model(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id, movie_id, probability, prediction`` (probability > 0.5 is 1.0)."""
    prob = vector_to_array("probability")[1]
    return model.transform(reviews.withColumnRenamed("review", "text")).select(
        "review_id", "movie_id", prob.alias("probability"),
        F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def scoring_model_key(data_dir: str, docs: DataFrame) -> str:
    """Model-store entry of the scoring model trained on exactly these rows."""
    return store.model_key("sentiment_scoring", data_dir, width=700, rows=content_of(docs))


def retrained_model_key(data_dir: str) -> str:
    """Model-store entry of the model that follows the change feed."""
    return store.model_key("sentiment_retrained", data_dir, width=700)


def scoring_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored scoring model trained on the whole corpus (fitted if absent)."""
    stop = read_stop_words(spark, data_dir, STANDARD)
    docs = load_corpus(spark, data_dir).select("review_id", F.col("label").cast("double").alias("label"), "text")
    return store.get_or_fit(spark, scoring_model_key(data_dir, docs), lambda: fit_sentiment_model(docs, stop))


def score_unlabeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct unlabelled review with the stored model; write the predictions."""
    model = scoring_model(spark, data_dir)
    reviews = distinct_unlabeled(read_table(spark, data_dir, "unlabeled_reviews"))
    out = apply_sentiment_model(model, reviews)
    folder = run_folder(spark, "unlabeled_predictions")
    out.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def movie_predicted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: unlabelled reviews, predicted positives, share and mean probability."""
    scores = score_unlabeled_reviews(spark, data_dir).where(F.col("movie_id").isNotNull())
    per_movie = scores.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum((F.col("prediction") == 1.0).cast("long")).alias("predicted_positive"),
        F.avg("probability").alias("avg_probability"),
    )
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return per_movie.join(movies, "movie_id", "left").select(
        "movie_id", "title", "reviews", "predicted_positive",
        (F.col("predicted_positive") / F.col("reviews")).alias("predicted_share"), "avg_probability",
    )


def retrain_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the corpus with the change feed applied, rescore, then replace the model.

    The new model is staged, used to score every unlabelled review and to
    write the predictions; only then is it committed as the current model.
    """
    merged = apply_changes(curated_reviews(read_table(spark, data_dir, "reviews")),
                           read_table(spark, data_dir, "review_updates"))
    training = merged.where(F.col("sentiment").isin(0, 1)).select(
        "review_id", F.col("sentiment").cast("double").alias("label"), F.col("review").alias("text")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_training = training.count()
        stop = read_stop_words(spark, data_dir, STANDARD)
        model = fit_sentiment_model(training, stop)
    finally:
        training.unpersist()
    key = retrained_model_key(data_dir)
    version = store.stage(spark, key, model)
    reviews = distinct_unlabeled(read_table(spark, data_dir, "unlabeled_reviews"))
    out = apply_sentiment_model(store.load_version(spark, key, version), reviews).select(
        "review_id", "movie_id", F.lit(n_training).cast("bigint").alias("n_training"),
        "probability", "prediction",
    )
    folder = run_folder(spark, "retrained_predictions")
    out.write.mode("errorifexists").parquet(folder)
    store.commit(spark, key, version)
    return spark.read.parquet(folder)

