"""Batch jobs over the review tables: curation, text cleaning, word reports.

Each job takes a session and the folder holding the review tables and returns
a DataFrame.  Jobs that must leave tables behind (curated store, quarantine,
exports) write them below the session's shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.functions.lexicon import lexicon_score
from reviewlens.functions.splits import fold_of, is_train, split_bucket
from reviewlens.operators import corpus as cp
from reviewlens.operators import insights as ins
from reviewlens.operators import metrics as mt
from reviewlens.operators import vocabulary as voc
from reviewlens.operators.sketches import heavy_hitters
from reviewlens.plans import ingest as ing
from reviewlens.session import run_folder
from reviewlens.sources.tables import read_stop_words, read_table

STANDARD = "standard"
EXTENDED = "extended"


# -- corpus -------------------------------------------------------------------

def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, movie_id, label, text`` of the labelled corpus."""
    return cp.corpus(read_table(spark, data_dir, "reviews"))


def corpus_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus under canonical names: ``doc_id, label, text``."""
    return cp.corpus_view(read_table(spark, data_dir, "reviews"))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed reviews into a fresh curated store; return its table."""
    store = run_folder(spark, "curated_reviews")
    version = ing.ingest(spark, read_table(spark, data_dir, "reviews"), store)
    return ing.read_curated(spark, version)


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows rejected for their label, as written beside the curated table."""
    store = run_folder(spark, "curated_reviews")
    version = ing.ingest(spark, read_table(spark, data_dir, "reviews"), store)
    return ing.read_quarantine(spark, version)


def merge_review_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed reviews into a store, merge the change feed into it and return its current state."""
    store = run_folder(spark, "curated_reviews")
    ing.ingest(spark, read_table(spark, data_dir, "reviews"), store)
    ing.merge_changes(spark, read_table(spark, data_dir, "review_updates"), store)
    return ing.read_current(spark, store)


def conflicting_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews landed in two or more versions, and whether their labels differ."""
    return cp.conflicting_review_ids(read_table(spark, data_dir, "reviews"))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, distinct ids, repeats, missing and invalid labels, null and
    blank texts, late rows, null movies.
    """
    return cp.load_quality_report(read_table(spark, data_dir, "reviews"))


# -- text ---------------------------------------------------------------------

def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review with markup removed and entities decoded (null stays null)."""
    return load_corpus(spark, data_dir).select("review_id", tx.strip_html("text").alias("text"))


def letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review, markup-free, with every code point outside ASCII letters turned into
    a space.
    """
    return load_corpus(spark, data_dir).select(
        "review_id", tx.letters_only(tx.strip_html("text")).alias("text")
    )


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review as its lower-case runs of ASCII letters."""
    return load_corpus(spark, data_dir).select("review_id", words_of("text").alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review lower-cased and split at every single whitespace character."""
    return load_corpus(spark, data_dir).select(
        "review_id", tx.tokenize("text").alias("tokens")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized corpus reviews without the standard stop list (order and repeats kept)."""
    stop = read_stop_words(spark, data_dir, STANDARD)
    return load_corpus(spark, data_dir).select(
        "review_id", raw_tokens("text", stop).alias("tokens")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review as clean words (extended stop list removed) joined by single spaces."""
    stop = read_stop_words(spark, data_dir, EXTENDED)
    return load_corpus(spark, data_dir).select("review_id", tx.clean_text("text", stop).alias("text"))


def words_of(text: str) -> F.Column:
    """Letter words of a raw review (markup removed, entities decoded)."""
    return tx.ascii_words(tx.strip_html(text))


def raw_tokens(text: str, stop: list[str] | None) -> F.Column:
    """Tokenizer tokens of a raw review ([] for null), stop words removed."""
    tokens = tx.tokenize(text)
    return tx.remove_words(tokens, stop) if stop else tokens


def clean_corpus(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Corpus with ``tokens`` = clean words without the named stop list."""
    stop = read_stop_words(spark, data_dir, list_name)
    return load_corpus(spark, data_dir).select(
        "review_id", "movie_id", "label", tx.clean_tokens("text", stop).alias("tokens")
    )


# -- vocabulary and word statistics --------------------------------------------

def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent clean words (two letters or more), indexed alphabetically."""
    return voc.top_vocabulary(clean_corpus(spark, data_dir, EXTENDED), k=1000)


def bag_of_words_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean corpus, vocabulary, per-review term counts)."""
    docs = clean_corpus(spark, data_dir, EXTENDED)
    vocab = voc.bounded_vocabulary(voc.top_vocabulary(docs, k=1000))
    return docs, vocab, voc.bag_of_words(docs, vocab)


def word_label_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean word: reviews containing it and the share of them that are positive."""
    return voc.word_label_probability(clean_corpus(spark, data_dir, STANDARD))


def polar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most positive and 20 most negative words among words in at least 3 reviews; writes the report."""
    report = voc.polar_words(word_label_probability(spark, data_dir), k=20, min_documents=3)
    folder = run_folder(spark, "polar_words")
    report.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent pairs of adjacent clean words."""
    return voc.top_bigrams(clean_corpus(spark, data_dir, STANDARD), k=100)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct clean words."""
    return voc.approx_distinct_terms(clean_corpus(spark, data_dir, STANDARD))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent clean words with their counts."""
    return voc.approx_top_terms(clean_corpus(spark, data_dir, STANDARD), k=100)


def approx_top_terms_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean words that make up at least a thousandth of the corpus, with bounds of their counts."""
    return heavy_hitters(clean_corpus(spark, data_dir, STANDARD))


# -- labels, splits, descriptive reports ---------------------------------------

def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review with its label mapped to 0.0, 1.0, ... by falling frequency."""
    docs = load_corpus(spark, data_dir).select("review_id", F.col("label").alias("sentiment"))
    return ins.index_labels(docs, "sentiment", "label_index").select(
        "review_id", "sentiment", "label_index"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review with its hash bucket and training or test side."""
    docs = load_corpus(spark, data_dir)
    return docs.select(
        "review_id", split_bucket("review_id").alias("bucket"), is_train("review_id").alias("is_train")
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training review with its cross-validation fold (0 to 4)."""
    docs = load_corpus(spark, data_dir).where(is_train("review_id"))
    return docs.select("review_id", fold_of("review_id").alias("fold"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per split and label, with the share within the split."""
    docs = load_corpus(spark, data_dir).withColumn("is_train", is_train("review_id"))
    return ins.label_balance(docs)


def movie_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: title, reviews, positives, positive share and mean length."""
    return ins.movie_sentiment_summary(
        load_corpus(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean texts (extended stop list) shared by several labelled reviews, with label conflicts."""
    stop = read_stop_words(spark, data_dir, EXTENDED)
    docs = load_corpus(spark, data_dir).select("label", tx.clean_text("text", stop).alias("clean_text"))
    return ins.duplicate_texts(docs)


def review_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: reviews, word totals, mean and maximum words, mean characters, empty reviews."""
    docs = load_corpus(spark, data_dir).withColumn("words", words_of("text"))
    return ins.review_length_profile(docs)


def review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: approximate 50th, 90th and 99th percentile of word counts."""
    docs = load_corpus(spark, data_dir).select("label", words_of("text").alias("words"))
    return ins.review_length_quantiles(docs)


# -- rule-based scores and metrics ----------------------------------------------

def lexicon_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores from a fixed word list, so metrics need no trained model.

    Words are computed in one projection and scored in the next, so the
    cleaning expressions run once per review however often the score is used.
    """
    docs = load_corpus(spark, data_dir).select(
        "review_id", F.col("label").cast("double").alias("label"), words_of("text").alias("words")
    )
    scored = docs.select("review_id", "label", lexicon_score(F.col("words")).alias("score"))
    return scored.select(
        "review_id", "label", "score", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon-scored reviews whose prediction differs from the label."""
    return mt.misclassified(lexicon_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the lexicon scores (ties count one half)."""
    return mt.roc_auc(lexicon_predictions(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the precision-recall curve of the lexicon scores."""
    return mt.pr_auc(lexicon_predictions(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the lexicon scores from a curve down-sampled to about 1,000 points."""
    return mt.roc_auc(lexicon_predictions(spark, data_dir), num_bins=1000)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the lexicon predictions."""
    return mt.weighted_f1(lexicon_predictions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lexicon predictions equal to the label."""
    return mt.accuracy(lexicon_predictions(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lexicon predictions different from the label."""
    return mt.error_rate(lexicon_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon-scored reviews per (label, prediction) pair."""
    return mt.confusion_matrix(lexicon_predictions(spark, data_dir))


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-ASCII letters per review of any table and per movie: what English cleaning would lose."""
    def latest(name: str) -> DataFrame:
        newest = cp.latest_versions(read_table(spark, data_dir, name).select("review_id", "movie_id", "review", "loaded_at"))
        return newest.select(F.lit(name).alias("origin"), "review_id", "movie_id", tx.strip_html("review").alias("text"))

    texts = latest("reviews").unionByName(latest("unlabeled_reviews")).unionByName(latest("foreign_reviews"))
    return ins.letter_mix(texts).select("origin", "review_id", "movie_id", "letters", "non_ascii_letters",
                                        "non_ascii_share", "emptied", "movie_share")


def reception_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the day on which its reception changed most."""
    return ins.reception_turns(ingest_reviews(spark, data_dir), read_table(spark, data_dir, "movies"))
