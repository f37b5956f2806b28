"""reviewlens: sentiment analytics over labelled review text on Apache Spark.

The package turns landed review files into a curated labelled corpus, cleans
and featurises the text (bag-of-words, hashed TF-IDF, Word2Vec), trains and
cross-validates Spark ML classifiers, scores new reviews in batch and in
Structured Streaming, and reports which words carry the label.

Layout:
    functions/  Column -> Column building blocks (text cleaning, hash splits)
    sources/    table readers with explicit schemas, delimited-text IO
    operators/  DataFrame -> DataFrame operators (corpus, vocabulary, metrics)
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
