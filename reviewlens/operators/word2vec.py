"""Word vectors kept in the shared folder: as a table, and as files from which tasks read the words they need.

A fitted Word2Vec model of Spark ML holds all vectors on the driver, and copies
them there several times to be saved, loaded or listed.  Here each task holds
the vectors of the words at hand.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import storage
from reviewlens.session import run_folder
from reviewlens.storage import shared_files

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(storage)


def vector_lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


class VectorFiles:
    """Vectors by word, read from the shared folder as they are needed."""

    def __init__(self, folder: str, width: int):
        self.width = width
        self.files, self.root = shared_files(folder)
        places = pq.read_table(f"{self.root}/table", filesystem=self.files, columns=["word", "file", "row"]).combine_chunks()
        self.words, self.row = places["word"].combine_chunks(), places["row"].to_numpy()
        coded = places["file"].combine_chunks().dictionary_encode()
        self.file, self.names = coded.indices.to_numpy(), coded.dictionary.to_pylist()

    def of(self, words: pa.Array) -> np.ndarray:
        """A row for each word; zeros if it has no vector."""
        out = np.zeros((len(words), self.width), np.float32)
        found = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        known = np.flatnonzero(found >= 0)
        known = known[np.lexsort((self.row[found[known]], self.file[found[known]]))]
        ends = np.flatnonzero(np.diff(self.file[found[known]])) + 1
        size = 4 * self.width
        for part in np.split(known, ends) if len(known) else []:
            with self.files.open_input_file(f"{self.root}/{self.names[self.file[found[part[0]]]]}.f32") as file:
                for at, row in zip(part.tolist(), self.row[found[part]].tolist()):
                    out[at] = np.frombuffer(file.read_at(size, row * size), np.float32)
        return out


class MeanWordVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features``, the mean vector of a row's ``tokens``; zeros if it has none.

    The vectors are in ``folder``, which a saved model names and does not copy.
    """

    folder = Param(Params._dummy(), "folder", "shared folder of the word vectors", typeConverter=TypeConverters.toString)
    width = Param(Params._dummy(), "width", "components of a vector", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, folder="", width=1):
        super().__init__()
        self._set(**self._input_kwargs)

    def getVectors(self) -> DataFrame:
        """``word, vector`` of every word that was learned."""
        table = SparkSession.getActiveSession().read.parquet(f"{self.getOrDefault(self.folder)}/table")
        return table.select("word", array_to_vector("vector").alias("vector"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        folder, width = self.getOrDefault(self.folder), self.getOrDefault(self.width)

        @F.arrow_udf("array<double>")
        def mean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectors = None
            for texts in batches:
                vectors = vectors or VectorFiles(folder, width)
                coded = texts.flatten().dictionary_encode()
                rows, tokens = vectors.of(coded.dictionary), coded.indices.to_numpy()
                ends = np.cumsum(pc.fill_null(pc.list_value_length(texts), 0).to_numpy())
                out = np.zeros((len(texts), width))
                for i, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                    if end > start:
                        # As Spark ML rounds it: models without a penalty magnify the last bit.
                        out[i] = rows[tokens[start:end]].sum(axis=0, dtype=np.float64) * (1 / (end - start))
                yield vector_lists(out)

        return dataset.withColumn("features", array_to_vector(mean("tokens")))


def keep_table(vectors: DataFrame) -> str:
    """Write ``word, vector`` (array<float>), one row per word, to a new shared folder; returns the folder."""
    folder = run_folder(vectors.sparkSession, "word_vectors")
    files, root = shared_files(folder)
    files.create_dir(root, recursive=True)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared_files(folder)
        name, rows = uuid.uuid4().hex, 0
        with files.open_output_stream(f"{root}/{name}.f32") as out:
            for batch in batches:
                out.write(batch["vector"].flatten().to_numpy().tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["word"], pa.array([name] * len(batch), pa.string()), pa.array(np.arange(rows, rows + len(batch))),
                     batch["vector"]], ["word", "file", "row", "vector"])
                rows += len(batch)

    (vectors.select("word", "vector").mapInArrow(written, "word string, file string, row long, vector array<float>")
     .write.parquet(f"{folder}/table"))
    return folder


def keep_vectors(model: Word2VecModel, tokens: DataFrame) -> MeanWordVector:
    """Keep the vector of every word that a model of Spark ML learned from the column ``tokens``."""
    words = tokens.select(F.explode("tokens").alias("word")).groupBy("word").count()
    # The mean vector of a text of one word is the word's own, so tasks list the vectors.
    own = model.transform(words.where(F.col("count") >= model.getMinCount()).withColumn("tokens", F.array("word")))
    vectors = own.select("word", vector_to_array(model.getOutputCol(), "float32").alias("vector"))
    return MeanWordVector(folder=keep_table(vectors), width=model.getVectorSize())
