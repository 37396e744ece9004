"""A text encoder trained on the shop's own corpus using latent semantic analysis (LSA).

Words that co-occur get similar vectors, and a text's vector is the sum of its word vectors
(Deerwester et al. 1990). The top singular vectors of the IDF-weighted document-term matrix are
computed by subspace iteration (Halko, Martinsson and Tropp 2011), with one pass over the texts per
iteration and without materializing the matrix. Feature hashing bounds the model size regardless of
vocabulary size without dropping words: at worst, colliding words share a vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.functions.vectors import DIMENSION
from cartlake.operators.encoders import Encoder, hash_slots, split_words
from cartlake.operators.matrices import (
    aggregate_matrix,
    row_chunks,
    sum_rows_by,
    to_matrix,
    to_vectors,
    unit_rows,
)
from cartlake.sources.scratch import materialize

NUM_HASH_BUCKETS = 2**17
_NON_LETTER_PATTERN = r"[^\pL\pM]+"


@dataclass(frozen=True)
class WordVectors:
    """An LSA model: the sorted vocabulary hash buckets (``used``) and one vector per bucket."""

    used: np.ndarray
    vectors: np.ndarray
    slots: int = NUM_HASH_BUCKETS

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        dimension: int = DIMENSION,
        min_doc_freq: int = 2,
        num_iterations: int = 3,
        num_buckets: int = NUM_HASH_BUCKETS,
    ) -> "WordVectors":
        """Fit vectors for the words that occur in at least ``min_doc_freq`` ``embed_text`` rows.

        The model is shipped to every task and holds at most ``num_buckets * dimension`` values.
        """
        texts = materialize(texts.select("embed_text"))
        vocabulary, doc_freq = _find_frequent_buckets(texts, min_doc_freq, num_buckets)
        if not len(vocabulary):
            return cls(vocabulary, np.zeros((0, dimension)), num_buckets)
        idf = np.log((texts.count() + 1) / doc_freq)

        basis = np.random.default_rng(0).normal(size=(len(vocabulary), dimension))
        for _ in range(num_iterations):
            gram_product = _power_iteration_step(
                texts, vocabulary, num_buckets, idf, basis
            )
            basis, singular_values, _ = np.linalg.svd(gram_product, full_matrices=False)
        vectors = idf[:, None] * basis * np.sqrt(singular_values)
        return cls(
            vocabulary,
            np.pad(vectors, [(0, 0), (0, dimension - vectors.shape[1])]),
            num_buckets,
        )

    @classmethod
    def from_rows(cls, df: DataFrame, dimension: int = DIMENSION) -> "WordVectors":
        """Load a model serialized by ``to_rows``."""
        if not len(table := df.toArrow().sort_by("slot")):
            return cls(np.zeros(0, np.int64), np.zeros((0, dimension)))
        num_buckets = table["slots"][0].as_py()
        return cls(table["slot"].to_numpy(), to_matrix(table["vector"]), num_buckets)

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per vocabulary bucket."""
        table = pa.table({"slot": self.used, "vector": to_vectors(self.vectors)})
        return spark.createDataFrame(table).withColumn("slots", lit(self.slots))

    def encoder(self) -> Encoder:
        """Return an encoder that yields unit vectors, or zeros if all words are out of vocabulary."""
        vocabulary = self.used
        vectors = self.vectors
        num_buckets = self.slots

        def encode(texts: list[str], _mode: str) -> np.ndarray:
            rows, columns = _lookup_vocabulary_indices(
                pa.array(texts, pa.large_string()), vocabulary, num_buckets
            )
            doc_vectors = np.zeros((len(texts), vectors.shape[1]))
            _add_rows(doc_vectors, rows, vectors, columns)
            return unit_rows(doc_vectors)

        return Encoder("word-vectors", encode, vectors.shape[1])


def _find_frequent_buckets(
    texts: DataFrame, min_doc_freq: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets that meet ``min_doc_freq``, and their document frequencies."""

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_counts = np.unique(
                _hash_words_to_buckets(batch["embed_text"], num_buckets)[1],
                return_counts=True,
            )
            yield pa.record_batch(list(bucket_counts), ["slot", "texts"])

    counts = texts.mapInArrow(count_doc_freq, "slot bigint, texts bigint")
    counts = counts.groupBy("slot").agg(F.sum("texts").alias("texts"))
    table = counts.filter(col("texts") >= min_doc_freq).toArrow().sort_by("slot")
    return table["slot"].to_numpy(), table["texts"].to_numpy()


def _power_iteration_step(
    texts: DataFrame,
    vocabulary: np.ndarray,
    num_buckets: int,
    idf: np.ndarray,
    basis: np.ndarray,
) -> np.ndarray:
    """Return ``A.T @ A @ basis`` for the IDF-weighted, row-normalized document-term matrix ``A``."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, idf, idf[:, None] * basis)
    )

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        buckets, weights, weighted_basis = model_broadcast.value
        rows, columns = _lookup_vocabulary_indices(
            batch["embed_text"], buckets, num_buckets
        )
        doc_vectors = np.zeros((len(batch), acc.shape[1]))
        _add_rows(doc_vectors, rows, weighted_basis, columns)
        # Normalize so that every text has equal weight regardless of its length.
        squared_norms = np.bincount(rows, weights[columns] ** 2, len(batch))
        doc_vectors /= np.where(squared_norms > 0, squared_norms, 1)[:, None]
        _add_rows(acc, columns, doc_vectors, rows)

    term_sums = aggregate_matrix(texts, basis.shape, accumulate_batch)
    model_broadcast.unpersist()
    return idf[:, None] * term_sums


def _hash_words_to_buckets(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize and hash the texts, returning the distinct (row index, hash bucket) pairs."""
    rows, words = split_words(texts, _NON_LETTER_PATTERN)
    return np.divmod(
        np.unique(rows * num_buckets + hash_slots(words, num_buckets)), num_buckets
    )


def _lookup_vocabulary_indices(
    texts: pa.Array, vocabulary: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, vocabulary index) pairs, skipping out-of-vocabulary words."""
    rows, buckets = _hash_words_to_buckets(texts, num_buckets)
    in_vocabulary = np.isin(buckets, vocabulary)
    return rows[in_vocabulary], np.searchsorted(vocabulary, buckets[in_vocabulary])


def _add_rows(
    target: np.ndarray,
    target_indices: np.ndarray,
    source: np.ndarray,
    source_indices: np.ndarray,
) -> None:
    """Add ``source[source_indices[i]]`` to ``target[target_indices[i]]`` in place for every i."""
    for chunk in row_chunks(len(target_indices), source.shape[1]):
        rows, sums = sum_rows_by(target_indices[chunk], source[source_indices[chunk]])
        target[rows] += sums
