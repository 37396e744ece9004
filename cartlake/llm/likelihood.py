"""Text likelihood under a subword unigram model, marginalized over all segmentations.

The model samples pieces independently from an existing vocabulary until it samples end-of-text.
Probabilities are initialized from the vocabulary's scores and fitted to the training texts by
expectation maximization (EM); the set of pieces is fixed. No piece crosses a word boundary, so a
text's lattice is a chain of word lattices and training processes each distinct word only once.

Texts are normalized by lowercasing A to Z and collapsing whitespace to a single space. A word
unigram model with add-one smoothing on the same counts serves as a baseline.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from cartlake.llm import arrays
from cartlake.llm.frames import stage, utf8_bytes
from cartlake.llm.lattice import Lattice, PieceTrie, read_pieces

TEXT_BYTES_PER_BATCH = 2**22
WORD_BYTES_PER_BATCH = 2**17
# Total pseudocount given to the vocabulary's scores as a prior, so no piece has probability 0.
PRIOR_PIECES = 1000
# Together with the number of common words, this bounds the broadcast size.
MAX_COMMON_WORD_BYTES = 32
END_OF_TEXT = b""


@dataclass
class SubwordModel:
    """A fitted subword unigram model.

    ``word_counts`` has the columns ``word`` and ``count``; the empty word represents end-of-text.
    """

    pieces: Broadcast
    log_scores: np.ndarray
    log_end: float
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int


def fit(
    docs: DataFrame,
    vocabulary_path: str | Path,
    iterations: int = 2,
    *,
    text_column: str = "text",
) -> SubwordModel:
    """Count all words in the corpus and fit a SentencePiece vocabulary's scores to the counts.

    With zero iterations or no words, the vocabulary's scores are unchanged. Null texts are treated
    as empty, and duplicate rows are counted each time they occur.
    """
    partial_counts = docs.select(utf8_bytes(text_column).alias("text")).mapInArrow(
        _count_words, "word binary, count long"
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts, n_tokens, n_types = _corpus_totals(word_counts)

    pieces, prior = read_pieces(vocabulary_path)
    pieces_bc = docs.sparkSession.sparkContext.broadcast(pieces)
    counts = PRIOR_PIECES * prior
    for _ in range(iterations):
        counts = PRIOR_PIECES * prior + _expected_piece_counts(
            word_counts, pieces_bc, np.log(counts / counts.sum())
        )
    n_pieces = max(counts.sum(), n_tokens - n_texts)
    end_prob = (n_texts + 1) / (n_texts + 1 + n_pieces)
    log_scores = np.log(counts / counts.sum() * (1 - end_prob))
    return SubwordModel(
        pieces_bc,
        log_scores,
        math.log(end_prob),
        word_counts,
        n_texts,
        n_tokens,
        n_types,
    )


def score(
    docs: DataFrame,
    model: SubwordModel,
    *,
    common_words: int = 2**19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities. Tokens are the words plus end-of-text; known tokens are
    those seen in training. Up to ``common_words`` frequent words are broadcast to avoid skew in the
    join that looks up the remaining words; this limit does not affect the results.

    A null or empty text gets the end-of-text probability, and long texts are not truncated. Each
    row is scored independently, even if its ID is null or duplicated. Other columns are ignored.
    """
    pieces_bc = model.pieces
    log_scores = model.log_scores
    log_end = model.log_end
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(model, common_words)
    )

    def score_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, trie = common_words_bc.value, None
        # Append a default entry for words missing from the lookup table (index -1).
        log_counts = np.append(np.log10(lookup["count"].to_numpy() + 1.0), 0)
        likelihoods = np.append(lookup["likelihood"], 0)
        for batch in arrays.split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            trie = trie or PieceTrie(pieces_bc.value)
            words, offsets = arrays.split_words(batch["text"], lower=True)
            indices = pc.index_in(words, lookup["word"]).fill_null(-1).to_numpy()
            rare_words = words.filter(indices < 0)
            n_rare = arrays.segment_sums(indices < 0, offsets)
            codes, distinct_words = arrays.dictionary_encode(rare_words)
            word_scores = likelihoods[indices]
            word_scores[indices < 0] = _log_likelihoods(
                distinct_words, trie, log_scores
            )[codes]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "known": np.diff(offsets) - n_rare,
                "log_counts": arrays.segment_sums(log_counts[indices], offsets),
                "score": (arrays.segment_sums(word_scores, offsets) + log_end)
                / math.log(10),
                "rare": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(n_rare), rare_words
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(col(id_column).cast("long"), utf8_bytes(text_column)).toDF(
        "doc_id", "text"
    )
    partial_scores = stage(
        texts.mapInArrow(
            score_texts,
            "doc_id long, n_tokens long, known long, log_counts double, score double,"
            " rare array<binary>",
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"), F.sum(log10(col("count") + 1)).alias("more")
        )
    )
    log_numerator = (
        col("log_counts") + zeroifnull("more") + math.log10(model.n_texts + 1)
    )
    log_denominator = col("n_tokens") * math.log10(model.n_tokens + model.n_types + 1)
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + zeroifnull("more_known") + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (log_numerator - log_denominator).alias("base_score"),
        "score",
    )


def write_model(model: SubwordModel, path: str) -> None:
    """Write a model to a new path as two Parquet tables. The empty piece represents end-of-text."""
    model.word_counts.write.parquet(f"{path}/words")
    columns = {
        "number": np.arange(len(model.log_scores) + 1),
        "piece": pa.array([*model.pieces.value, END_OF_TEXT], pa.binary()),
        "log_score": np.append(model.log_scores, model.log_end),
    }
    pieces_df = model.word_counts.sparkSession.createDataFrame(pa.table(columns))
    pieces_df.coalesce(1).write.parquet(f"{path}/pieces")


def read_model(spark: SparkSession, path: str) -> SubwordModel:
    """Load a saved model, which can score any corpus without the original vocabulary file."""
    pieces_table = spark.read.parquet(f"{path}/pieces").toArrow().sort_by("number")
    pieces_bc = spark.sparkContext.broadcast(pieces_table["piece"].to_pylist()[:-1])
    log_scores = pieces_table["log_score"].to_numpy()
    word_counts = spark.read.parquet(f"{path}/words")
    return SubwordModel(
        pieces_bc,
        log_scores[:-1],
        float(log_scores[-1]),
        word_counts,
        *_corpus_totals(word_counts),
    )


def _corpus_totals(word_counts: DataFrame) -> list[int]:
    """Return the number of texts, tokens and distinct tokens."""
    end_count = when(col("word") == END_OF_TEXT, col("count"))
    return [
        total or 0
        for total in word_counts.agg(
            F.sum(end_count), F.sum("count"), count("*")
        ).first()
    ]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        words, _ = arrays.split_words(batch["text"], lower=True)
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
        yield pa.record_batch({"word": [END_OF_TEXT], "count": [len(batch)]})


def _expected_piece_counts(
    word_counts: DataFrame, pieces_bc: Broadcast, log_scores: np.ndarray
) -> np.ndarray:
    """Run one E-step over all words, collecting only one expected count per piece to the driver."""

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, trie = np.zeros(len(log_scores)), None
        for batch in arrays.split_batches(batches, "word", WORD_BYTES_PER_BATCH):
            trie = trie or PieceTrie(pieces_bc.value)
            lattice = Lattice(batch["word"], trie)
            counts += lattice.expected_counts(log_scores, batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.filter(col("word") != END_OF_TEXT).mapInArrow(
        run_e_step, "piece long, uses double"
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(log_scores))


def _most_frequent_words(model: SubwordModel, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words, with ``count`` and ``likelihood``."""
    pieces_bc = model.pieces
    log_scores = model.log_scores

    def add_likelihood(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or PieceTrie(pieces_bc.value)
            likelihoods = _log_likelihoods(batch["word"], trie, log_scores)
            yield batch.append_column("likelihood", pa.array(likelihoods))

    words = model.word_counts.filter(length("word").between(1, MAX_COMMON_WORD_BYTES))
    if model.n_types > limit:
        # The histogram is safe to collect: n tokens have fewer than sqrt(2n) distinct counts.
        histogram = words.groupBy("count").agg(count("*").alias("words")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        excluded_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["words"].to_numpy()) > limit
        ]
        words = words.filter(col("count") > int(excluded_counts.max(initial=0)))
    return words.mapInArrow(
        add_likelihood, "word binary, count long, likelihood double"
    ).toArrow()


def _log_likelihoods(
    words: pa.Array, trie: PieceTrie, log_scores: np.ndarray
) -> np.ndarray:
    likelihoods = np.empty(len(words))
    for chunk in arrays.slice_texts_by_bytes(words, WORD_BYTES_PER_BATCH):
        likelihoods[chunk] = Lattice(words[chunk], trie).log_likelihoods(log_scores)
    return likelihoods
