"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartlake.llm import arrays

MAX_REMEMBERED_WORDS = 2**19
WORDS_PER_CALL = 2**9


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level vocabulary never merges across certain boundaries, such as a space after a letter.
    Texts are split there and each distinct word is encoded once, which is several times faster.
    Other vocabularies fall back to encoding whole texts. Truncation and padding are always off.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Texts must be valid UTF-8."""
        if self._token_bytes is None:
            encoded = [
                self._encode(text) for text in texts.cast(pa.string()).to_pylist()
            ]
            return np.concatenate(encoded), arrays.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, offsets = arrays.flatten_texts(texts)
        bounds = _word_bounds(data, offsets)
        codes, distinct_words = arrays.dictionary_encode(
            arrays.to_binary_array(data, bounds)
        )
        cache_indices = self._remember(distinct_words)
        starts = self._bounds[cache_indices][codes]
        lengths = np.diff(self._bounds)[cache_indices][codes]
        ids = self._ids[arrays.expand_ranges(starts, lengths)]
        return ids, arrays.lengths_to_offsets(lengths)[np.searchsorted(bounds, offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every word.

        The earliest words, which tend to be the most frequent, are never evicted.
        """
        self._words = self._words[:MAX_REMEMBERED_WORDS]
        self._bounds = self._bounds[: len(self._words) + 1]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(cache_indices < 0)
        # A space before a letter is always a boundary, so such words can be encoded as one string.
        joinable = np.asarray(
            pc.match_substring_regex(words.take(missing), "^ [A-Za-z]")
        )
        missing = np.concatenate([missing[joinable], missing[~joinable]])
        cache_indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.take(missing)
        n_joinable = np.count_nonzero(joinable)
        inputs = [
            arrays.flatten_texts(batch)[0].tobytes().decode()
            for batch in _batch_words(new_words[:n_joinable])
        ]
        inputs += [
            batch.cast(pa.string()).to_pylist()
            for batch in _batch_words(new_words[n_joinable:])
        ]
        ids = np.concatenate([self._ids[:0], *map(self._encode, inputs)])
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            arrays.flatten_texts(new_words)[1][1:],
            "right",
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.concatenate([self._ids[: self._bounds[-1]], ids])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + ends])
        return cache_indices

    def _encode(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def broadcast_tokenizer(
    spark: SparkSession, file: str | Path
) -> Callable[[], BatchTokenizer]:
    """Broadcast a vocabulary and return a function that gets the Python worker's tokenizer.

    A worker reuses its copy of a broadcast value across tasks. Storing the tokenizer there means
    it is loaded once per worker and keeps its word cache between tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(file).read_text("utf-8")}
    )

    def get_tokenizer() -> BatchTokenizer:
        if "tokenizer" not in broadcast_state.value:
            broadcast_state.value["tokenizer"] = BatchTokenizer(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["tokenizer"]

    return get_tokenizer


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    ]


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span, regardless of nearby non-ASCII characters."""
    is_visible = (data > 0x20) & (data < 0x7F)
    lowercased = data | np.uint8(0x20)
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & arrays.is_whitespace(data[1:])) | (
        is_letter[:-1] & is_period_or_comma[1:]
    )
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_letter[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if texts cannot be encoded word by word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    supports_word_splitting = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
        and all(re.fullmatch(rb"[^\s.,]+", token) for token in added_tokens.values())
    )
    if not supports_word_splitting:
        return None
    id_to_token = {
        token_id: token for token, token_id in model["vocab"].items()
    } | added_tokens
    lengths = np.zeros(max(id_to_token) + 1, np.int64)
    lengths[list(id_to_token)] = [len(token) for token in id_to_token.values()]
    return lengths
