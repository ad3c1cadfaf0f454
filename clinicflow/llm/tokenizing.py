"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clinicflow.llm import arrays
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 750_000
_WORDS_PER_CALL = 200
# A rare single-token word. If the input contains that token too, words are encoded individually.
_DELIMITER = "^"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as token ids without special tokens, broadcasting the vocabulary to executors.

    Set ``by_words`` if tokenization never depends on context across whitespace, or across the
    boundary from a letter to a period or comma. This holds for WordPiece and end-of-word-suffix
    tokenizers, but not for byte-level ones. Workers then encode each word once and cache the result,
    which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_words: bool = False):
        # Broadcast one vocabulary file. Workers reuse the value across tasks, so anything they
        # cache in it persists too.
        definition = Path(path).read_text(encoding="utf-8")
        self._in_worker = spark.sparkContext.broadcast(
            {"definition": definition, "known": {}}
        )
        self._by_words = by_words

    def _tokenizer(self) -> Tokenizer:
        worker_state = self._in_worker.value
        if "tokenizer" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
            worker_state["tokenizer"].no_truncation()
            worker_state["tokenizer"].no_padding()
        return worker_state["tokenizer"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds between texts."""
        if not self._by_words:
            return arrays.unpack_column(
                pa.array(self._ids(texts.to_pylist()), pa.binary()), ID_TYPE
            )
        words, bounds = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._recalled(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_bounds = arrays.unpack_column(
            ids_per_word.take(dict_encoded.indices), ID_TYPE
        )
        return ids, word_bounds[bounds]

    def _recalled(self, words: list[str]) -> pa.Array:
        cache = self._in_worker.value["known"]
        ids = list(map(cache.get, words))
        cache_misses = [
            index for index, token_ids in enumerate(ids) if token_ids is None
        ]
        new_words = [words[index] for index in cache_misses]
        new_ids = [
            token_ids
            for start in range(0, len(new_words), _WORDS_PER_CALL)
            for token_ids in self._word_ids(new_words[start : start + _WORDS_PER_CALL])
        ]
        for index, token_ids in zip(cache_misses, new_ids):
            ids[index] = token_ids
        # Frequent words appear early, so the cache needs no eviction once it is full.
        cache.update(islice(zip(new_words, new_ids), _WORD_CACHE_SIZE - len(cache)))
        return pa.array(ids, pa.large_binary())

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Encode the words as one delimited string to avoid a tokenizer call per word."""
        delimiter, joined = self._ids(
            [_DELIMITER, f" {_DELIMITER} ".join([*words, ""])]
        )
        parts = joined.split(delimiter)[:-1] if delimiter else []
        is_valid_split = len(parts) == len(words) and not any(
            len(p) % ID_TYPE.itemsize for p in parts
        )
        return (
            parts
            if is_valid_split and len(delimiter) == ID_TYPE.itemsize
            else self._ids(words)
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer().encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the ``by_words`` boundaries and return the words and the bounds between texts."""
    data, text_bounds = arrays.unpack_column(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[:-1] & ~is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = pc.ascii_rtrim(
        arrays.pack_column(data, word_bounds).view(pa.string()), " \n"
    )
    return words, np.searchsorted(word_bounds, text_bounds)
