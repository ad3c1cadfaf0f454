"""Split batches of texts into words and word shingles, represented as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicflow.llm import arrays
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = ord(" ")
_BYTES = [bytes([code]) for code in range(256)]
# Byte translation tables that map word separators to spaces. The first also lowercases A-Z.
_WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_SYMBOL_SPLIT_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """All words of a batch in order. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    return _split_words(texts, _WHITESPACE_SPLIT_TABLE)


def find_whitespace_word_offsets(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``bounds``, ``byte_starts`` and ``byte_ends`` of `spaced_words` without hashing."""
    return _places(texts, _WHITESPACE_SPLIT_TABLE)[1:]


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits, dropping punctuation."""
    return _split_words(normalize_texts(texts), _SYMBOL_SPLIT_TABLE)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII symbol with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
    )


def _split_words(texts: pa.Array, translation: bytes) -> Words:
    data, bounds, starts, ends = _places(texts, translation)
    return Words(_hash_words(data, starts, ends), bounds, starts, ends)


def _places(texts: pa.Array, translation: bytes) -> tuple[np.ndarray, ...]:
    """Return the translated bytes, text bounds as word indices, and word start and end offsets."""
    data, text_bounds = arrays.unpack_column(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return data, np.searchsorted(starts, text_bounds), starts, ends


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunk hashes, each seeded with the remaining length."""
    uint64_view = arrays.sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return arrays.mix64(chunks + remaining.view(np.uint64) * arrays.GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    offsets = 8 * arrays.concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes over `spaced_words`, and the text bounds.

    A text with fewer than ``size`` words produces a single shingle, or none if it has no words.
    """
    words = spaced_words(texts)
    lengths = np.diff(words.bounds)
    # Zero-pad short texts to the length of one shingle.
    padded_bounds = arrays.lengths_to_bounds(np.maximum(lengths, size))
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_bounds[:-1], lengths)] = words.hashes
    counts = np.where(lengths > 0, np.diff(padded_bounds) - size + 1, 0)
    shingles = arrays.ngram_hashes(padded_hashes, size)[
        arrays.concat_ranges(padded_bounds[:-1], counts)
    ]
    bounds = arrays.lengths_to_bounds(counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    distinct_idx = arrays.find_run_bounds(
        shingles, arrays.bounds_to_row_indices(bounds)
    )[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)
