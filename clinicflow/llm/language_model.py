"""Per-language text likelihoods, estimated from hashed byte trigram counts over all labelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    lower,
    regexp_extract,
    when,
)

from clinicflow.llm import arrays
from clinicflow.llm.corpus import text_or_empty
from clinicflow.llm.words import SPACE, normalize_texts
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BIN_BITS = 16
_BINS = 1 << _BIN_BITS
_PSEUDO_COUNT = 0.05
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else SPACE for code in range(256)
)
# ISO 639 codes for undetermined, multiple, uncoded and no language.
_SPECIAL_LANGUAGE_CODES = ("und", "mul", "mis", "zxx")


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and trigram bin, relative to random bytes."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def scores(self, spark: SparkSession, text: Column) -> Column:
        """Score the full text, returning a struct of ``letters`` (in bytes) and per-language ``log_odds``."""
        # The broadcast takes 256 KiB per language, regardless of corpus size.
        broadcast_log_odds = spark.sparkContext.broadcast(self.log_odds)

        @arrow_udf("letters long, log_odds array<double>")
        def language_scores(texts: pa.Array) -> pa.Array:
            return _score_texts(texts, broadcast_log_odds.value)

        return language_scores(text_or_empty(text))


def parse_language_code(tag: Column) -> Column:
    """Return the lowercase primary subtag of a tag such as ``en-GB``, or null if it names no language."""
    code = regexp_extract(lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return when(~code.isin("", *_SPECIAL_LANGUAGE_CODES), code)


def train_language_model(docs: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Train on every ``text`` whose label names a language, however rare that language is."""
    labelled = docs.select(
        parse_language_code(col(label_col)).alias("code"), text_or_empty().alias("text")
    )
    # Safe to collect: codes have two or three letters, which bounds their number for any corpus size.
    languages = tuple(
        sorted(
            code for (code,) in labelled.select("code").dropna().distinct().collect()
        )
    )
    counts = np.full((len(languages), _BINS), _PSEUDO_COUNT)
    if languages:
        language_idx = array_position(lit(list(languages)), col("code")) - 1
        trigram_counts = (
            labelled.select(language_idx.alias("language"), "text")
            .filter("language >= 0")
            .mapInArrow(
                partial(_count_trigrams, languages=len(languages)),
                "cell long, count long",
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.flat[trigram_counts["cell"].to_numpy()] += trigram_counts[
            "count"
        ].to_numpy()
    log_odds = np.log(counts / counts.mean(axis=1, keepdims=True))
    return LanguageModel(languages, log_odds.astype(np.float32))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bin of the trigram centred on each letter byte, and the bounds between texts."""
    space = pa.scalar(" ", texts.type)
    empty_separator = pa.scalar("", texts.type)
    data, bounds = arrays.unpack_column(
        pc.binary_join_element_wise(
            space, normalize_texts(texts), space, empty_separator
        )
    )
    data = np.frombuffer(
        data.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8
    ).astype(np.uint32)
    trigram_starts = np.flatnonzero(data[1:-1] != SPACE)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[trigram_starts]
    bins = trigrams * (arrays.GOLDEN_RATIO_64 >> 32) >> (32 - _BIN_BITS)
    return bins.astype(np.intp), np.searchsorted(trigram_starts, bounds)


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * _BINS, np.int64)
    for batch in arrays.slice_batches(batches):
        bins, bounds = _hash_trigrams(batch["text"])
        np.add.at(
            counts,
            np.repeat(batch["language"].to_numpy() * _BINS, np.diff(bounds)) + bins,
            1,
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _score_texts(texts: pa.Array, log_odds: np.ndarray) -> pa.Array:
    letter_counts = np.zeros(len(texts), np.int64)
    scores = np.zeros((len(texts), len(log_odds)))
    row_offset = 0
    for batch in arrays.slice_batches([pa.record_batch({"text": texts})]):
        bins, bounds = _hash_trigrams(batch["text"])
        nonempty_idx = np.flatnonzero(np.diff(bounds))
        letter_counts[row_offset + nonempty_idx] = np.diff(bounds)[nonempty_idx]
        for language_idx, bin_log_odds in enumerate(log_odds):
            scores[row_offset + nonempty_idx, language_idx] = np.add.reduceat(
                bin_log_odds.take(bins), bounds[nonempty_idx]
            )
        row_offset += len(batch)
    score_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(log_odds), scores.ravel()
    )
    return pa.StructArray.from_arrays(
        [pa.array(letter_counts), score_lists], ["letters", "log_odds"]
    )
