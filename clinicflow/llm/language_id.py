"""Language identification by Bayesian fusion of text evidence and source metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the input rows by summing text-only posteriors per group.
Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards
the corpus. A large host's prior is therefore dominated by its own rows, while a new host falls back
to a suffix such as ``.de`` or ``.fr``. Estimates are leave-one-out: no row is evidence for itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
    zip_with,
)

from clinicflow.llm.corpus import deduplicate_by_id, exclude_documents
from clinicflow.llm.language_model import LanguageModel, parse_language_code
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, stage

UNDETERMINED = "und"

_URL_LEVELS = ("suffix", "domain", "host")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]+)"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


@dataclass(frozen=True)
class Fusion:
    """Evidence weights and acceptance criteria for language identification.

    ``text_weight`` compensates for each letter appearing in three trigrams. ``smoothing`` is the weight
    of the parent group's prior, in rows. ``languages`` optionally restricts the accepted languages.
    """

    text_weight: float = 1 / 3
    smoothing: float = 10.0
    min_confidence: float = 0.65
    languages: Sequence[str] | None = None


def detect_document_languages(
    docs: DataFrame, model: LanguageModel, fusion: Fusion = Fusion()
) -> DataFrame:
    """Run `fuse_evidence` by ``doc_id``, with ``lang`` as the declared language and ``source`` as the host."""
    evidence = docs.select("doc_id", "text", "lang", "source").toDF(
        "id", "text", "declared", "host"
    )
    return fuse_evidence(evidence, model, fusion).withColumnRenamed("id", "doc_id")


def detect_page_languages(
    pages: DataFrame, model: LanguageModel, fusion: Fusion = Fusion()
) -> DataFrame:
    """Run `fuse_evidence` by ``page_id``, using the visible text, ``<html lang>`` and the ``url`` host."""
    html = col("html").cast("string")
    evidence = pages.select(
        col("page_id").alias("id"),
        regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
        regexp_extract(html, _HTML_LANG_PATTERN, 1).alias("declared"),
        regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host"),
    )
    return fuse_evidence(evidence, model, fusion).withColumnRenamed("id", "page_id")


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, fusion: Fusion = Fusion()
) -> DataFrame:
    """Deduplicate by id and keep the rows that `detect_document_languages` accepts, with all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, detect_document_languages(docs, model, fusion).filter("NOT accepted")
    )


@materialized
def fuse_evidence(
    rows: DataFrame, model: LanguageModel, fusion: Fusion = Fusion()
) -> DataFrame:
    """Map ``id, text, declared, host`` rows to ``id, language, confidence, text_language, accepted``.

    Text that is null, has no letters, or fits no language better than random bytes is labelled
    `UNDETERMINED` and rejected. Predictions below the minimum confidence are also rejected. If the model
    has no languages, any text with letters is accepted. A null declared language or host adds no
    evidence, and ties go to the first language by code. Each input row produces one output row, even
    with a null or duplicate id. Other columns are ignored, empty input produces empty output, and text
    is never truncated.
    """
    scored = stage(_compute_text_posteriors(rows, model, fusion))
    if not model.languages:
        undetermined = lit(UNDETERMINED)
        has_letters = col("letters") > 0
        return _select_predictions(
            scored, undetermined, lit(0.0), undetermined, has_letters
        )

    num_languages = len(model.languages)
    posterior_sum = array(
        *[F.sum(col("belief")[index]) for index in range(num_languages)]
    ).alias("belief")
    group_totals = stage(
        scored.filter("fits").groupBy("declared", *_URL_LEVELS).agg(posterior_sum)
    )
    corpus_totals = lit(
        [value or 0.0 for value in group_totals.agg(posterior_sum).first()[0]]
    )
    joined = scored
    for key in ("declared", *_URL_LEVELS):
        key_totals = stage(
            group_totals.groupBy(key).agg(posterior_sum).toDF(key, f"{key}_mass")
        )
        joined = lookup_join(joined, key_totals, [key], spread_by=["id"], like=scored)

    def leave_one_out(total: Column) -> Column:
        row_posterior = col("belief")
        return zip_with(
            coalesce(total, row_posterior),
            row_posterior,
            lambda a, b: greatest(a - b, lit(0.0)),
        )

    joined = _with_normalised_weights(
        joined,
        "prior",
        transform(leave_one_out(corpus_totals), lambda count: count + 1),
    )
    for level in _URL_LEVELS:
        level_counts = leave_one_out(col(f"{level}_mass"))
        smoothed = zip_with(
            level_counts,
            "prior",
            lambda count, parent_prior: count + fusion.smoothing * parent_prior,
        )
        joined = _with_normalised_weights(joined, "prior", smoothed)
    declared_likelihood = zip_with(
        leave_one_out(col("declared_mass")),
        leave_one_out(corpus_totals),
        lambda count, total: when(isnull("declared"), 1.0).otherwise(
            (count + 1) / (total + num_languages)
        ),
    )
    metadata_weights = zip_with("prior", declared_likelihood, lambda a, b: a * b)
    fused = _with_normalised_weights(
        joined, "posterior", zip_with("belief", metadata_weights, lambda a, b: a * b)
    )

    def predict_language(probability_col: str) -> Column:
        best_position = array_position(
            probability_col, array_max(probability_col)
        ).cast("int")
        code = element_at(lit(list(model.languages)), best_position)
        return when(col("fits"), code).otherwise(UNDETERMINED)

    language = predict_language("posterior")
    confidence = when(col("fits"), F.round(array_max("posterior"), 9)).otherwise(0.0)
    is_allowed = language.isin(*(fusion.languages or model.languages))
    is_accepted = is_allowed & (confidence >= fusion.min_confidence)
    return _select_predictions(
        fused, language, confidence, predict_language("belief"), is_accepted
    )


def _compute_text_posteriors(
    rows: DataFrame, model: LanguageModel, fusion: Fusion
) -> DataFrame:
    """Compute each row's grouping keys and its text-only posterior, ``belief``."""
    host = nullif(lower(col("host").cast("string")), lit(""))
    scored = rows.select(
        "id",
        parse_language_code(col("declared")).alias("declared"),
        when(host.contains("."), substring_index(host, ".", -1)).alias("suffix"),
        substring_index(host, ".", -2).alias("domain"),
        nullif(host, substring_index(host, ".", -2)).alias("host"),
        model.scores(rows.sparkSession, col("text")).alias("scores"),
    ).select("id", "declared", *_URL_LEVELS, "scores.*")
    max_log_odds = array_repeat(array_max("log_odds"), size("log_odds"))
    likelihoods = zip_with(
        "log_odds", max_log_odds, lambda a, b: exp(fusion.text_weight * (a - b))
    )
    flagged = scored.withColumn("fits", array_max("log_odds") > 0)
    return _with_normalised_weights(flagged, "belief", likelihoods).drop("log_odds")


def _with_normalised_weights(
    rows: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add the weights as a column, scaled to sum to 1."""
    total = array_repeat(
        aggregate(output_col, lit(0.0), lambda acc, x: acc + x), size(output_col)
    )
    normalised = zip_with(output_col, total, lambda a, b: a / b)
    return rows.withColumn(output_col, weights).withColumn(output_col, normalised)


def _select_predictions(rows: DataFrame, *columns: Column) -> DataFrame:
    return rows.select("id", *columns).toDF(
        "id", "language", "confidence", "text_language", "accepted"
    )
