"""Information-theoretic sanitisation: redact PII and the terms that could disclose it.

Masking an address is of little use if the name next to it is unique in the corpus. The protected
entities are the values returned by `find_personal_data`. A term's disclosure risk for an entity is

    PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

which is the fraction of the entity's information that the term carries: 0 if they are independent, 1
if the term identifies it. Probabilities are corpus-wide document frequencies. A term co-occurs with
an entity if it appears nearby, or anywhere in the document if several distinct texts contain both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    floor,
    format_string,
    greatest,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    try_divide,
    upper,
    when,
    xxhash64,
)

from clinicflow.llm.corpus import prepare_texts, deduplicate_by_id, text_or_empty
from clinicflow.llm.personal_data import (
    has_personal_data,
    find_regex_spans,
    may_contain_personal_data,
    find_personal_data,
    apply_replacements,
)
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, stage

TERM_KIND = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}++"


@dataclass(frozen=True)
class Disclosure:
    """Disclosure limits for terms within ``reach`` characters of an entity or recurring with it.

    A term that reaches ``threshold`` is generalised to its first ``stem_chars`` characters if all terms
    with that prefix together score below the threshold. Otherwise it is removed.
    """

    threshold: float = 0.9
    reach: int = 60
    stem_chars: int = 3

    def stem(self, term: Column) -> Column:
        stem = concat(substring(term, 1, self.stem_chars), lit("*"))
        return when(length(term) > self.stem_chars, stem)

    def forms(self, term: Column) -> Column:
        """Explode into one row for the term and one for its stem, if it has one."""
        return explode(array_compact(array(term, self.stem(term))))


@materialized
def sensitive_spans(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Return ``doc_id, kind, start, end, mark`` for each span to redact.

    Spans cover all PII and, in a document where a term discloses PII, every occurrence of that term.
    Offsets are in code points with exclusive ends, and ``mark`` is the replacement text. Spans of
    different kinds may overlap.

    Null, empty and PII-free texts have no spans. An entity present in every document carries no
    information to disclose, and the threshold is inclusive. Rows with a null ``doc_id`` are dropped;
    for duplicate ids, the greatest text is used. Other columns are ignored, empty input gives empty
    output, and no text is truncated.
    """
    texts = prepare_texts(docs)
    pii_texts = stage(texts.filter(has_personal_data(col("text"))))
    entities = stage(find_personal_data(pii_texts))
    terms = stage(_extract_terms(pii_texts, entities, rule))
    replacements = _build_term_replacements(
        _find_cooccurrences(terms, entities, pii_texts, rule), entities, texts, rule
    )
    term_spans = terms.join(replacements, ["doc_id", "term"]).withColumn(
        "kind", lit(TERM_KIND)
    )
    entity_spans = entities.withColumn("mark", format_string("[%s]", upper("kind")))
    columns = ["doc_id", "kind", "start", "end", "mark"]
    return entity_spans.select(columns).union(term_spans.select(columns))


def sanitise(docs: DataFrame, spans: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate with `deduplicate_by_id` and redact the `sensitive_spans`, preserving all columns.

    Overlapping spans are merged and replaced with the first span's ``mark``. Null text stays null.
    Each of the ``aggregations`` adds a column computed over the row's spans, or null if it has none.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = col("start") < col("kept_from")
    edit = struct(
        "kept_from",
        greatest("start", "kept_from").alias("start"),
        "end",
        when(overlaps, "").otherwise(col("mark")).alias("mark"),
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    edits = (
        spans.withColumn("kept_from", coalesce(max_prev_end, lit(0)))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(edit)).alias("edits"), *agg_exprs)
    )
    docs = deduplicate_by_id(docs)
    is_candidate = may_contain_personal_data(text_or_empty())
    candidates = docs.filter(is_candidate).select("doc_id", struct("*").alias("row"))
    text = col("row.text").cast("string")
    redacted_text = when(isnull("edits"), text).otherwise(
        apply_replacements(text, col("edits"))
    )
    row = col("row").withField("text", redacted_text)
    redacted_docs = candidates.join(edits, "doc_id", "left").withColumn("row", row)
    # Texts rejected by the prefilter cannot have spans, so they bypass the shuffle.
    clean_docs = docs.filter(~is_candidate)
    return redacted_docs.select("row.*", *aggregations).unionByName(
        clean_docs, allowMissingColumns=True
    )


def _entity_key() -> Column:
    return xxhash64("kind", lower("value")).alias("entity")


def _extract_terms(
    holders: DataFrame, entities: DataFrame, rule: Disclosure
) -> DataFrame:
    """Return ``doc_id, start, end, term`` for terms outside entities, with nearby entities in ``near``."""

    def explode_bins(first: Column, last: Column) -> Column:
        return explode(sequence(floor(first / rule.reach), floor(last / rule.reach)))

    start, end = col("start"), col("end")
    entities_by_bin = (
        entities.withColumn("cell", explode_bins(start - rule.reach, end + rule.reach))
        .groupBy("doc_id", "cell")
        .agg(collect_list(struct("start", "end", _entity_key())).alias("around"))
    )
    terms = (
        find_regex_spans(holders, _TERM_PATTERN)
        .withColumn("cell", floor(start / rule.reach))
        .join(entities_by_bin, ["doc_id", "cell"], "left")
    )
    is_inside_entity = exists(
        "around", lambda e: (e["start"] <= start) & (end <= e["end"])
    )
    nearby_entities = F.filter(
        "around",
        lambda e: start.between(e["start"] - rule.reach, e["end"] + rule.reach),
    )
    return terms.filter(~coalesce(is_inside_entity, lit(False))).select(
        "doc_id",
        "start",
        "end",
        lower("value").alias("term"),
        nearby_entities["entity"].alias("near"),
    )


@materialized
def _find_cooccurrences(
    terms: DataFrame, entities: DataFrame, holders: DataFrame, rule: Disclosure
) -> DataFrame:
    """Return ``doc_id, term, entity, form`` wherever a term or its stem co-occurs with an entity.

    Distant terms must appear with the entity in multiple distinct texts; duplicate texts count once.
    """

    def filter_recurring(df: DataFrame, *keys: str) -> DataFrame:
        is_recurring = (F.min("digest") != F.max("digest")).alias("recurs")
        recurring_keys = stage(
            df.groupBy(*keys).agg(is_recurring).filter("recurs").select(*keys)
        )
        return lookup_join(df, recurring_keys, keys, spread_by=["doc_id"], how="inner")

    form = rule.forms(col("term"))
    nearby_pairs = terms.select(
        "doc_id", "term", explode("near").alias("entity")
    ).withColumn("form", form)
    digests = holders.select("doc_id", xxhash64("text").alias("digest"))
    doc_entities = stage(
        entities.select("doc_id", _entity_key()).distinct().join(digests, "doc_id")
    )
    candidate_pairs = stage(filter_recurring(doc_entities, "entity")).join(
        terms.select("doc_id", "term").distinct(), "doc_id"
    )
    recurring_pairs = filter_recurring(
        stage(candidate_pairs.withColumn("form", form)), "entity", "form"
    )
    return nearby_pairs.union(recurring_pairs.select(nearby_pairs.columns)).distinct()


@materialized
def _build_term_replacements(
    meetings: DataFrame, entities: DataFrame, texts: DataFrame, rule: Disclosure
) -> DataFrame:
    """Return ``doc_id, term, mark`` for each term that discloses a co-occurring entity in that document."""
    term, form = col("term"), col("form")
    disclosing_forms = stage(_find_disclosing_forms(meetings, entities, texts, rule))
    stem = when(bool_and(form == term), rule.stem(term))
    return (
        lookup_join(
            meetings,
            disclosing_forms,
            ["entity", "form"],
            spread_by=["doc_id"],
            how="inner",
        )
        .groupBy("doc_id", "term")
        .agg(bool_or(form == term).alias("discloses"), stem.alias("stem"))
        .filter("discloses")
        .select("doc_id", "term", coalesce("stem", lit("[REMOVED]")).alias("mark"))
    )


def _count_document_frequencies(texts: DataFrame, pattern: str) -> DataFrame:
    """Return each ``form`` captured by the pattern's group and its document frequency, ``with_form``."""
    forms = array_distinct(regexp_extract_all(lower("text"), lit(pattern), 1))
    exploded = texts.select(explode(forms).alias("form"))
    return exploded.groupBy("form").agg(count("*").alias("with_form"))


def _find_disclosing_forms(
    meetings: DataFrame, entities: DataFrame, texts: DataFrame, rule: Disclosure
) -> DataFrame:
    """Return the ``entity, form`` pairs at or above the threshold. A form is a term or a stem."""
    doc_count = count_distinct("doc_id")
    pair_counts = stage(
        meetings.groupBy("entity", "form").agg(doc_count.alias("with_both"))
    )
    entity_counts = entities.groupBy(_entity_key()).agg(doc_count.alias("with_entity"))
    term_counts = _count_document_frequencies(texts, f"({_TERM_PATTERN})")
    stem_counts = _count_document_frequencies(
        texts, f"({_TERM_CHARACTER}{{{rule.stem_chars}}}){_TERM_PATTERN}"
    )
    form_counts = term_counts.union(
        stem_counts.withColumn("form", concat("form", lit("*")))
    )
    pair_stats = lookup_join(
        pair_counts, stage(entity_counts), ["entity"], spread_by=["form"]
    )
    pair_stats = lookup_join(
        pair_stats, stage(form_counts), ["form"], spread_by=["entity"], like=pair_counts
    )
    information_content = -log(try_divide("with_entity", lit(texts.count())))
    pmi = (
        log(col("with_both") / greatest("with_form", "with_both")) + information_content
    )
    is_disclosing = (information_content > 0) & (
        pmi >= rule.threshold * information_content
    )
    return pair_stats.filter(is_disclosing).select("entity", "form")
