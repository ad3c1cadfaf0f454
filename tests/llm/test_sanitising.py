"""Tests for PII redaction. All names, addresses, card numbers and phone numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from clinicflow.llm import queries
from clinicflow.llm.sanitising import sanitise, sensitive_spans
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    load_sample_rows,
    normalize_texts_by_id,
)
from tests.support import supplied

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def compute_expected_spans(rows):
    """Return the expected sensitive spans for each document as (kind, start, end) tuples."""
    texts = normalize_texts_by_id(rows)
    spans, terms, cooccurrences = {}, {}, {}
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    for i, text in texts.items():
        spans[i] = [
            (kind, *match.span())
            for kind, pattern in PII_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(kind, match[0])
        ]
        words = [
            (match[0].lower(), *match.span()) for match in re.finditer(r"[^\W_]+", text)
        ]
        terms[i] = [
            w for w in words if not any(a <= w[1] and w[2] <= b for _, a, b in spans[i])
        ]
        cooccurrences[i] = {
            ((kind, text[a:b].lower()), term)
            for kind, a, b in spans[i]
            for term, start, _ in terms[i]
            if a - 60 <= start <= b + 60
        }
        term_doc_freq.update({word for word, _, _ in words})
        entity_doc_freq.update({(kind, text[a:b].lower()) for kind, a, b in spans[i]})
    pairs_by_doc = {
        i: {
            ((kind, text[a:b].lower()), term)
            for kind, a, b in spans[i]
            for term, _, _ in terms[i]
        }
        for i, text in texts.items()
    }
    texts_by_pair = defaultdict(set)
    for i, pairs in pairs_by_doc.items():
        for pair in pairs:
            texts_by_pair[pair].add(texts[i])
    for i, pairs in pairs_by_doc.items():
        cooccurrences[i] |= {pair for pair in pairs if len(texts_by_pair[pair]) > 1}
    pair_doc_freq = Counter(pair for pairs in cooccurrences.values() for pair in pairs)

    def is_disclosure_risk(entity, term):
        information_content = -math.log(entity_doc_freq[entity] / len(texts))
        pmi = (
            math.log(pair_doc_freq[entity, term] / term_doc_freq[term])
            + information_content
        )
        return information_content > 0 and pmi >= 0.9 * information_content

    for i in texts:
        risky_terms = {
            term
            for entity, term in cooccurrences[i]
            if is_disclosure_risk(entity, term)
        }
        spans[i] += [("term", a, b) for term, a, b in terms[i] if term in risky_terms]
    return spans


def collect_sanitised_texts(spark, rows):
    docs_df = documents(spark, rows)
    sanitised_df = sanitise(docs_df, sensitive_spans(docs_df))
    assert sanitised_df.dtypes == docs_df.dtypes
    return {i: row.text for i, row in collect_by_id(sanitised_df).items()}


def test_spans_match_reference_on_random_and_edge_case_texts(harsh_spark):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ (1😀",
        "b@c.d",
        "255.",
        "256.",
        "0007.",
        "1.2.",
        "4111 1111",
        "11111111",
        "+49 30",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(400)]
    rows += [*EDGE_CASE_ROWS, (2000, f"{LONG_TEXT} last@example.org")]
    results = sensitive_spans(documents(harsh_spark, rows)).drop("mark").collect()
    expected = [
        (i, *span)
        for i, spans in compute_expected_spans(rows).items()
        for span in spans
    ]
    assert sorted(results) == sorted(expected)
    assert {row.kind for row in results} == {*PII_PATTERNS, "term"}


def test_generalises_or_redacts_identifying_terms_and_keeps_other_text(spark):
    rows = [(i, "write to the doctor at the marina or call") for i in range(10, 60)]
    rows += [
        (1, "Write to Marzipanella Qwÿx at mq@example.org 😀" + " the" * 400 + " qwÿx"),
        (2, "call +1 (555) 010-9999 or 4111-1111-1111-1111 at 10.0.0.1@example.org"),
        (3, "the Marzipanella"),
        *EDGE_CASE_ROWS,
    ]
    expected = normalize_texts_by_id(rows) | {
        -5: None,
        1: "Write to Marzipanella [REMOVED] at [EMAIL] 😀"
        + " the" * 400
        + " [REMOVED]",
        2: "call [PHONE] or [CARD] at [EMAIL]",
    }
    assert collect_sanitised_texts(spark, rows) == expected
    unique_name_results = collect_sanitised_texts(spark, rows[:52])
    assert unique_name_results[1].startswith("Write to mar* [REMOVED] at [EMAIL]")


def test_redacts_distant_name_that_cooccurs_with_entity_in_distinct_texts(spark):
    body = "thanks for the letter " * 9
    rows = [(i, f"Dear all {body} again") for i in range(10, 30)]
    rows += [
        (1, f"Dear Qwÿx {body} q@example.org"),
        (2, f"Dear Qwÿx {body} again q@example.org"),
    ]
    rows += [(i, f"Dear Zorvath {body} z@example.org") for i in (3, 4)]
    results = collect_sanitised_texts(spark, rows)
    assert results[1] == f"Dear [REMOVED] {body} [EMAIL]"
    assert results[2] == f"Dear [REMOVED] {body} again [EMAIL]"
    assert results[3] == results[4] == f"Dear Zorvath {body} [EMAIL]"


def test_stem_document_frequency_includes_all_matching_terms(spark):
    rows = [(i, f"at mar{i}") for i in range(10, 30)] + [
        (1, "Marzipanella at mq@example.org")
    ]
    assert collect_sanitised_texts(spark, rows)[1] == "mar* at [EMAIL]"


def test_long_runs_and_many_matches_take_linear_time(spark):
    long_runs = f"{'a' * 500_000} {'1' * 500_000} {'1 ' * 100_000}"
    rows = [
        (1, f"{long_runs}x@{'y.' * 100_000}z"),
        (2, "é 10.0.0.1 " * 20_000),
        (3, long_runs),
        (4, "é"),
    ]
    results = collect_sanitised_texts(spark, rows)
    assert results[1] == f"{long_runs}[EMAIL]" and results[2] == "é [IP] " * 20_000


def test_empty_input_and_entity_in_every_row(spark):
    assert collect_sanitised_texts(spark, []) == {}
    assert collect_sanitised_texts(spark, [(1, "Qwÿx a@b.c")]) == {1: "Qwÿx [EMAIL]"}


def test_query_matches_reference_on_sample_data(spark):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    results = collect_by_id(queries.sanitised_documents(spark, supplied("sf0.01")))
    expected = compute_expected_spans(load_sample_rows("documents"))
    assert results.keys() == expected.keys()
    for i, spans in expected.items():
        pii_counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        digest = hashlib.sha256(
            format_spans(spans[: sum(pii_counts)]).encode()
        ).hexdigest()
        assert results[i][:7] == (i, *pii_counts, digest, format_spans(spans))
