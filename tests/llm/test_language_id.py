from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clinicflow.llm import queries
from clinicflow.llm.language_id import (
    Fusion,
    detect_document_languages,
    detect_page_languages,
)
from clinicflow.llm.language_model import train_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, load_sample_rows
from tests.support import create_df, supplied

# Synthetic languages with one shared word, which cannot identify either language on its own.
GERMAN = "zug zwerg"
FRENCH = "eau ombre"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{GERMAN} {EITHER} " * 50, "de-AT"),
        (2, f"{FRENCH} {EITHER} " * 50, "FR"),
    ]
    return train_language_model(documents(spark, [*rows, (3, "unlabelled", "und")]))


@pytest.fixture(scope="module")
def verdicts(harsh_spark, model):
    def build_html(text, declared_lang=None):
        lang_attr = f' lang="{declared_lang}"' if declared_lang else ""
        return f"<html{lang_attr}><script>{GERMAN * 9}</script><!-- {GERMAN} --><p>{text}</p></html>"

    labelled_pages = [("http://www.a.de/", build_html(GERMAN, "de"))] * 200
    labelled_pages += [("http://fr.a.de/", build_html(FRENCH, "fr"))] * 40
    labelled_pages += [("http://b.fr/", build_html(FRENCH, "fr"))] * 160
    test_pages = [
        ("https://new.de/x.fr", build_html(EITHER)),
        ("https://user@NEW.fr:8080", build_html(EITHER)),
        ("https://fr.a.de/", build_html(EITHER)),
        (None, build_html(EITHER, "fr-CA")),
        (None, build_html(EITHER)),
        ("http://c.com/", build_html(FRENCH, "de")),
        ("no address", None),
    ]
    rows = [(i, *row) for i, row in enumerate(test_pages + labelled_pages)]
    return collect_by_id(
        detect_page_languages(
            create_df(harsh_spark, rows, "page_id long, url string, html string"), model
        ),
        "page_id",
    )


def test_domain_suffix_host_and_lang_attribute_each_resolve_ambiguous_text(verdicts):
    assert [verdicts[i].language for i in range(4)] == ["de", "fr", "fr", "fr"]
    assert all(verdicts[i].accepted for i in range(4))


def test_host_prior_is_smoothed_with_domain_and_suffix_priors(verdicts):
    prior = np.array([200 + 2 + 1, 201 + 2 + 1]) / 407
    for other_page_counts in ([200.5, 40.5], [200, 40], [0, 40]):
        prior = (other_page_counts + 10 * prior) / (sum(other_page_counts) + 10)
    assert verdicts[2].confidence == pytest.approx(prior[1], abs=1e-4)


def test_unambiguous_text_overrides_lang_attribute_and_pages_without_evidence_are_rejected(
    verdicts,
):
    assert (verdicts[5].language, verdicts[5].accepted) == ("fr", True)
    assert not verdicts[4].accepted and verdicts[4].confidence < 0.55
    assert (verdicts[6].language, verdicts[6].accepted) == ("und", False)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 34 !!", "de"),
        (2, GERMAN),
        (3, FRENCH),
        (4, f"{GERMAN} " * 200_000),
    ]
    predictions = detect_document_languages(
        documents(spark, rows), model, Fusion(languages=["de"])
    ).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.accepted} == {2, 4}
    assert {row.doc_id for row in predictions if row.language != "und"} == {2, 3, 4}


def test_empty_and_unlabelled_input(spark, model):
    assert detect_document_languages(documents(spark, []), model).count() == 0
    unlabelled_df = documents(spark, [(1, GERMAN), (2, "")])
    predictions = collect_by_id(
        detect_document_languages(unlabelled_df, train_language_model(unlabelled_df))
    )
    assert [(predictions[i].language, predictions[i].accepted) for i in (1, 2)] == [
        ("und", True),
        ("und", False),
    ]


def test_accuracy_on_held_out_documents_without_declared_language(spark):
    docs_df = queries.table(spark, supplied("sf0.01"), "documents")
    test_df = docs_df.filter("doc_id % 2 = 1").withColumn("lang", lit(None))
    predictions = collect_by_id(
        detect_document_languages(
            test_df, train_language_model(docs_df.filter("doc_id % 2 = 0"))
        )
    )
    true_labels = {row[0]: row[2] for row in load_sample_rows("documents")}
    assert (
        np.mean([row.language == true_labels[i] for i, row in predictions.items()])
        >= 0.98
    )


def test_query_covers_all_documents_and_pages(spark):
    predictions = queries.languages(spark, supplied("sf0.001")).collect()
    for id_col, table in (("doc_id", "documents"), ("page_id", "pages")):
        ids = sorted(row[id_col] for row in predictions if row[id_col] is not None)
        assert ids == sorted(row[0] for row in load_sample_rows(table, "sf0.001"))
    assert np.mean([row.accepted for row in predictions]) >= 0.98


def test_model_learns_rarest_of_many_languages(spark):
    lang_codes = [
        f"a{first}{second}"
        for first in "abcdefghij"
        for second in "abcdefghijklmnopqrst"
    ]
    rows = [(i, FRENCH, code) for i, code in enumerate(lang_codes * 2)] + [
        (999, f"{GERMAN} " * 50, "zu")
    ]
    model = train_language_model(documents(spark, rows))
    [scores] = spark.range(1).select(model.scores(spark, lit(GERMAN))).first()
    assert (
        len(model.languages) == 201
        and model.languages[np.argmax(scores.log_odds)] == "zu"
    )
