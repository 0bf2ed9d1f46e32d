from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tiercast.llm.language_id import (
    declared_language,
    fit_text_model,
    fuse_evidence,
    identify_languages,
)
from tiercast.llm.queries import read_corpus_table, document_languages

LANGUAGES = ("de", "es", "und")
EVIDENCE_SCHEMA = "id string, evidence struct<letters bigint, log_likelihoods array<double>>, host string, declared string"
GERMAN = (99, [0.0, -90.0, -99.0])
SPANISH = (99, [-90.0, 0.0, -99.0])
AMBIGUOUS = (2, [-3.0, -3.0, -20.0])


def test_identifies_language_of_held_out_documents(spark, sample_root):
    docs, pages = (
        read_corpus_table(spark, str(sample_root / "sf0.01"), name)
        for name in ("documents", "pages")
    )
    held_out = docs.where("doc_id % 3 = 0")
    predictions = identify_languages(
        held_out.drop("lang"), pages, fit_text_model(docs.where("doc_id % 3 > 0"))
    )
    labelled_df = predictions.join(held_out, "doc_id")
    accuracy, acceptance_rate = labelled_df.selectExpr(
        "avg(int(language = lang))", "avg(int(accepted))"
    ).first()
    assert accuracy > 0.97 and acceptance_rate > 0.98


def test_page_metadata_determines_language_only_for_ambiguous_text(
    spark, nothing_is_small
):
    known_rows = [("known", GERMAN, f"{name}.berlin.com", None) for name in "ab" * 20]
    known_rows += [("known", SPANISH, f"{name}.madrid.com", None) for name in "ab" * 20]
    cases = {
        "host": (AMBIGUOUS, "a.berlin.com", None, "de", True),
        "domain": (AMBIGUOUS, "new.madrid.com", None, "es", True),
        "suffix": (AMBIGUOUS, "new.example.com.mx", None, "es", True),
        "markup": (AMBIGUOUS, "one.example.org", "de", "de", True),
        "nothing": (AMBIGUOUS, None, "xx", "de", False),
        "clear": (SPANISH, "a.berlin.com", "de", "es", True),
        "balance": (GERMAN, "other.example.net", None, "de", True),
        "foreign": ((50, [-99.0, -99.0, 0.0]), "a.berlin.com", "de", "und", False),
        "no letters": ((0, [0.0, 0.0, 0.0]), "a.berlin.com", "de", "und", False),
    }
    evidence_df = spark.createDataFrame(
        known_rows + [(name, *case[:3]) for name, case in cases.items()],
        EVIDENCE_SCHEMA,
    )
    actual = {
        row.id: row
        for row in fuse_evidence(
            evidence_df.withColumn("votes", lit("mine")), LANGUAGES
        ).collect()
    }
    assert [(actual[name].language, actual[name].accepted) for name in cases] == [
        case[3:] for case in cases.values()
    ]
    confidences = [actual[name].confidence for name in ("nothing", "suffix", "markup")]
    assert confidences == pytest.approx([1 / 2, 10 / 11, 20 / 21])


def test_declared_language_is_parsed_from_html_tag(spark):
    cases = {
        '<!DOCTYPE html><HTML class="a" LANG="de-AT">': "de",
        "<html xml:lang='FR'>": "fr",
        "<html lang=es>": "es",
        '<html data-lang="de"><p lang="de">': None,
        '<html lang="english">': None,
        None: None,
    }
    df = spark.createDataFrame([[html] for html in cases], "html string")
    assert dict(df.select("html", declared_language(df.html)).collect()) == cases


def test_handles_edge_cases_and_unknown_scripts(spark, odd_docs, no_docs):
    model = fit_text_model(odd_docs)
    pages = spark.createDataFrame(
        [(1, "http://a.de/0", "<html lang=de>")] * 2 + [(None, None, None)],
        corpus.PAGES_SCHEMA,
    )
    rows = identify_languages(odd_docs, pages, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in corpus.EDGE_CASE_ROWS
    )
    actual = {row.doc_id: (row.language, row.accepted) for row in rows}
    assert [actual[row[0]] for row in corpus.UNIQUE_ROWS[:3]] == [("und", False)] * 3
    assert all(
        actual[doc_id] == (lang, True)
        for doc_id, _, lang, *_ in corpus.UNIQUE_ROWS[-12:-2]
    )
    unknown_docs = corpus.documents(
        spark, ["Привет, как дела? Это совсем другой язык.", "12345 !!!"]
    )
    assert corpus.collect_row_counts(
        identify_languages(unknown_docs, pages, model), "language", "accepted"
    ) == {("und", False): 2}
    assert (
        identify_languages(no_docs, pages.limit(0), fit_text_model(no_docs)).count()
        == 0
    )


def test_document_inherits_host_and_declared_language_from_page(spark, corpus_dir):
    actual = {
        row.doc_id: (row.host, row.declared)
        for row in document_languages(spark, corpus_dir).collect()
    }
    assert actual == {
        row[0]: ("example.com", "en") if row[0] == 0 else (row[3], None)
        for row in corpus.UNIQUE_ROWS
    }
