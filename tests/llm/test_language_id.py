"""Tests for language identification. All URLs and pages are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.jobs import read_corpus_table, text_languages
from tallyloom.llm.language_id import fit_text_model, identify_languages
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_pandas, load

PAGES_SCHEMA = "url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for seed in range(10)
        for lang in ("de", "en")
    ]
    return fit_text_model(
        documents(spark, [*rows, (None, "en"), ("x", None)], "text string, lang string")
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl_rows = [
        (f"http://de.shop.test/{i}", generate_text(i, 40, "de"), "de")
        for i in range(12)
    ]
    crawl_rows += [
        (f"http://site{i}.test/", generate_text(i, 40), "en") for i in range(40)
    ]
    cases = [
        (
            "http://de.shop.test/wrong-tag",
            f'<html lang="de"><nav>{generate_text(0, 900, "de")}</nav>{generate_text(1, 60)}',
            "en",
        ),
        ("http://me@DE.shop.test:80/by-host", "<p>123</p>", "de"),
        ("http://new.shop.test/by-domain", None, "de"),
        ("http://new.test/by-crawl", "", "en"),
        ("http://new.at/by-suffix", "", "de"),
        ("http://other.test/by-tag", "<HTML class=a LANG=de-AT>", "de"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        (None, None, "en"),
        ("http://long.test/", "<script>" + generate_text(2, 50_000, "de"), "en"),
        *[("http://flood.test/", generate_text(3, 40, "de"), "de")] * 200,
    ]
    pages_df = add_conflicting_columns(
        documents(spark, [*crawl_rows, *cases], f"{PAGES_SCHEMA}, truth string"),
        "language",
        "host",
    )
    result_df = identify_languages(pages_df, model, suffix_accuracy=0.9)
    actual = result_df.collect()
    assert len(actual) == len(crawl_rows) + len(cases)
    assert [row.url for row in actual if row.language != row.truth] == []
    assert_conflicting_columns_preserved(result_df, actual)


def test_single_page_confidence_comes_from_its_only_signal(spark, model):
    result_df = identify_languages(
        documents(spark, [("http://a.test/", "<html lang=en>")], PAGES_SCHEMA), model
    )
    assert_rows_equal(
        result_df.select("language", "confidence", "text_language"), [("en", 0.9, None)]
    )


def test_empty_model_returns_null_predictions(spark):
    empty_model = fit_text_model(
        documents(spark, [("x", None)], "text string, lang string")
    )
    assert_rows_equal(
        identify_languages(documents(spark, [("u", "x")], PAGES_SCHEMA), empty_model),
        [("u", "x", None, None, None)],
    )


def test_identifies_held_out_documents_from_text(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    pages_df = docs_df.where("doc_id % 2 = 1").select(
        "lang", F.lit("").alias("url"), F.col("text").alias("html")
    )
    result_pdf = to_sorted_pandas(
        identify_languages(pages_df, fit_text_model(docs_df.where("doc_id % 2 = 0"))),
        "lang",
    )
    assert (result_pdf.language == result_pdf.lang).mean() > 0.97


def test_job_matches_declared_languages(spark, sample_dir):
    declared_languages = [
        re.search('lang="(..)"', html)[1]
        for html in load(sample_dir, "pages").sort_values("page_id").html
    ]
    result_pdf = to_sorted_pandas(
        text_languages(spark, sample_dir), "page_id", "doc_id"
    )
    assert (
        result_pdf.dropna(subset="page_id").language == declared_languages
    ).mean() > 0.95
    labels = load(sample_dir, "documents").sort_values("doc_id").lang
    assert (result_pdf.dropna(subset="doc_id").language == list(labels)).mean() > 0.97
