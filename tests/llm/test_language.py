"""Tests for web page language identification. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tabmill.llm.language import (
    TrigramModel,
    parse_host_levels,
    declared_language,
    identify_languages,
)
from tabmill.llm.queries import page_languages
from tabmill.sources.tables import read_table, create_small_df
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_rows, evaluate_expression

PAGE_SCHEMA = "page_id bigint, url string, html string"
LABELLED_TEXT_SCHEMA = "text string, lang string"
ENGLISH = "the weather was fine and they walked through the woods with their children "
GERMAN = "das wetter war schön und sie gingen mit ihren kindern durch den wald "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        (None, "de"),
        ("x", None),
        ("x", "not a tag"),
    ]
    return TrigramModel.fit(create_small_df(spark, rows, LABELLED_TEXT_SCHEMA))


def make_html_page(text, lang=None):
    return f"<html{f' lang={lang}' if lang else ''}><p>{text}</p></html>"


def detect_languages(table, model, context_pages, target_pages):
    rows = [(-1, url, html) for url, html in context_pages] + [
        (i, *row) for i, row in enumerate(target_pages)
    ]
    predictions = collect_by_id(
        identify_languages(table(PAGE_SCHEMA, rows), model), "page_id"
    )
    return [predictions[page_id] for page_id in range(len(target_pages))]


def test_parses_host_levels_and_declared_language(spark):
    urls = [
        "https://Ann@News.Example.co.uk.:80/a.de",
        "http://example.de",
        "//localhost",
    ]
    urls += ["?", None]
    levels = F.array(*parse_host_levels(F.col("value")).values())
    assert evaluate_expression(spark, levels, urls) == [
        ["uk", "example.co.uk", "news.example.co.uk"],
        ["de", "example.de", "example.de"],
        ["localhost"] * 3,
        [""] * 3,
        [""] * 3,
    ]
    pages = [
        "<HTML id=a LANG='pt-BR'>",
        '<meta content="de" http-equiv="Content-Language">',
    ]
    pages += ['<html><p lang="fr">', '<html lang="english">', None]
    assert evaluate_expression(spark, declared_language(F.col("value")), pages) == [
        "pt",
        "de",
        "",
        "",
        "",
    ]


def test_identifies_language_of_held_out_documents_from_text(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    pages = docs.where("doc_id % 2 = 1").selectExpr(
        "lang AS page_id", "'' AS url", "text AS html"
    )
    predictions = identify_languages(
        pages, TrigramModel.fit(docs.where("doc_id % 2 = 0"))
    )
    assert predictions.selectExpr("avg(int(language = page_id))").first()[0] > 0.98


def test_sample_predictions_match_declared_language(spark, data_dir):
    predictions = page_languages(spark, data_dir)
    assert predictions.count() == read_table(spark, data_dir, "pages").count()
    match_rate_exprs = (
        f"avg(int({name} = declared_language))"
        for name in ("language", "text_language")
    )
    assert min(predictions.selectExpr(*match_rate_exprs).first()) > 0.9


def test_page_without_text_falls_back_to_most_specific_host_level(table, model):
    context_pages = [
        (f"http://site{i}.example", make_html_page(ENGLISH)) for i in range(90)
    ]
    context_pages += [("http://www.example.de", make_html_page(GERMAN))] * 30
    context_pages += [("http://en.example.de", make_html_page(ENGLISH))] * 15
    urls = [
        "http://en.example.de",
        "http://new.example.de",
        "http://other.de",
        "http://a.test",
    ]
    predictions = detect_languages(
        table, model, context_pages, [(url, make_html_page("2024")) for url in urls]
    )
    assert [row.language for row in predictions] == ["en", "de", "de", "en"]
    assert {row.text_language for row in predictions} == {None}


def test_posterior_is_proportional_to_prior_times_likelihood(table, model):
    context_pages = [("http://a.test", make_html_page(GERMAN * 5, "de"))] * 2
    (row,) = detect_languages(
        table, model, context_pages, [("http://a.test", make_html_page("", "en"))]
    )
    prior = 3 / 4
    for _ in range(3):
        prior = (2 + 10 * prior) / 12
    german_score = prior * 1 / 12
    english_score = (1 - prior) * 9 / 10
    assert (row.language, row.host_language) == ("en", "de")
    assert row.confidence == pytest.approx(
        english_score / (german_score + english_score)
    )


def test_text_outweighs_markup_and_scripts_are_ignored(table, model):
    html = make_html_page(
        f"{GERMAN}<script>'</p>{ENGLISH * 9}'</script><!-- {ENGLISH * 9} -->", "en"
    )
    context_pages = [("http://a.test", make_html_page(ENGLISH, "en"))] * 20
    (row,) = detect_languages(table, model, context_pages, [("http://a.test", html)])
    assert (row.language, row.declared_language, row.host_language) == (
        "de",
        "en",
        "en",
    )


def test_handles_edge_case_rows(table, model, join_strategy):
    rows = [
        (None, None, make_html_page(GERMAN * 20_000)),
        *[(1, "http://a.test", "<" * 9999 + ENGLISH)] * 2,
    ]
    predictions = identify_languages(
        with_conflicting_columns(table(PAGE_SCHEMA, rows)), model
    )
    assert_rows(
        predictions.select("page_id", "language"), [(None, "de"), (1, "en"), (1, "en")]
    )


def test_handles_blank_page_untrained_model_and_empty_input(table, model):
    blank_pages = table(PAGE_SCHEMA, [(1, None, None)])
    assert_rows(
        identify_languages(blank_pages, model), [(1, "de", 0.5, None, None, "de")]
    )
    untrained_model = TrigramModel.fit(table(LABELLED_TEXT_SCHEMA, []))
    assert identify_languages(blank_pages, untrained_model).first().language == "und"
    assert identify_languages(table(PAGE_SCHEMA, []), model).isEmpty()
