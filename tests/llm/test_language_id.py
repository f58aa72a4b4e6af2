"""Language identification tests. Hostnames and the German, English and French words are synthetic."""

import pytest
from pyspark.sql import functions as F

from reelmark.llm import queries
from reelmark.llm.language_id import identify_languages, train_language_model
from reelmark.llm.tables import TextTables
from reelmark.sources.tables import create_small_df
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import collect_tuples

SYLLABLES = {
    "de": "ach ber ung keit zü sch".split(),
    "en": "th ing wh ly ed ou".split(),
    "fr": "eau é que oi ment ç".split(),
}
PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_html_page(language=None, declared_lang=None, n_words=30):
    text = generate_text(n_words, 99, SYLLABLES[language]) if language else "404"
    return f"<html{f' lang={declared_lang!r}' if declared_lang else ''}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(500, 1, syllables))
        for language, syllables in SYLLABLES.items()
    ]
    rows += [("en", None), (None, "zzz")]
    return train_language_model(
        create_small_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def found(at_scale, model):
    cases = {
        "text": ("http://a.example.de/", make_html_page("fr", "en")),
        "declaration": ("http://b.example.com/", make_html_page(None, "FR-ca")),
        "suffix": ("https://user@C.example.at.:80/x", make_html_page()),
        "host": ("http://fr.example.org/", make_html_page()),
        "domain": ("http://new.example.org/", None),
        "frame": (
            None,
            f"<nav>{make_html_page('en', n_words=300)}</nav>{make_html_page('de')}",
        ),
        "long": (
            "no address",
            make_html_page("en", n_words=2_000) + make_html_page("de", n_words=100_000),
        ),
        "unknown": (None, make_html_page(None, "xx")),
        "nothing": (None, None),
    }
    rows = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    rows += [(None, "http://fr.example.org/", make_html_page("fr"))] * 6
    rows += [(None, "http://www.example.org/", make_html_page("fr"))]
    pages = with_clashing_columns(
        create_small_df(at_scale, rows, PAGES_SCHEMA), "host", "language", "vote"
    )
    result = identify_languages(pages, model).collect()
    assert len(result) == len(rows)
    return {list(cases)[row.page_id]: row for row in result if row.page_id is not None}


def test_strongest_available_signal_determines_language(found):
    assert {name: row.language for name, row in found.items()} == {
        "text": "fr",
        "declaration": "fr",
        "suffix": "de",
        "host": "fr",
        "domain": "fr",
        "frame": "de",
        "long": "de",
        "unknown": "en",
        "nothing": "en",
    }
    assert (
        found["suffix"].host == "c.example.at" and found["host"].text_language is None
    )


def test_posteriors_match_hand_computed_values(found):
    # Half of the training rows are English, one French page declares English, and two French hosts
    # share the domain.
    expected = {
        "nothing": 0.5,
        "declaration": 0.25 * 18 / 21 / (0.25 * 18 / 21 + 0.75 * 1 / 20),
        "suffix": 0.7 + 0.3 * 0.25,
        "domain": (2 + 2 * 0.25) / 4,
        "host": (6 + 2 * (1 + 2 * 0.25) / 3) / 8,
    }
    assert {name: found[name].confidence for name in expected} == pytest.approx(
        expected
    )


def test_downweights_unreliable_declared_language(spark, model):
    rows = [(0, "http://a.example.de", make_html_page(None, "en"))]
    rows += [
        (1, f"http://{n}.example.com", make_html_page("de", "en")) for n in range(200)
    ]
    predictions = identify_languages(create_small_df(spark, rows, PAGES_SCHEMA), model)
    assert collect_tuples(predictions.filter("page_id = 0"), "language") == [("de",)]


def test_handles_empty_pages_or_training_data(spark, model):
    assert (
        identify_languages(create_small_df(spark, [], PAGES_SCHEMA), model).collect()
        == []
    )
    untrained = train_language_model(
        create_small_df(spark, [], "lang string, text string")
    )
    predictions = identify_languages(
        create_small_df(spark, [(1, "//a.de", make_html_page("de"))], PAGES_SCHEMA),
        untrained,
    )
    assert collect_tuples(predictions, "language") == [("und",)]


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    docs = TextTables(spark, data_dir).documents
    held_out = docs.filter("doc_id % 3 = 0")
    pages = held_out.select("doc_id", F.lit(None), "text").toDF(
        "page_id", "url", "html"
    )
    predictions = identify_languages(
        pages, train_language_model(docs.filter("doc_id % 3 > 0"))
    )
    labels = set(collect_tuples(held_out, "doc_id", "lang"))
    assert len(
        labels & set(collect_tuples(predictions, "page_id", "language"))
    ) > 0.99 * len(labels)


def test_sample_predictions_match_declared_language(spark, data_dir):
    predictions = queries.page_languages(spark, data_dir).collect()
    assert sum(row.language == row.declared for row in predictions) > 0.99 * len(
        predictions
    )
