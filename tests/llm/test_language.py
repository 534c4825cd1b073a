from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reeltrail.llm import language
from reeltrail.llm.queries import document_languages, page_languages, read_table
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import collect_by_id, documents, make_edge_case_documents, prose

# Two synthetic languages that have only `SHARED_WORDS` in common.
LANGUAGE_ALPHABETS = {"de": "ukzwpg", "fr": "eqjvyx"}
SHARED_WORDS = "taxi hotel"


def make_language_text(lang: str, seed: int) -> str:
    return f"{prose(seed, 60, LANGUAGE_ALPHABETS[lang])} {SHARED_WORDS}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (2 * n + m, make_language_text(lang, n), lang)
        for n in range(30)
        for m, lang in enumerate(LANGUAGE_ALPHABETS)
    ]
    return language.train_language_model(
        df_from_tuples(spark, "doc_id long, text string, lang string", rows)
    )


def test_url_and_markup_hints_resolve_ambiguous_text(spark, model):
    rows = [
        ("http://de.site.org/", f"<p>{make_language_text('de', n)}")
        for n in range(100, 112)
    ] + [
        ("http://x.other.co.nz/", f"<p>{make_language_text('fr', n)}")
        for n in range(100, 112)
    ]
    cases = {
        ("http://de.site.org:80/", SHARED_WORDS): "de",
        ("http://x.other.co.nz/", SHARED_WORDS): "fr",
        ("http://new.site.org/", SHARED_WORDS): "de",
        ("http://new.other.co.nz/", SHARED_WORDS): "fr",
        ("http://a.de/", SHARED_WORDS): "de",
        ("http://a.fr/", SHARED_WORDS): "fr",
        ("http://b.com/", f"<html xml:lang='DE-at'>{SHARED_WORDS}"): "de",
        (
            None,
            f'<meta http-equiv="Content-Language" content="fr">{SHARED_WORDS}',
        ): "fr",
        (
            "http://de.site.org/",
            f'<html lang="de"><script>{make_language_text("de", 1) * 3}</script>{make_language_text("fr", 1)}',
        ): "fr",
        ("http://a.de/", None): "und",
    }
    pages_df = df_from_tuples(
        spark,
        "page_id long, url string, html string",
        [(n, *row) for n, row in enumerate([*cases, *rows])],
    )
    predictions = collect_by_id(
        language.identify_page_languages(pages_df, model), "page_id"
    )
    assert [predictions[n].language for n in range(len(cases))] == list(cases.values())
    assert 0.5 < predictions[2].confidence < predictions[0].confidence < 1


def test_confidence_matches_reference_posterior(spark, model):
    hosts = ["a.site.de", "a.site.de", "b.site.de", "site.fr", "source", "source", None]
    texts = ["taxi", "hotel u", "taxi e", "hotel", "taxi hotel"]
    rows = [
        (n, texts[n % 5], hosts[n % 7], [None, "de", "fr"][n % 3]) for n in range(40)
    ]
    docs = df_from_tuples(
        spark, "doc_id long, text string, host string, lang string", rows
    )
    predictions = collect_by_id(
        language.identify_languages(docs, model, host="host", declared="lang")
    )

    def normalize(weights):
        return weights / weights.sum()

    trigrams = (language._hash_trigrams(pa.array([f" {row[1]} "]))[0] for row in rows)
    likelihoods = [
        normalize(np.exp(model.log_likelihoods[:, hashes].sum(1, dtype=float)))
        for hashes in trigrams
    ]
    metadata = [
        dict(
            id=n,
            host=host,
            domain=host and host[-7:],
            suffix=host and host[-2:],
            tag=tag,
        )
        for n, _, host, tag in rows
    ]
    for doc, likelihood in zip(metadata, likelihoods):
        group_totals = {
            key: sum(
                probs
                for probs, other in zip(likelihoods, metadata)
                if other[key] == doc[key]
            )
            for key in doc
        }
        prior = normalize(1 + sum(likelihoods))
        if doc["host"]:
            prior = normalize(
                group_totals["domain"] - group_totals["host"] + 10 * prior
            )
            prior = normalize(group_totals["host"] - group_totals["id"] + 10 * prior)
        for hint in ("suffix", "tag"):
            if doc[hint] in LANGUAGE_ALPHABETS:
                lang_index = model.languages.index(doc[hint])
                agreement = group_totals[hint][lang_index]
                prior[lang_index] *= max(
                    2 * (4 + agreement) / (1 + group_totals[hint].sum() - agreement), 1
                )
        posterior, row = normalize(prior * likelihood), predictions[doc["id"]]
        assert row.language == model.languages[posterior.argmax()]
        assert row.confidence == pytest.approx(posterior.max(), abs=1e-5)


def test_breaks_ties_by_language_order_and_validates_language_count(spark):
    rows = [(1, SHARED_WORDS, "fr"), (2, SHARED_WORDS, "de")]
    docs = df_from_tuples(spark, "doc_id long, text string, lang string", rows)
    assert_rows_equal(
        language.identify_languages(docs, language.train_language_model(docs)).select(
            "language"
        ),
        [("de",)] * 2,
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.train_language_model(docs, max_languages=1)
    with pytest.raises(ValueError, match="knows no language"):
        language.filter_by_language(docs, language.train_language_model(docs.limit(0)))


def test_most_document_languages_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents")
    predictions_df = document_languages(spark, data_dir).join(docs, "doc_id")
    assert predictions_df.filter("language = lang").count() >= 198


def test_rejects_unwanted_unknown_and_low_confidence_languages(spark, model):
    texts = [
        make_language_text("de", 200),
        make_language_text("fr", 200),
        "совсем другой язык " * 9,
        "12 + 34",
        SHARED_WORDS,
    ]
    predictions_df = language.identify_languages(
        documents(spark, texts), model, wanted=["de"], min_confidence=0.9
    )
    rows = [
        prediction for _, prediction in sorted(collect_by_id(predictions_df).items())
    ]
    assert [row.language for row in rows[:4]] == ["de", "fr", "und", "und"]
    assert [row.accepted for row in rows] == [True, False, False, False, False]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = language.train_language_model(docs)
    filtered_df = language.filter_by_language(
        docs, model, host="source", declared="lang"
    )
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (1,), (5,), (6,), (None,)])
    assert language.identify_languages(docs.limit(0), model).isEmpty()
    untrained_df = language.identify_languages(
        docs, language.train_language_model(docs.limit(0))
    )
    assert_rows_equal(untrained_df.select("language", "accepted"), [("und", False)] * 8)


def test_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = docs.filter("doc_id % 2 = 1")
    predictions = collect_by_id(
        language.identify_languages(
            held_out_df,
            language.train_language_model(docs.filter("doc_id % 2 = 0")),
            host="source",
        )
    )
    labels = collect_by_id(held_out_df.drop("text"))
    assert sum(predictions[n].language == labels[n].lang for n in labels) >= 0.99 * len(
        labels
    )
    assert all(row.accepted for row in predictions.values())


def test_most_page_languages_match_html_lang_attribute(spark, sample_dir):
    predictions = collect_by_id(page_languages(spark, sample_dir), "page_id")
    pages = collect_by_id(read_table(spark, sample_dir, "pages"), "page_id")
    assert sum(
        f'lang="{predictions[n].language}"' in pages[n].html for n in pages
    ) >= 0.9 * len(pages)
