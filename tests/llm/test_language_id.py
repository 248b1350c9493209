import random

import pyarrow as pa
import pytest

from tests.llm.support import SYLLABLES, collect_by_doc_id, create_documents_df, prose
from wikisift.llm import queries
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.language_id import train_language_filters, with_language


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").coalesce(3)


def extract_ngrams(text):
    padded = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    return [
        padded[start : start + order]
        for order in (2, 3, 4)
        for start in range(len(padded) - order + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, small_wiki):
    docs = read_corpus_table(spark, small_wiki, "documents")
    result = (
        queries.document_languages(spark, small_wiki).join(docs, "doc_id").toPandas()
    )
    assert len(result) == docs.count() and not result.rejected.any()
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.99


def test_score_is_ngram_coverage_of_best_matching_language(spark, monkeypatch):
    monkeypatch.setattr("wikisift.llm.language_id._POSITIONS_AT_ONCE", 17)
    rows = [(prose(0, 40, lang), lang) for lang in SYLLABLES] + [
        ("only here", None),
        (None, "aa"),
    ]
    filters = train_language_filters(create_labelled_df(spark, rows), min_ratio=0)
    texts = [prose(n, 5, lang).title() for lang in SYLLABLES for n in range(5)] + [
        "only here"
    ]
    for text, language, score in zip(texts, *filters.identify(pa.array(texts))):
        coverage = {
            lang: sum(
                map(extract_ngrams(training_text).__contains__, extract_ngrams(text))
            )
            / len(extract_ngrams(text))
            for training_text, lang in rows[:4]
        }
        assert (
            score
            == pytest.approx(max(coverage.values()), abs=1e-4)
            == coverage[language.as_py()]
        )


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(0)

    def generate_random_letters(count):
        return "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=count))

    rows = [(generate_random_letters(4000), "full"), (prose(1, 12), "sparse")]
    filters = train_language_filters(create_labelled_df(spark, rows), cell_bits=13)
    assert filters.false_positive_rates[0] > 0.65
    languages, scores = filters.identify(
        pa.array([prose(2, 2000), prose(3, 2000, "dd")])
    )
    assert (
        languages[0].as_py() == "sparse" and scores[0] < filters.false_positive_rates[0]
    )
    assert scores[1] < 0.2


def test_supports_more_than_eight_languages(spark):
    text_by_lang = {
        f"l{n:02d}": "".join(chr(0x4E00 + 10 * n + offset) for offset in range(10))
        for n in range(19)
    }
    filters = train_language_filters(
        create_labelled_df(spark, [(text, lang) for lang, text in text_by_lang.items()])
    )
    assert filters.identify(pa.array(list(text_by_lang.values())))[
        0
    ].to_pylist() == list(text_by_lang)


def test_rejects_letterless_and_unknown_language_texts_and_breaks_ties_alphabetically(
    spark,
):
    filters = train_language_filters(
        create_labelled_df(spark, [(prose(1, 500), "zz"), (prose(1, 500), "aa")])
    )
    result = collect_by_doc_id(
        with_language(
            create_documents_df(spark, [None, "", "12 ?́", "漢字かな", prose(2, 50)]),
            filters,
        )
    )
    predictions = [(result[n].lang_pred, result[n].rejected) for n in range(5)]
    assert predictions == [("und", True)] * 3 + [("aa", True), ("aa", False)]
    assert [result[n].score for n in range(4)] == [0] * 4


def test_rejects_only_letterless_texts_when_trained_without_labels(spark):
    filters = train_language_filters(create_labelled_df(spark, [("some words", None)]))
    result = collect_by_doc_id(
        with_language(create_documents_df(spark, ["some words", "123"]), filters)
    )
    assert [result[n][2:] for n in range(2)] == [("und", 0, False), ("und", 0, True)]
