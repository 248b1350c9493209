import random
import re
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import assert_rows_equal, get_physical_plan
from wikisift.llm import queries
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.licence_templates import DEFAULT_TEMPLATES, Template
from wikisift.llm.licences import with_licences


def bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def iter_candidate_passages(text_bigrams, vocabulary, start_bigrams):
    markers = "".join(
        "o" if bigram in start_bigrams else "k" if bigram in vocabulary else "-"
        for bigram in text_bigrams
    )
    for pattern in ("o[ok]*", "o(?:-{0,4}[ok])*"):
        yield from (
            text_bigrams[match.start() : match.end()]
            for match in re.finditer(pattern, markers)
        )


def brute_force_licence_matches(rows, templates, threshold):
    """Yield expected matches by comparing every passage with every template, without pruning."""
    template_bigrams = [
        (set(bigrams(template.text)), template.licence) for template in templates
    ]
    vocabulary = set().union(*(pairs for pairs, _ in template_bigrams))
    start_bigrams = {bigrams(template.text)[0] for template in templates}
    for doc_id, text in rows:
        text = text or ""
        segments = map(
            bigrams, {text, *text.split("\n"), *re.split(r"\n[^\w\n]*\n", text)}
        )
        passages = map(
            set,
            filter(
                None,
                [
                    *segments,
                    *iter_candidate_passages(bigrams(text), vocabulary, start_bigrams),
                ],
            ),
        )
        best_per_passage = [
            min(
                (-2 * len(a & b) / (len(a) + len(b)), licence)
                for b, licence in template_bigrams
            )
            for a in passages
        ]
        matches = sorted(match for match in best_per_passage if -match[0] >= threshold)
        top_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        yield doc_id, *top_match, sorted({licence for _, licence in matches})


def test_query_matches_brute_force_without_python_udfs_or_shuffles(spark, tiny_wiki):
    rows = (
        read_corpus_table(spark, tiny_wiki, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.document_licences(spark, tiny_wiki)
    expected = list(brute_force_licence_matches(rows, DEFAULT_TEMPLATES, 0.8))
    assert not re.search("Python|Arrow|Pandas|Exchange|Join", get_physical_plan(result))
    assert any(row[1] for row in expected)
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_matches_for_perturbed_templates(spark, threshold):
    rng = random.Random(1)

    def perturb(template):
        words = [
            word if rng.random() > 0.04 else "other" for word in template.text.split()
        ]
        return " ".join(words[rng.randint(0, 2) :] + ["more"] * rng.randint(0, 2))

    texts = [
        rng.choice(["\n", "\n\n"]).join(map(perturb, rng.sample(DEFAULT_TEMPLATES, 2)))
        for _ in range(100)
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate(texts + list(map(perturb, DEFAULT_TEMPLATES)), 100)
    )
    result = with_licences(create_documents_df(spark, rows), threshold=threshold).drop(
        "text"
    )
    assert_rows_equal(
        result, brute_force_licence_matches(rows, DEFAULT_TEMPLATES, threshold)
    )


def test_detects_each_template_in_embedded_comment(spark):
    # The copyright holder is fictional.
    def embed_as_comment(text):
        comment = "".join(
            f" * {line}\r\n"
            for line in ["Copyright (c) 2024 Example Corp", *text.upper().split("\n")]
        )
        return f"{prose(1, 60)}\r\n/*\r\n{comment} */\r\n{prose(2, 60)}"

    result = collect_by_doc_id(
        with_licences(
            create_documents_df(
                spark,
                [embed_as_comment(template.text) for template in DEFAULT_TEMPLATES],
            )
        )
    )
    actual = [
        (result[n].licence, result[n].dice) for n in range(len(DEFAULT_TEMPLATES))
    ]
    assert actual == [(template.licence, 1) for template in DEFAULT_TEMPLATES]


@pytest.mark.parametrize("separator", [" ", "\n"])
def test_detects_each_template_without_surrounding_blank_lines(spark, separator):
    texts = [
        separator.join([prose(1, 300), template.text, prose(2, 300)])
        for template in DEFAULT_TEMPLATES
    ]
    result = collect_by_doc_id(with_licences(create_documents_df(spark, texts)))
    actual = [(result[n].licence, result[n].dice) for n in range(len(texts))]
    assert actual == [(template.licence, 1) for template in DEFAULT_TEMPLATES]


def test_detects_inline_notices_but_ignores_licence_name_mentions(spark):
    filler = prose(1, 40).replace("\n", " ")
    snippets = [
        "All rights reserved. Released under the MIT License.",
        "This is free and quite unencumbered software released into the public domain.",
        "The GNU General Public License, version 3, came out in 2007.",
    ]
    result = with_licences(
        create_documents_df(
            spark, [f"{filler} {snippet} {filler}" for snippet in snippets]
        )
    )
    expected = [
        (0, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (1, ["Unlicense"]),
        (2, []),
    ]
    assert_rows_equal(result.select("doc_id", "licences"), expected)


def test_detects_notice_at_end_of_long_line_with_many_template_bigrams(spark):
    text = (
        " ".join(f"some of the word{n} went by" for n in range(100_000))
        + " released under the MIT License"
    )
    assert_rows_equal(
        with_licences(create_documents_df(spark, [text])).select("licences", "dice"),
        [(["MIT"], 1.0)],
    )


def test_custom_templates_with_ties_and_multiple_licences(spark):
    templates = [
        Template("B", "free to use"),
        Template("A", "Free, to use!"),
        Template("C", "no use at all"),
    ]
    docs = create_documents_df(spark, ["free to use\nno use at all here", "free", None])
    expected = [(0, "A", 1.0, ["A", "C"]), (1, None, None, []), (2, None, None, [])]
    assert_rows_equal(
        with_licences(docs, [*templates, Template("D", "free")]).drop("text"), expected
    )
    assert with_licences(docs, []).where("licence IS NOT NULL").isEmpty()
