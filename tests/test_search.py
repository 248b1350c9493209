"""Tests comparing text search with a pure-Python BM25 implementation. Page text is synthetic."""

import math
import random
import re
from itertools import product

import pytest

from tests.support import (
    assert_rows_equal,
    page,
    parquet_writes,
    get_physical_plan,
    table,
)
from wikisift.analytics.search import search_pages, write_search_index

WORDS = ["".join(letters) for letters in product("abcdefé", repeat=3)]
PAGES = {
    f"Page {word}": " ".join(random.Random(word).choices(WORDS[:30], k=n))
    for n, word in enumerate(WORDS[:40])
}


def tokenize(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def brute_force_search(query, k):
    page_tokens = {title: tokenize(f"{title} {body}") for title, body in PAGES.items()}
    mean_length = sum(map(len, page_tokens.values())) / len(page_tokens)
    scores = {}
    for term in set(tokenize(query)):
        term_freqs = {
            title: tokens.count(term)
            for title, tokens in page_tokens.items()
            if term in tokens
        }
        idf = math.log((len(page_tokens) + 1) / (len(term_freqs) + 0.5))
        for title, tf in term_freqs.items():
            tf_weight = (
                2.2 * tf / (tf + 0.3 + 0.9 * len(page_tokens[title]) / mean_length)
            )
            scores[title] = scores.get(title, 0) + idf * tf_weight
    top_titles = sorted(scores, key=lambda title: (-round(scores[title], 6), title))[:k]
    return [
        (query, rank, title, scores[title]) for rank, title in enumerate(top_titles, 1)
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    records = [
        page("Page aaa", text="superseded"),
        *(page(title, text=text) for title, text in PAGES.items()),
    ]
    rows = [
        {"record_id": record_id, "chunk": "a", "xml": xml}
        for record_id, xml in enumerate(records)
    ]
    folder = str(tmp_path_factory.mktemp("index"))
    write_search_index(table(spark, "dump_records", rows), folder)
    return folder


def search(spark, index, texts):
    return search_pages(
        spark.createDataFrame([[text] for text in texts], "text string"), index, k=3
    )


@pytest.mark.parametrize(
    "texts",
    [
        ["AAB_aac aab", "aaé", "aaé", "page", "superseded", "?!", None],
        [" ".join(WORDS), "aab"],
        ["1234"],
    ],
    ids=["few words", "many words", "no words"],
)
def test_top_results_match_reference_bm25(spark, index, texts):
    assert_rows_equal(
        search(spark, index, texts),
        [row for text in set(texts) for row in brute_force_search(text, 3)],
    )


def test_short_query_pushes_term_filter_down_to_parquet(spark, index):
    with parquet_writes() as written_dfs:
        search(spark, index, ["aab aac"])
    assert any("PushedFilters: [In(word" in get_physical_plan(df) for df in written_dfs)
