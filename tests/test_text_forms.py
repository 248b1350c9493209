"""Tests comparing URL encoding and text formatting with Python's, plus file round-trip tests."""

import random
from pathlib import Path
from urllib.parse import quote, quote_plus

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_wiki import TITLES
from tests.support import assert_rows_equal
from wikisift.functions.rendering import (
    parse_label_score,
    format_label,
    parse_label_topic,
    format_list,
)
from wikisift.functions.urls import encode_path_segment, encode_query_value
from wikisift.sources.title_lists import read_title_list, write_title_list
from wikisift.sources.topic_csv import read_topic_csv, write_topic_csv

spark_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@spark_test_settings
@given(st.lists(st.text(), min_size=30))
def test_titles_are_percent_encoded(spark, titles):
    titles = [*titles, *TITLES, "".join(map(chr, range(128))), "%7E%2A"]
    df = spark.createDataFrame([[title] for title in titles], "title string")
    encoded_df = df.select(encode_path_segment("title"), encode_query_value("title"))
    assert_rows_equal(
        encoded_df, [(quote(title, safe=""), quote_plus(title)) for title in titles]
    )


@spark_test_settings
@given(st.lists(st.none() | st.lists(st.text("ab é'\"\\,[]")), min_size=30))
def test_format_list_matches_python_str(spark, lists):
    df = spark.createDataFrame([[items] for items in lists], "items array<string>")
    assert_rows_equal(
        df.select(format_list("items")), [[str(items)] for items in lists]
    )


def test_labels_match_python_formatting_and_round_trip(spark):
    scores = [step / 1000 for step in range(1001)]
    df = spark.createDataFrame(
        [("a (b)", s) for s in [*scores, None]], "topic string, score double"
    )
    label_col = format_label("topic", "score")
    expected = [
        (f"a (b) ({score:.2f})", "a (b)", float(f"{score:.2f}")) for score in scores
    ]
    expected.append(("uncategorized", "uncategorized", None))
    assert_rows_equal(
        df.select(
            label_col, parse_label_topic(label_col), parse_label_score(label_col)
        ),
        expected,
    )


def test_title_list_overwrites_existing_output_and_preserves_lines(spark, folder):
    write_title_list(spark.createDataFrame([["Earlier"]], "title string"), folder)
    titles = [[title] for title in [*TITLES, None, "Two\nlines"]]
    write_title_list(spark.createDataFrame(titles, "title string"), folder)
    assert_rows_equal(
        read_title_list(spark, folder), [[title] for title in [*TITLES, "Two", "lines"]]
    )


def test_plain_csv_quotes_only_where_needed(spark, folder):
    rows = [
        ("plain", "art (0.50)"),
        ("a||b", "uncategorized"),
        ('say "hi"', "law (1.00)"),
    ]
    write_topic_csv(
        spark.createDataFrame(rows, "title string, category string").coalesce(1), folder
    )
    (file,) = Path(folder).glob("*.csv")
    assert file.read_text().splitlines() == [
        "title||category",
        "plain||art (0.50)",
        '"a||b"||uncategorized',
        '"say \\"hi\\""||law (1.00)',
    ]
    assert_rows_equal(read_topic_csv(spark, folder), rows)


def test_lossless_csv_round_trips_all_titles(spark, folder):
    rng = random.Random(3)
    fragments = [
        "|",
        "||",
        '"',
        "\\",
        " ",
        "\t",
        "#",
        "'",
        ",",
        "a",
        "\0",
        "﻿",
        " ",
        "\x85",
    ]
    titles = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(5000)]
    titles += [*TITLES[1:], "title||category", "x" * 2_000_000]
    rows = [(title, "category") for title in titles]
    write_topic_csv(
        spark.createDataFrame(rows, "title string, category string"),
        folder,
        lossless=True,
    )
    assert_rows_equal(read_topic_csv(spark, folder, lossless=True), rows)
