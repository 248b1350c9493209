"""Tests comparing record parsing with Python's XML parser. Malformed records are synthetic."""

import random
import re
from datetime import datetime
from xml.etree import ElementTree

import pytest

from tests.support import assert_rows_equal, page
from wikisift.analytics.pages import preview_pages, parse_records
from wikisift.functions.pages import parse_timestamp

TEXTS = [
    "",
    " ",
    "a",
    " padded ",
    "12",
    "-7",
    "+7",
    "007",
    "1.0",
    " 3",
    "9223372036854775807",
    "9223372036854775808",
    "&amp;lt;",
    "&#67;&#x1D6FA;",
    "<![CDATA[<raw> & ]]>",
    "a<!-- note -->b",
    "null",
    "line\nbreak",
    "é́",
]
MALFORMED_FRAGMENTS = [
    "&",
    "&nbsp;",
    "<",
    "<open>",
    "</close>",
    "\x01",
    "]]>",
    "<a b=c/>",
    '<a b="1" b="2"/>',
]


def random_record(rng):
    def make_leaf(tag):
        attributes = rng.choice(["", ' bytes="3" xml:space="preserve"'])
        content = rng.choice(MALFORMED_FRAGMENTS if rng.random() < 0.02 else TEXTS)
        return rng.choice(
            [f"<{tag}{attributes}/>", *[f"<{tag}{attributes}>{content}</{tag}>"] * 5]
        )

    def make_children(tags):
        return rng.choice(["", "\n  "]).join(
            map(make_element, rng.choices(tags, k=rng.randint(0, 6)))
        )

    def make_element(tag):
        child_tags = {
            "revision": ["id", "timestamp", "text", "contributor", "minor"],
            "contributor": ["id", "username", "ip"],
            "upload": ["title", "id", "contributor"],
        }
        return (
            f"<{tag}>{make_children(child_tags[tag])}</{tag}>"
            if tag in child_tags
            else make_leaf(tag)
        )

    return f"<page>{make_children(['title', 'id', 'ns', 'revision', 'upload'])}</page>"


def expected_fields(xml):
    def find_last(parent, tag):
        return None if parent is None else (parent.findall(tag) or [None])[-1]

    def get_text(parent, tag):
        return (
            None if (element := find_last(parent, tag)) is None else element.text or ""
        )

    def get_int(parent, tag):
        digits = get_text(parent, tag) or ""
        return (
            int(digits)
            if re.fullmatch(r"[+-]?\d+", digits) and int(digits) < 2**63
            else None
        )

    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        root = None
    revision = find_last(root, "revision")
    return {
        "well_formed": root is not None,
        "id": get_int(root, "id"),
        "ns": get_int(root, "ns"),
        "title": get_text(root, "title"),
        "revision_count": None if root is None else len(root.findall("revision")),
        "revision_id": get_int(revision, "id"),
        "timestamp": get_text(revision, "timestamp"),
        "text": get_text(revision, "text"),
        "revision.contributor.id": get_int(find_last(revision, "contributor"), "id"),
        "revision.contributor.username": get_text(
            find_last(revision, "contributor"), "username"
        ),
    }


@pytest.mark.parametrize(
    "columns",
    [
        ["title"],
        ["id", "title", "timestamp"],
        ["ns", "revision_count", "revision_id", "text"],
        ["id", "revision.contributor.id", "revision.contributor.username"],
    ],
)
def test_parsed_fields_match_strict_xml_parser(spark, columns):
    rng = random.Random(1)
    records = [(record_id, random_record(rng)) for record_id in range(3000)]
    fields = dict.fromkeys(column.split(".")[0] for column in columns)
    parsed_df = parse_records(
        spark.createDataFrame(records, "number int, xml string"), *fields
    )
    columns = ["well_formed", *columns]
    expected = [
        (record_id, *map(expected_fields(xml).get, columns))
        for record_id, xml in records
    ]
    assert_rows_equal(parsed_df.select("number", *columns), expected)


def test_parse_timestamp_accepts_only_valid_times_in_dump_format(spark, as_if_large):
    valid = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01",
        "",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00Z\n",
        " 2024-01-01T00:00:00Z",
        "now",
        None,
        "2024-01-01T00:00:00.5Z",
        "0000-01-01T00:00:00Z",
        "２024-01-01T00:00:00Z",
    ]
    df = spark.createDataFrame([[text] for text in [*valid, *invalid]], "text string")
    assert_rows_equal(
        df.select("text", parse_timestamp("text")),
        (dict.fromkeys(invalid) | valid).items(),
    )


def test_preview_skips_many_leading_malformed_records(spark):
    records = [
        (n, "<page>&</page>" if n < 50 and n != 7 else page(f"P{n}")) for n in range(60)
    ]
    preview_df = preview_pages(
        spark.createDataFrame(records[::-1], "record_id bigint, xml string"), 3
    )
    assert [row.title for row in preview_df.collect()] == ["P7", "P50", "P51"]
