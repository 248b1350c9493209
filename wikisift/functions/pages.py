"""Expressions that parse a raw ``<page>`` record into typed fields.

Every element is parsed as a string and cast afterwards, so an invalid number nulls only its own
field and the corrupt record column is set only for malformed XML. Spark does not prune the schema
of ``from_xml``, so it is pruned here to the requested fields.
"""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_CORRUPT_RECORD_COLUMN = "_malformed"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Types of non-string elements. Attribute names are prefixed with an underscore.
_ELEMENT_TYPES = {
    "redirect": "struct<_title: string>",
    "contributor": "struct<username: string, id: string>",
}
_REVISION_ELEMENTS = (
    "id",
    "parentid",
    "timestamp",
    "comment",
    "contributor",
    "model",
    "format",
    "text",
    "sha1",
)
# Spark matches element and attribute names case-insensitively. Repeating their uppercase letters four
# times, in both tags and schemas, prevents <Title> from matching <title>. Each regex match extends to
# the next such letter or the end of input, skipping attribute values, text and literal sections.
_LITERAL_SECTION_PATTERN = r"<(?:!\[CDATA\[.*?(?:]]>|\z)|!--.*?(?:-->|\z)|[!?])"
_SKIP_TO_NAME_UPPERCASE_PATTERN = rf"""[^<>"'A-Z]++|(?:>|{_LITERAL_SECTION_PATTERN})[^<]*+|"[^"<]*+"|'[^'<]*+'|[^A-Z]"""
_NAME_UPPERCASE_PATTERN = rf"(?s)((?:{_SKIP_TO_NAME_UPPERCASE_PATTERN})*+)([A-Z]?)"
# Spark's field name for the text of an element that also has attributes.
_VALUE_TAG = "_VALUE"
_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"


def parse_int64(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def parse_timestamp(text: Column | str) -> Column:
    """The time that ``text`` spells, null unless it is a real one like 2024-11-30T08:15:00Z."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def _get_last_revision(page: Column) -> Column:
    return F.try_element_at(page["revision"], F.lit(-1))


def _get_typed_revision(page: Column) -> Column:
    revision = _get_last_revision(page)
    return (
        revision.withField("id", parse_int64(revision["id"]))
        .withField("parentid", parse_int64(revision["parentid"]))
        .withField("contributor.id", parse_int64(revision["contributor"]["id"]))
    )


class PageField(NamedTuple):
    """A field's extractor function and the XML elements it requires."""

    value: Callable[[Column], Column]
    in_page: tuple[str, ...] = ()
    in_revision: tuple[str, ...] = ()


def _make_revision_text_field(element: str) -> PageField:
    return PageField(
        lambda page: _get_last_revision(page)[element], in_revision=(element,)
    )


# If a record has multiple revisions, the last one in document order is used.
PAGE_FIELDS = {
    "id": PageField(lambda page: parse_int64(page["id"]), ("id",)),
    "ns": PageField(lambda page: parse_int64(page["ns"]), ("ns",)),
    "title": PageField(lambda page: page["title"], ("title",)),
    "is_redirect": PageField(lambda page: page["redirect"].isNotNull(), ("redirect",)),
    "redirect_target": PageField(
        lambda page: page["redirect"]["_title"], ("redirect",)
    ),
    "revision": PageField(_get_typed_revision, in_revision=_REVISION_ELEMENTS),
    "revision_count": PageField(
        lambda page: F.coalesce(F.array_size(page["revision"]), F.lit(0)),
        in_revision=("id",),
    ),
    "revision_id": PageField(
        lambda page: parse_int64(_get_last_revision(page)["id"]), in_revision=("id",)
    ),
    "timestamp": _make_revision_text_field("timestamp"),
    "model": _make_revision_text_field("model"),
    "text": _make_revision_text_field("text"),
}


def _build_field_ddl(elements: set[str]) -> list[str]:
    return [
        f"{name}: {_ELEMENT_TYPES.get(name, 'string')}" for name in sorted(elements)
    ]


def parse_page(xml: Column | str, fields: Iterable[str]) -> Column:
    """Parse only the elements required by the named ``PAGE_FIELDS``."""
    requested_fields = [PAGE_FIELDS[name] for name in fields]
    ddl_fields = _build_field_ddl(
        set().union(*(field.in_page for field in requested_fields))
    )
    if revision_ddl_fields := _build_field_ddl(
        set().union(*(field.in_revision for field in requested_fields))
    ):
        ddl_fields.append(f"revision: array<struct<{', '.join(revision_ddl_fields)}>>")
    # Spark misaligns the values of any field declared after the corrupt record column.
    ddl_fields.append(f"{_CORRUPT_RECORD_COLUMN}: string")
    return _from_xml(xml, f"struct<{', '.join(ddl_fields)}>")


def parse_as_strings(xml: Column | str, schema: StructType) -> Column:
    """Parse a record with every leaf of ``schema`` as a string; use ``cast_fields`` to cast them."""
    return _from_xml(
        xml, _to_string_schema(schema).add(_CORRUPT_RECORD_COLUMN, StringType())
    )


def cast_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Cast parsed fields to their types in ``schema``; invalid values become null."""
    return [
        _cast_to_type(parsed[_escape_uppercase(field.name)], field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def _from_xml(xml: Column | str, schema: StructType | str) -> Column:
    return F.from_xml(
        F.regexp_replace(xml, _NAME_UPPERCASE_PATTERN, "$1$2$2$2$2"),
        schema,
        _XML_OPTIONS,
    )


def _escape_uppercase(name: str) -> str:
    return name if name == _VALUE_TAG else re.sub("([A-Z])", r"\1\1\1\1", name)


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    _escape_uppercase(field.name), _to_string_schema(field.dataType)
                )
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_string_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def _cast_to_type(parsed: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.when(parsed.isNotNull(), F.struct(*cast_fields(parsed, data_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            parsed, lambda element: _cast_to_type(element, data_type.elementType)
        )
    return (
        parse_int64(parsed)
        if isinstance(data_type, LongType)
        else parsed.try_cast(data_type)
    )


def is_well_formed(page: Column) -> Column:
    return page.isNotNull() & page[_CORRUPT_RECORD_COLUMN].isNull()
