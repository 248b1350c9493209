"""Expressions that parse JSON API responses from the ``status`` and ``body`` columns.

A response is usable if its status is 200 and its body is a JSON object. Unusable responses yield
null, which means unknown and is distinct from zero or an empty list. Keys with a null value or an
unexpected type are treated as missing, and duplicate keys resolve to the last value. Each
expression parses the body once.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'mismatch')"""

# A random key prevents JSON injection: a body cannot close the wrapper and forge the sentinel.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"

# A map preserves entry order; variant values stop one invalid entry from failing the whole parse.
_QUERY_SCHEMA = "query: struct<pages: map<string, variant>>"


def _extract_from_body(fields_ddl: str, value_sql: str) -> Column:
    """Parse the body with ``fields_ddl`` as ``document`` and evaluate ``value_sql``; null if unusable."""
    # JSON allows duplicate keys, but Spark variants accept them only with this session setting.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value, so wrap the body in an array followed by a sentinel
    # to detect trailing content. A mismatch can be a type or a syntax error; only then is the body
    # reparsed to tell which. The lambdas bind the parsed values to names.
    wrapper_sql = f"""from_json(
        concat('{{"{_WRAPPER_KEY}":[', body, ',{{"{_WRAPPER_KEY}":true}}]}}'),
        '{_WRAPPER_KEY} array<struct<{fields_ddl}, {_WRAPPER_KEY}: boolean>>, mismatch string',
        {_STRICT_JSON_OPTIONS})"""
    items = f"frame.{_WRAPPER_KEY}"
    is_object = f"""size({items}) = 2 AND get({items}, 0) IS NOT NULL AND get({items}, 1).{_WRAPPER_KEY}
        AND (frame.mismatch IS NULL OR try_parse_json(body) IS NOT NULL)"""
    extract_sql = f"IF({is_object}, transform(slice({items}, 1, 1), document -> {value_sql})[0], NULL)"
    return F.expr(
        f"IF(status = 200, transform(array({wrapper_sql}), frame -> {extract_sql})[0], NULL)"
    )


def _strict_cast_sql(variant: str, sql_type: str) -> str:
    return f"IF(schema_of_variant({variant}) = '{sql_type}', CAST({variant} AS {sql_type}), NULL)"


def _page_entries_sql(fields_ddl: str) -> str:
    entries = "map_values(document.query.pages)"
    return f"array_compact(transform({entries}, entry -> try_cast(entry AS struct<{fields_ddl}>)))"


def _revision_count_sql() -> str:
    entries = _page_entries_sql("revisions: array<variant>")
    return f"get(transform({entries}, entry -> coalesce(array_size(entry.revisions), 0L)), 0)"


def is_usable() -> Column:
    return _extract_from_body("error: string", "true").isNotNull()


def is_successful() -> Column:
    """Return whether the response is usable and does not report an error in its body."""
    return _extract_from_body("error: string", "document.error IS NULL").eqNullSafe(
        True
    )


def view_total() -> Column:
    """Sum ``items[].views``, returning null if the list is missing or an item has no count."""
    total = "aggregate(document.items, 0L, (total, item) -> try_add(total, item.views))"
    return _extract_from_body("items: array<struct<views: bigint>>", total)


def category_list() -> Column:
    """Return the category names from the last page entry with a category list, or an empty array."""
    entries = _page_entries_sql("categories: array<struct<title: variant>>")
    last_categories = f"try_element_at(array_compact({entries}.categories), -1)"
    names = f"array_compact(transform({last_categories}, item -> {_strict_cast_sql('item.title', 'STRING')}))"
    return _extract_from_body(_QUERY_SCHEMA, f"coalesce({names}, array())")


def revision_count() -> Column:
    """Count the revisions in the first page entry, returning null if there is no entry."""
    return _extract_from_body(_QUERY_SCHEMA, _revision_count_sql())


def parse_revision_listing() -> Column:
    """Return a struct of the revision ``count`` and whether the API truncated the list (``capped``)."""
    listing = f"struct({_revision_count_sql()} AS count, document.continue IS NOT NULL AS capped)"
    return _extract_from_body(f"{_QUERY_SCHEMA}, continue: string", listing)


def top_list() -> Column:
    """Parse ``items[0].articles`` into structs of ``article`` and ``views``."""
    entries = """try_variant_get(
        get(document.items, 0), '$.articles', 'array<struct<article: variant, views: variant>>')"""
    article = _strict_cast_sql("entry.article", "STRING")
    views = _strict_cast_sql("entry.views", "BIGINT")
    typed_entries = (
        f"transform({entries}, entry -> struct({article} AS article, {views} AS views))"
    )
    return _extract_from_body("items: array<variant>", typed_entries)


def failure_reason() -> Column:
    """Return the failure reason; only meaningful for responses that yielded no value."""
    return F.expr("""CASE WHEN status IS NULL THEN coalesce(error, 'no reply')
                WHEN status != 200 THEN concat('HTTP ', status)
                ELSE 'unusable body' END""")
