"""Expressions that format category lists, and format and parse topic labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikisift.settings import UNCATEGORIZED

_SCORE_SUFFIX_PATTERN = r" \((\d\.\d\d)\)\z"


def _quote_string(item: Column) -> Column:
    single_quote = F.lit("'")
    double_quote = F.lit('"')
    escaped = F.replace(item, F.lit("\\"), F.lit("\\\\"))
    single_quoted = F.concat(
        single_quote, F.replace(escaped, single_quote, F.lit("\\'")), single_quote
    )
    needs_double_quotes = item.contains("'") & ~item.contains('"')
    return F.when(
        needs_double_quotes, F.concat(double_quote, escaped, double_quote)
    ).otherwise(single_quoted)


def format_list(items: Column | str) -> Column:
    """Format a string array as a Python list literal like ``['A', "B's"]``; null becomes ``None``."""
    joined = F.array_join(F.transform(items, _quote_string), ", ")
    return F.coalesce(F.concat(F.lit("["), joined, F.lit("]")), F.lit("None"))


def format_label(topic: Column | str, score: Column | str) -> Column:
    """Format a label like ``art (0.62)``, rounding half to even; a null score gives ``uncategorized``."""
    label = F.concat(topic, F.lit(" ("), F.format_number(score, 2), F.lit(")"))
    return F.coalesce(label, F.lit(UNCATEGORIZED))


def parse_label_topic(label: Column | str) -> Column:
    """Extract the topic from a ``format_label`` string."""
    return F.regexp_replace(label, _SCORE_SUFFIX_PATTERN, "")


def parse_label_score(label: Column | str) -> Column:
    """Extract the score from a ``format_label`` string, or null if it has none."""
    return F.regexp_extract(label, _SCORE_SUFFIX_PATTERN, 1).try_cast("double")
