"""Column expressions for titles and wiki markup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an innermost [[...]] and captures the text before its first | or #. Possessive quantifiers
# keep matching linear on text with unclosed links.
_LINK_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"


def underscores_to_spaces(title: Column | str) -> Column:
    """Replace underscores with spaces; the API returns titles with underscores."""
    return F.replace(title, F.lit("_"), F.lit(" "))


def normalize_title(title: Column | str) -> Column:
    """Lowercase and trim a title, collapsing runs of spaces and underscores to a single space."""
    return F.lower(F.trim(F.regexp_replace(title, "[ _]+", " ")))


def fold_case(text: Column | str) -> Column:
    """Case-fold text so that all case variants match, including the German sharp s and ``SS``."""
    return F.lower(F.upper(F.lower(text)))


def extract_letter_tokens(title: Column | str) -> Column:
    """Tokenize a title into maximal runs of Unicode letters, preserving order."""
    return F.regexp_extract_all(title, F.lit(r"\p{L}+"), 0)


def extract_raw_link_targets(text: Column | str) -> Column:
    """Extract the target of every link in a page's text, without normalization."""
    return F.regexp_extract_all(text, F.lit(_LINK_PATTERN), 1)
