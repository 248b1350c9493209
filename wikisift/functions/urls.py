"""URL builders for the four kinds of API request."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikisift.settings import Endpoints, ViewScope


def encode_query_value(text: Column | str) -> Column:
    """Percent-encode all but letters, digits and ``-._~``; a space becomes ``+``."""
    # Spark uses HTML form encoding, which differs from RFC 3986 for these two characters.
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def encode_path_segment(text: Column | str) -> Column:
    """Percent-encode all but letters, digits and ``-._~``; a space becomes ``%20``."""
    return F.replace(encode_query_value(text), F.lit("+"), F.lit("%20"))


def build_pageviews_url(
    title: Column | str, endpoints: Endpoints, scope: ViewScope
) -> Column:
    if scope.start is None or scope.end is None:
        raise ValueError("The service needs both a start and an end day")
    base_url = f"{endpoints.metrics}/pageviews/per-article/{scope.project}/{scope.access}/{scope.agent}"
    period = f"monthly/{scope.start:%Y%m%d}/{scope.end:%Y%m%d}"
    return F.concat(
        F.lit(f"{base_url}/"), encode_path_segment(title), F.lit(f"/{period}")
    )


def _build_query_url(
    title: Column | str, endpoints: Endpoints, prop: str, limit_param: str
) -> Column:
    url_prefix = f"{endpoints.api}?action=query&format=json&prop={prop}&titles="
    return F.concat(
        F.lit(url_prefix), encode_query_value(title), F.lit(f"&{limit_param}=max")
    )


def build_categories_url(title: Column | str, endpoints: Endpoints) -> Column:
    return _build_query_url(title, endpoints, "categories", "cllimit")


def build_revisions_url(title: Column | str, endpoints: Endpoints) -> Column:
    return _build_query_url(title, endpoints, "revisions", "rvlimit")


def build_top_list_url(
    project_col: str, access_col: str, date_col: str, endpoints: Endpoints
) -> Column:
    base_url = F.lit(f"{endpoints.metrics}/pageviews/top")
    return F.concat_ws(
        "/", base_url, project_col, access_col, F.date_format(date_col, "yyyy/MM/dd")
    )
