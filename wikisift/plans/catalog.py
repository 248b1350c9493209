"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wikisift.plans import (
    categories,
    crawl,
    dump,
    edits,
    learning,
    loads,
    topics,
    traffic,
    trending,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            dump,
            crawl,
            loads,
            traffic,
            trending,
            categories,
            edits,
            topics,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
