"""DuckDB SQL reference implementations of the same-named corpus queries, independent of Spark."""

from importlib.resources import files


def read_corpus_sql(query_name: str) -> str:
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
