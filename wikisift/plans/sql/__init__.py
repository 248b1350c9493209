"""DuckDB reference SQL that defines the results of the predefined queries independently of Spark.

Each file is named after its query and expects the standard tables as views. A ``{{name}}``
placeholder expands to the subquery in ``shared/name.sql``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__name__)


def _expand_sql_template(file: Traversable) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_sql_template(_SQL_DIR / 'shared' / f'{match[1]}.sql')})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, file.read_text(encoding="utf-8"))


def load_equivalent_sql(sql_dir: Traversable = _SQL_DIR) -> dict[str, str]:
    """Return the expanded SQL of each ``.sql`` file in ``sql_dir``, keyed by query name."""
    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): _expand_sql_template(file) for file in sql_files
    }
