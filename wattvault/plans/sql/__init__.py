"""What the named queries return, stated once more in plain DuckDB SQL.

``<query>.sql`` is written for clarity, not for scale, and shares no code with its query; the tests
compare the two. Definitions that several statements use are in ``shared/``.
"""

import re
from importlib.resources import files
from textwrap import indent

_SQL_FOLDER = files(__name__)


def has_statement(query: str) -> bool:
    """Whether SQL can state the result of the named query."""
    return (_SQL_FOLDER / f"{query}.sql").is_file()


def load_statement(query: str) -> str:
    """A self-contained statement, over the input tables, of the named query's result."""
    return with_shared_ctes((_SQL_FOLDER / f"{query}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(sql: str) -> str:
    """Prefix ``sql`` with the shared definitions that it mentions."""
    definitions = [
        f"{name} AS (\n{indent(text, '    ')})"
        for name, text in _resolve_shared_ctes(sql).items()
    ]
    if not definitions:
        return sql
    return (
        "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{indent(sql, '    ')})"
    )


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """The definitions that ``sql`` needs, each after those that it needs itself."""
    needed = {}
    for name in dict.fromkeys(re.findall(r"[a-z]+(?:_[a-z]+)+", sql)):
        source = _SQL_FOLDER / "shared" / f"{name}.sql"
        if source.is_file():
            text = source.read_text(encoding="utf-8")
            needed |= {**_resolve_shared_ctes(text), name: text}
    return needed
