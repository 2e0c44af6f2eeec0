"""DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, a query over the corpus tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
