"""Reference SQL of the queries that plain SQL can state, for cross-checking.

Each ``<name>.sql`` file beside the query code states in standard SQL (DuckDB
dialect) what the job of the same name returns, over the source tables
registered as views under their names. The test suite runs both and compares
them; a user can run the same SQL to audit a result in another engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    if not SQL_FOLDER.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_FOLDER.glob("*.sql"))}


FLAT_SQL_FOLDER = Path(__file__).with_name("sql_flat")


def flattened_reference_sql() -> dict[str, str]:
    """Job name to SQL stating its nested result flattened to one row per element.

    For jobs that return arrays of structs, the nested result is compared in
    this flat form (see each file's first line for its columns).
    """
    if not FLAT_SQL_FOLDER.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(FLAT_SQL_FOLDER.glob("*.sql"))}
