"""Reference SQL for the analyses whose result plain SQL can state.

Each `sql/<name>.sql` file is written for DuckDB over the landing tables
registered as views under their own names.  The test suite runs it beside
the Spark analysis of the same name and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Analysis name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
