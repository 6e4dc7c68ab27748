"""Reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in ``plans/sql/<query>.sql``, written for DuckDB over the
input tables registered as views under their own names. Tests run the Spark job
and the SQL on the same small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str, parts: dict[str, str]) -> str:
    for _ in range(10):
        before = text
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
        if text == before:
            break
    return text


def load_oracles() -> dict[str, str]:
    """Query name -> complete SQL. Files starting with '_' are shared building blocks,
    pasted where another file names them in braces, e.g. ``{clean_review_feed}``."""
    parts = {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    return {p.stem: _expand(p.read_text(), parts) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}


ORACLE_SQL = load_oracles()
