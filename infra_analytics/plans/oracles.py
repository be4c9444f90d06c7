"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file runs over the snapshot tables registered as views
under their own names. Tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracle_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
