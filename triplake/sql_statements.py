"""SQL statements (DuckDB dialect) of what several queries return.

They are independent, declarative statements of each query's result over
the same tables (registered as views under their table names), kept beside
the operators in ``triplake/operators/sql`` and used by the test suite to
check the Spark implementations.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def load_all() -> dict[str, str]:
    """Query name -> SQL text, one per ``<name>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
