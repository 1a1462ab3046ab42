"""Reference SQL (DuckDB dialect) that states what some jobs return, used to test them.

Each file in ``sql/`` is named after the job it checks and reads the market
tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
