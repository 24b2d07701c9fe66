"""DuckDB oracle SQL over views named after the landed tables: each statement states what one query returns.

Single-table queries are ``<name>.sql`` files beside this module; the session-model family
shares one set of common table expressions and lives in :mod:`vidpulse.sql.session_model`.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    from vidpulse.sql.session_model import QUERIES

    out = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    out.update(QUERIES)
    return out
