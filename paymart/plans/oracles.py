"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<query>.sql`` file in this package computes the query's result over the raw extracts,
registered as views under their table names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
