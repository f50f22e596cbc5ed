"""Independent SQL statements of what some queries return, used to test them.

Each ``<query>.sql`` file sits beside the module that computes the query and
is written for DuckDB over the staging and landing tables registered as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
