"""Reference SQL (DuckDB dialect) stating what several jobs return, one file per job.

The tables are expected as views under their own names. Tests compare each job with its
file; nothing in the library runs this SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
