"""Expected results as DuckDB SQL, one ``.sql`` file per query in ``sql/``.

Each file states what its query returns over the input tables, registered
as views under their own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
