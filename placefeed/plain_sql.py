"""Reference implementations of the queries in plain DuckDB SQL.

Each query has a `.sql` file of the same name next to its code. It defines the expected result
without regard to scalability, and the tests compare the Spark job's output against it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "shared_terms.sql"


def load_statements(sql_dir: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the statements under `sql_dir`, keyed by query name, with the shared CTEs prepended."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(sql_dir.rglob("*.sql"))
        if path != _SHARED_CTES_PATH
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs (`posts`, `topic_payloads`, etc.) so a SELECT runs on base tables."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
