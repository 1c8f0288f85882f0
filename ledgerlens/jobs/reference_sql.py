"""Reference SQL of the jobs, kept beside them as ``sql/<job>.sql``.

Each file states in plain SQL what its job returns, over views named after
the tables (``fact_sales``, ``api_requests``, ``dashboard_presets``). The test
suite runs them on an embedded SQL engine and compares the results with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
