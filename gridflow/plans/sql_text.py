"""Reference SQL kept beside the plans, one ``.sql`` file per job.

Each file states a job's result in DuckDB SQL over the stored tables,
registered as views under their table names; the tests compare the Spark
plans with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every job that has a reference SQL file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def oracle_query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
