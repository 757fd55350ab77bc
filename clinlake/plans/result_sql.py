"""Result SQL for the queries, as DuckDB text over views named like the tables.

Each `sql/<query>.sql` file states one query's result as a plain SELECT
over the CTEs of `sql/current_staging.sql`, which types the raw tables and
keeps their current rows the same way the Spark code does. Tests compare
each Spark query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "current_staging"


def result_sql(name: str) -> str:
    """The full SQL text of one query."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    return f"{prelude},\n_q AS (\n{body}\n)\nSELECT * FROM _q"


def result_sql_all() -> dict[str, str]:
    """SQL for every query that has a file."""
    return {p.stem: result_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if p.stem != PRELUDE}
