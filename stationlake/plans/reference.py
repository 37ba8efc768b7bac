"""Reference SQL for jobs whose result plain SQL can state exactly.

Each ``sql/<job>.sql`` file computes a job's result in DuckDB's SQL dialect over views
named like the tables (``obs_history``, ``station_catalog``). The test suite runs
both and compares them; the SQL shares no code with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL text of a job."""
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
