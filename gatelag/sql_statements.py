"""Reference SQL for the jobs, run in DuckDB against views named after the input tables.

The statements share no code with the Spark jobs, so they serve as both an independent check
and a compact definition of each result. Each is stored in the ``sql`` folder of its job's package.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_TABLES_STEM = "common_tables"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL statement."""
    return [name for name in _find_sql_files() if name != _COMMON_TABLES_STEM]


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement and prepend the shared CTEs."""
    ctes, query = (
        _find_sql_files()[name].read_text(encoding="utf-8")
        for name in (_COMMON_TABLES_STEM, job_name)
    )
    return f"{ctes}SELECT * FROM (\n{query})"
