"""DuckDB statements of job results, by job name, for testing the Spark jobs."""

from __future__ import annotations

from barwell.operators import duckdb_sql


def all_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over the tables registered as views under their names."""
    return dict(duckdb_sql.BY_JOB)
