"""Ready-made jobs: each takes a SparkSession and a folder of trip tables.

Every job reads the Parquet tables it needs from the folder
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write
files put them in a new run folder under the session's shared checkpoint
folder. Where plain SQL can state a job's result, a ``<job>.sql`` file beside
the job's module holds that statement, written for DuckDB over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
