"""Runnable jobs over the shop's tables.

Each job is a function ``job(spark, root) -> DataFrame`` where ``root`` is
the folder holding the tables. Where the result can be stated in SQL, a
``.sql`` file with the job's name sits beside the module as an independent
statement of what it must return.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, for checking it with DuckDB."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
