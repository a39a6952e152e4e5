"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file here computes the result of the job of the same name
over the stored tables, registered as views under their table names. The tests
run it in DuckDB and compare it with the Spark job row for row.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
