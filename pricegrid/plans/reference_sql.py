"""Reference SQL of the jobs, as plain SQL over the tables registered as views.

Each ``sql/<name>.sql`` file states in SQL what the job of the same name
returns with its default arguments, over views named after the tables. The
tests run these with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("pricegrid.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("pricegrid.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
