"""DuckDB SQL stating what each query returns, used to test the Spark queries.

``warehouse_ctes.sql`` restates validation, staging, the star schema and the
marts over a view ``landed_lines``; each ``<query>.sql`` file is a final SELECT
over those CTEs. :func:`duckdb_sql` joins the two into one statement.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "warehouse_ctes"


def available() -> list[str]:
    """Names of the queries with SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != PREFIX)


def duckdb_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    folder = resources.files(__package__)
    prefix = (folder / f"{PREFIX}.sql").read_text()
    body = (folder / f"{name}.sql").read_text()
    return f"{prefix}\n{body}"
