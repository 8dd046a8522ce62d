"""Expected-result SQL (DuckDB dialect) stating what the star and its queries return.

``full_history_star.sql`` defines the star from the raw tables as common table
expressions; each other file is the final query of one report over them. They serve
as an independent statement of the expected results for tests.
"""

from __future__ import annotations

from importlib import resources

STAR_PREFIX = "full_history_star"


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def star_query(name: str) -> str:
    """A report's SQL with the star's common table expressions in front of it."""
    return sql_text(STAR_PREFIX).rstrip() + "\n" + sql_text(name)


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n != STAR_PREFIX)
