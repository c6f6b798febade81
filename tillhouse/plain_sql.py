"""Reference implementations of the jobs in plain DuckDB SQL over the tables of a data folder.

These statements use a naive approach, with global windows and all-pairs joins, to validate the Spark
jobs on small data. Each is stored in the ``sql`` folder next to its job. Lines that start with
``-- uses:`` list the other statements it depends on.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in ctes:
            return
        sql = _SQL_FILES[relation].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[relation] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
