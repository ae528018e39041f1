"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` directory, in the DuckDB dialect. They favour clarity
over scalability, and the tests validate the Spark plans against them. A ``$name`` placeholder
refers to another statement, which is inlined as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_PATHS)


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively inlining its dependencies as subqueries."""
    template = Template(_SQL_PATHS[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
