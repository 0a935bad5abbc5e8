"""Simple reference implementations of the jobs in DuckDB SQL.

Each ``<job>.sql`` references the input tables by name. The jobs do not run these statements; the
tests use them to verify job output.
"""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by job name."""
    resources = sorted(files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }
