"""Simple DuckDB SQL reference implementations of selected corpus jobs, used by the tests."""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the named job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
