"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans import (
    checks,
    estimates,
    exports,
    ingestion,
    learning,
    loads,
    network,
    reports,
    streams,
    whole_job,
)

_JOB_MODULES = [
    whole_job,
    exports,
    ingestion,
    checks,
    reports,
    network,
    loads,
    streams,
    estimates,
    learning,
]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to public job-module functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
