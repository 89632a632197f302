"""Predefined jobs over a directory of table exports, grouped by subject area.

Every public function in a subject's ``jobs`` module takes a Spark session and that directory, and
returns a DataFrame. A job that writes tables also takes a ``target``: the warehouse root, which
defaults to a new directory under ``spark.checkpoint.dir``.

If a job can be expressed in SQL, a DuckDB query with the same name is stored next to it. The tests
use that query as a reference implementation to verify the job's output.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    subjects = (subject.name for subject in pkgutil.iter_modules(__path__))
    modules = [import_module(f"{__name__}.{subject}.jobs") for subject in subjects]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def stores_tables(job: Job) -> bool:
    """Return whether ``job`` has a ``target`` parameter."""
    return "target" in inspect.signature(job).parameters


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for ``job``, or ``None`` if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
