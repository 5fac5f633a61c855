"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "health",
    "history",
    "logs",
    "usage",
    "trades",
    "sources",
    "warehouse",
    "versioned",
    "streaming",
    "usercode",
    "learning",
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a queries module, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_area_jobs(area: str) -> dict[str, Job]:
    return get_module_jobs(import_module(f"tarn.{area}.queries"))


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def describe_jobs() -> str:
    """Render each job's docstring summary as Markdown. ``docs/jobs.md`` is a copy of the output."""
    lines = ["# Jobs"]
    for area in AREAS:
        lines += [
            "",
            f"## {area}",
            "",
            _get_doc_summary(import_module(f"tarn.{area}")),
            "",
        ]
        lines += [
            f"- `{name}`: {_get_doc_summary(job)}"
            for name, job in get_area_jobs(area).items()
        ]
    return "\n".join(lines)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
