"""Discover the library's jobs and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from tallymark import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_local_func = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_local_func
                    and not name.startswith("_")
                    and _takes_data_dir(member)
                ):
                    jobs[name] = member
    return jobs


def _takes_data_dir(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a job's independent DuckDB reference query, which reads views named after the tables.

    The file is stored next to the job. A ``$other`` placeholder expands to ``other.sql``.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {key: load_sql(key) for key in template.get_identifiers()}
    )
