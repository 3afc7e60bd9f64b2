"""Discovery of runnable jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from clickloom import plans, recipes

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that require exactly ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_job(member)
    }


def get_package_jobs(package: ModuleType) -> dict[str, Job]:
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_all_jobs() -> dict[str, Job]:
    return get_package_jobs(plans) | get_package_jobs(recipes)


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
