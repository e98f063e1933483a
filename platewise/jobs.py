"""Job discovery. A job is a public function in a job module whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from platewise import plans

Job = Callable[..., DataFrame]


def get_folder_jobs() -> dict[str, Job]:
    """Return the batch and streaming jobs that only require an input directory."""
    batch_modules = [
        module_info.name
        for module_info in walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return discover_jobs(*batch_modules, "platewise.streaming.jobs")


def get_live_jobs() -> dict[str, Job]:
    """Return the jobs that require a database or a Kafka broker."""
    return discover_jobs("platewise.live")


def discover_jobs(*modules: str) -> dict[str, Job]:
    jobs_by_name = dict(
        job
        for module in modules
        for job in inspect.getmembers(import_module(module), _is_job)
    )
    return dict(sorted(jobs_by_name.items()))


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
