"""Registry of all jobs and reports, exposed in ``JOBS_BY_NAME`` and as module attributes.

A job is a public function in ``plans``, ``streaming`` or ``models`` whose only required parameters
are ``spark`` and ``source`` and whose return annotation is ``DataFrame``. Jobs are discovered
automatically and made available as commands.
"""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from fieldtally import models, plans, streaming


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _discover_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (plans, streaming, models):
        for _, module_name, _ in walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_name), inspect.isfunction
            ):
                if not name.startswith("_") and _is_job(function):
                    yield name, function


JOBS_BY_NAME = dict(_discover_jobs())
globals().update(JOBS_BY_NAME)
