"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = ["spark", "input_dir", "store_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is any function whose first three parameters are ``spark, input_dir, store_dir``.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
