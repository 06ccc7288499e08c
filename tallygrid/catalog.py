"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallygrid import plans, streaming

Job = Callable[..., DataFrame]


@cache
def commands() -> dict[str, Job]:
    """Discover public functions in `plans` and `streaming` that take `(spark, data_dir)`, excluding `read_*`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_job_signature and not name.startswith(("_", "read_")):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def list_jobs() -> dict[str, Job]:
    """Return the `commands` that have no required options beyond the data directory."""
    return {
        name: job for name, job in commands().items() if not any(options(job).values())
    }


def options(job: Job) -> dict[str, bool]:
    """Map each of a job's keyword-only parameters to whether it is required."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default is param.empty
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
