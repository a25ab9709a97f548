"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from staymill.plans import (
    corrections,
    delivery_checks,
    estimates,
    history,
    hosts,
    intake,
    loads,
    market,
    merges,
    models,
    privacy,
    reports,
    upkeep,
    warehouse_checks,
)
from staymill.streaming import jobs as streams

Job = Callable[..., DataFrame]


def _public_functions(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _public_functions(
    loads,
    reports,
    intake,
    merges,
    privacy,
    corrections,
    delivery_checks,
    warehouse_checks,
    history,
    market,
    hosts,
    estimates,
    models,
    streams,
)

# All commands exposed by the CLI.
COMMANDS = JOBS | _public_functions(upkeep)
