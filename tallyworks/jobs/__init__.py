"""Ready-made analyses, one package per line of business.

A job takes a session and the folder of its input, and returns its main result as a DataFrame. One that also leaves
tables, reports or models behind takes an ``out_dir`` (see ``sources.outputs.Outputs``). The ``.sql`` file of the same
name, where there is one, states the job's result for DuckDB, and the tests hold the job to it.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Every job by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
