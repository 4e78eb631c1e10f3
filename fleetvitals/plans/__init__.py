"""Built-in jobs. Each takes a SparkSession and a data directory, reads its input tables and returns a DataFrame.

Jobs that write output take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Pass the same directory again to resume a job or update it incrementally.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return discover_jobs(
        *(
            import_module(f"{__name__}.{module.name}")
            for module in iter_modules(__path__)
        )
    )
