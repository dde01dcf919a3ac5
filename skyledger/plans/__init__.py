"""Predefined reports and jobs, each a function `(spark, data_dir) -> DataFrame`.

`data_dir` contains one `<table>.parquet` per input. A plan runs an operator or job on those inputs
with standard parameters. Plans never modify `data_dir`: any output is written to a new path
under the session's shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    climate,
    contents,
    learning,
    loads,
    network,
    quality,
    questions,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            climate,
            contents,
            learning,
            loads,
            network,
            quality,
            questions,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
