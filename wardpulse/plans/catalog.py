"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardpulse.plans import (
    detection,
    intake,
    lateness,
    modelling,
    monitoring,
    preparation,
    reporting,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        monitoring,
        preparation,
        intake,
        detection,
        reporting,
        lateness,
        modelling,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
