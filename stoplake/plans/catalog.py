"""Registry of built-in plans, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stoplake.plans import (
    analysis,
    cleaning,
    dashboard,
    exploratory,
    exports,
    loading,
    models,
    quality,
    reports,
    streams,
)

type Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        exports,
        cleaning,
        loading,
        quality,
        reports,
        exploratory,
        dashboard,
        analysis,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
