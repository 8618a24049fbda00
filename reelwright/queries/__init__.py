"""Named queries over a data folder. Each is a function ``(spark, data_dir) -> DataFrame``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwright.queries import (
    catalog,
    estimates,
    loads,
    matching,
    ratings,
    scrapes,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    loads,
    scrapes,
    catalog,
    matching,
    ratings,
    updates,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
