"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hashpulse.plans import (
    dashboards,
    feed,
    learning,
    networks,
    sentiment,
    tags,
    topics,
    trends,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        feed,
        trends,
        tags,
        topics,
        sentiment,
        dashboards,
        networks,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
