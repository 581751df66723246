"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundlake.queries import (
    analytics,
    cleaning,
    files,
    models,
    reports,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (files, cleaning, warehouse, reports, analytics, models, streams)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
