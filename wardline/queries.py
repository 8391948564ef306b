"""Registry of built-in queries. Each takes a session and a directory with one ``<table>.parquet`` per input."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import queries as jobs
from wardline.plans.analytics import queries as analytics
from wardline.plans.intake import queries as intake
from wardline.plans.models import queries as models
from wardline.plans.reporting import queries as reporting
from wardline.plans.review import queries as review
from wardline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name, excluding shared loaders."""
    return {
        name: function
        for module in (jobs, intake, review, reporting, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
    }
