"""Query catalog used to list queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs import queries as job_queries
from lanewise.models import queries as model_queries
from lanewise.plans import queries as plan_queries
from lanewise.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (plan_queries, job_queries, streaming_queries, model_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
