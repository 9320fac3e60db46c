"""Registry of query entry points by name. Each takes a SparkSession and a landing directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.dashboard import queries as dashboard
from tillhouse.ingest import queries as ingest
from tillhouse.learning import queries as learning
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        models,
        plans,
        quality,
        dashboard,
        analytics,
        learning,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
