"""Named queries: functions that take a Spark session and a data folder and wire tables to operators and jobs.

Queries that write tables also take an ``output`` folder, which defaults to a new folder
under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.plans import (
    forecasts,
    ingestion,
    league,
    live,
    managers,
    players,
    quality,
)

QUERY_MODULES = (ingestion, quality, league, players, managers, forecasts, live)


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
