"""Query entry points. Each takes a SparkSession and a ``path`` and returns a DataFrame.

``path`` is a directory of extracts or the root of a lake. Queries read stored tables from a lake,
or derive the tables they need from extracts. ``as_of`` is the timestamp used as the current time.

Queries that persist tables write them to the lake at ``output`` and return the data read back
from it. By default, ``output`` is a new lake in the session's shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    audits,
    customers,
    gold,
    history,
    loads,
    models,
    monitoring,
    quality,
    sales,
    silver,
    streams,
)

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    pipeline_modules = (loads, silver, history, gold, streams, quality)
    reporting_modules = (audits, sales, customers, models, monitoring)
    return {
        name: member
        for module in (*pipeline_modules, *reporting_modules)
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
