"""Registry of queries by name, built from the public functions of each ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barolake.audits import queries as audits
from barolake.models import queries as models
from barolake.operators import queries as operators
from barolake.plans import queries as plans
from barolake.reports import queries as reports
from barolake.streaming import queries as streaming

# A query takes a SparkSession and the root directory of a data lake, and does not modify the lake.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (reports, audits, models, operators, plans, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
