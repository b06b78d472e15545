"""Registry of all jobs and reports that run over a directory of input tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siltless.plans import publication
from siltless.plans.companies import queries as companies
from siltless.plans.stations import queries as stations
from siltless.plans.transactions import queries as transactions
from siltless.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (transactions, companies, stations, streams, publication)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
