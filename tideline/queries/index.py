"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tideline.queries.audit import reports as audit
from tideline.queries.fleet import reports as fleet
from tideline.queries.maintenance import drills, foreign, runs, schedule
from tideline.queries.rows import constraints, estimates, keys, retention
from tideline.queries.stored import archives, layout, lifecycle, loading
from tideline.queries.streams import replays

Query = Callable[[SparkSession, str], DataFrame]

MODULES = [
    *(runs, drills, schedule, foreign),
    *(layout, loading, lifecycle, archives),
    *(keys, constraints, retention, estimates),
    *(fleet, audit, replays),
]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
