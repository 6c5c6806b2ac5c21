"""Ready-to-run jobs that each take a SparkSession and a data directory and return a DataFrame.

A plan only wires inputs to library code and supplies the team's default parameters. Plans that
write use a temporary warehouse, so they never modify the data directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    business,
    exports,
    meetings,
    orders,
    projects,
    syncs,
    usage,
    web,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name. Every public function defined in a plan module is a plan."""
    return {
        name: function
        for module in (usage, business, projects, orders, web, meetings, syncs, exports)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
