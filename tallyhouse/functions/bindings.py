"""Let bindings for reusing a value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `func` references it, even inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
