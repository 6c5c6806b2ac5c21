"""Ad hoc traffic and search reports with configurable dimensions, date range and row limit."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.ranking import descending_order, top_n
from tallyhouse.reports import search_performance, traffic

# Comparison operators for search filters. A null dimension value never matches any of them.
OPERATORS: Mapping[str, Callable[[str, str], Column]] = {
    "equals": lambda dimension, text: col(dimension) == text,
    "notEquals": lambda dimension, text: col(dimension) != text,
    "contains": search_performance.contains,
    "notContains": lambda dimension, text: ~search_performance.contains(
        dimension, text
    ),
}

_RELATIVE_DAY_ALIASES = {"today": "0daysAgo", "yesterday": "1daysAgo"}
_MIN_DIMENSION_COLUMNS = 3


def resolve_day(day: date | str, as_of: date) -> date:
    """Resolve an ISO date, or `today`, `yesterday` or e.g. `30daysAgo` relative to `as_of`."""
    text = _RELATIVE_DAY_ALIASES.get(day, str(day))
    if relative_match := re.fullmatch(r"([0-9]+)daysAgo", text):
        return as_of - timedelta(int(relative_match[1]))
    return date.fromisoformat(text)


@dataclass(frozen=True)
class TrafficRequest:
    """A request for any `traffic.METRICS` by event columns, from `start` to `end` inclusive."""

    reads: ClassVar[str] = "web_events"

    dimensions: Sequence[str]
    metrics: Sequence[str]
    start: date | str = "7daysAgo"
    end: date | str = "today"
    limit: int = 10

    def __post_init__(self):
        _validate_choices("metric", self.metrics or [None], traffic.METRICS)

    def totals(self, events: DataFrame, start: date, end: date) -> DataFrame:
        """Compute the full report, without applying the row limit."""
        return traffic.build_traffic_report(
            events, self.dimensions, self.metrics, start, end
        )


@dataclass(frozen=True)
class SearchRequest:
    """A request for search metrics grouped by `dimensions`, or overall totals if there are none.

    Each filter is a (dimension, operator, expression) triple, with an operator from `OPERATORS`.
    Filters are combined with AND.
    """

    reads: ClassVar[str] = "search_impressions"

    dimensions: Sequence[str] = ()
    metrics: Sequence[str] = search_performance.METRICS
    start: date | str = "7daysAgo"
    end: date | str = "yesterday"
    limit: int = 25
    filters: Sequence[Sequence[str]] = ()

    def __post_init__(self):
        _validate_choices("metric", self.metrics or [None], search_performance.METRICS)
        _validate_choices(
            "operator", [operator for _, operator, _ in self.filters], list(OPERATORS)
        )

    def totals(self, impressions: DataFrame, start: date, end: date) -> DataFrame:
        """Compute the full report, without applying the row limit."""
        conditions = [
            OPERATORS[operator](name, text) for name, operator, text in self.filters
        ]
        return search_performance.build_search_report(
            impressions, self.dimensions, start, end, conditions, keep_withheld=True
        )


Request = TrafficRequest | SearchRequest
_REQUEST_TYPES = {"traffic": TrafficRequest, "search": SearchRequest}


def parse_requests(json_text: str) -> dict[str, Request]:
    """Parse a JSON object of named requests, each with its fields and a `kind`."""
    requests = {}
    for name, fields in json.loads(json_text).items():
        _validate_choices(
            "kind", [kind := fields.pop("kind", None)], list(_REQUEST_TYPES)
        )
        try:
            requests[name] = _REQUEST_TYPES[kind](**fields)
        except TypeError as exc:
            raise ValueError(f"Request {name!r} has the wrong fields: {exc}") from exc
    return requests


def answer(request: Request, source: DataFrame, as_of: date) -> DataFrame:
    """Return a request's top rows with a `rank`, ordered by its first metric, then dimensions."""
    start = resolve_day(request.start, as_of)
    end = resolve_day(request.end, as_of)
    if start > end:
        raise ValueError(f"The range begins on {start}, after its end on {end}.")
    order = descending_order(request.metrics[0], *request.dimensions)
    top_rows = top_n(request.totals(source, start, end), order, request.limit)
    return top_rows.select("rank", *request.dimensions, *request.metrics)


def run_requests(
    requests: Mapping[str, Request],
    read_source: Callable[[str], DataFrame],
    as_of: date,
) -> DataFrame:
    """Run named requests and union the results in long format, with one row per metric.

    Dimension values go in `dim_1`, `dim_2`, etc. `read_source` loads an input by name. Each request
    scans only the date range and columns it needs.
    """
    num_dimensions = max(
        _MIN_DIMENSION_COLUMNS,
        *(len(request.dimensions) for request in requests.values()),
    )
    dim_cols = [f"dim_{n + 1}" for n in range(num_dimensions)]

    def run_and_unpivot(request: Request) -> DataFrame:
        dim_pairs = zip_longest(
            map(col, request.dimensions), dim_cols, fillvalue=lit(None)
        )
        id_cols = [
            "rank",
            *(value.cast("string").alias(dim_col) for value, dim_col in dim_pairs),
        ]
        metrics = [col(name).cast("double").alias(name) for name in request.metrics]
        return answer(request, read_source(request.reads), as_of).unpivot(
            id_cols, metrics, "metric", "value"
        )

    results = union_with_label(
        {name: run_and_unpivot(request) for name, request in requests.items()},
        "request",
    )
    return results.select("request", "rank", "metric", *dim_cols, "value")


def _validate_choices(
    label: str, values: Sequence[str | None], choices: Sequence[str]
) -> None:
    for value in values:
        if value not in choices:
            raise ValueError(
                f"A {label} must be one of {', '.join(choices)}, not {value!r}."
            )
