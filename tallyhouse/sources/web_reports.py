"""Parse responses from the traffic and search reporting services into named, typed columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
)

from tallyhouse.functions.casts import as_double, as_long, compact_date
from tallyhouse.functions.json_text import parse_as
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.frames import with_column_evaluated_once

DATE_RANGE_COLUMNS = ("start_date", "end_date")
MAX_TITLE_LENGTH = 500


@dataclass(frozen=True)
class ReportSpec:
    """Column names for a report's positional dimension and metric values.

    A report by `date` is a daily time series. Any other is a snapshot of the requested date range.
    If `keyed` is set, the dimensions form a unique key and a response with duplicates is invalid.
    """

    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    keyed: bool = False

    @property
    def is_daily(self) -> bool:
        """Whether the report has one row per date."""
        return self.dimensions == ("date",)


TRAFFIC_REPORTS = {
    "traffic_daily": ReportSpec(
        ("date",),
        (
            "sessions",
            "total_users",
            "new_users",
            "pageviews",
            "avg_session_duration",
            "bounce_rate",
            "engaged_sessions",
        ),
    ),
    "traffic_pages": ReportSpec(
        ("page_path", "page_title"),
        ("pageviews", "users", "avg_session_duration", "bounce_rate"),
    ),
    "traffic_sources": ReportSpec(
        ("source", "medium", "campaign"),
        ("sessions", "users", "new_users", "bounce_rate"),
        keyed=True,
    ),
    "traffic_countries": ReportSpec(
        ("country", "city"), ("sessions", "users", "pageviews"), keyed=True
    ),
}

SEARCH_METRICS = ("clicks", "impressions", "ctr", "position")
SEARCH_REPORTS = {
    f"search_{dimension}": ReportSpec((dimension,), SEARCH_METRICS)
    for dimension in ("date", "query", "page", "country", "device")
}

# Service -> (reporting lag, retention period), both in days.
SERVICE_WINDOWS = {"traffic": (1, 365), "search": (3, 480)}

_FRACTIONAL_METRICS = {"avg_session_duration", "bounce_rate", "ctr", "position"}
_TRAFFIC_DIMENSION_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "date": compact_date,
    "page_title": lambda title: empty_to_null(title.substr(1, MAX_TITLE_LENGTH)),
    "campaign": lambda campaign: coalesce(campaign, lit("(not set)")),
}
_VALUES_SCHEMA = "array<struct<value: string>>"


def get_request_range(
    service: str, as_of: date, days: int | None = 30
) -> tuple[date, date]:
    """Return the date range to request: the last `days`, or the full retention period if None."""
    lag_days, retention_days = SERVICE_WINDOWS[service]
    return as_of - timedelta(
        retention_days if days is None else days
    ), as_of - timedelta(lag_days)


def traffic_rows(payloads: DataFrame, name: str) -> DataFrame:
    """Return the rows of all valid responses for a traffic report. Unparseable values are null."""
    report = TRAFFIC_REPORTS[name]

    def parse_dimensions(row: Column) -> Column:
        values = []
        for position, dimension in enumerate(report.dimensions):
            raw_value = get(row["dimension_values"], position)["value"]
            parser = _TRAFFIC_DIMENSION_PARSERS.get(dimension)
            values.append((parser(raw_value) if parser else raw_value).alias(dimension))
        return struct(*values)

    responses = _parse_responses(
        payloads,
        name,
        f"dimension_values: {_VALUES_SCHEMA}, metric_values: {_VALUES_SCHEMA}",
    )
    if report.keyed:
        # Serialize the keys so that `array_distinct` uses a hash set, not pairwise comparison.
        keys = transform("rows", lambda row: to_json(parse_dimensions(row)))
        responses = responses.filter(
            array_size(array_distinct(keys)) == array_size("rows")
        )
    metrics = [
        _cast_metric(metric, get("row.metric_values", position)["value"]).alias(metric)
        for position, metric in enumerate(report.metrics)
    ]
    dimensions = [
        parse_dimensions(col("row"))[key].alias(key) for key in report.dimensions
    ]
    report_df = _explode_report_rows(responses, report, [*dimensions, *metrics])
    return report_df.dropna(subset="date") if report.is_daily else report_df


def search_rows(payloads: DataFrame, name: str) -> DataFrame:
    """Return the rows of a search report's responses, dropping null keys. Missing metrics are 0."""
    report = SEARCH_REPORTS[name]
    (dimension,) = report.dimensions
    metric_fields = ", ".join(f"{metric}: string" for metric in report.metrics)
    responses = _parse_responses(
        payloads, name, f"keys: array<string>, {metric_fields}"
    )
    metrics = [
        coalesce(_cast_metric(metric, col("row")[metric]), lit(0)).alias(metric)
        for metric in report.metrics
    ]
    report_df = _explode_report_rows(
        responses, report, [get("row.keys", 0).alias(dimension), *metrics]
    )
    return report_df.dropna(subset=dimension)


def _cast_metric(name: str, text: Column) -> Column:
    return as_double(text) if name in _FRACTIONAL_METRICS else as_long(text)


def _parse_responses(payloads: DataFrame, name: str, row_fields: str) -> DataFrame:
    rows = parse_as(col("body"), f"array<struct<{row_fields}>>", "$.rows")
    return with_column_evaluated_once(
        payloads.filter(col("report") == name), "rows", rows
    )


def _explode_report_rows(
    responses: DataFrame, report: ReportSpec, columns: list[Column]
) -> DataFrame:
    range_columns = () if report.is_daily else DATE_RANGE_COLUMNS
    if range_columns:
        responses = responses.dropna(subset=range_columns)
    return responses.select(
        "*", posexplode("rows").alias("list_position", "row")
    ).select(
        "site",
        *range_columns,
        *columns,
        col("fetched_at").alias("synced_at"),
        "payload_id",
        "list_position",
    )
