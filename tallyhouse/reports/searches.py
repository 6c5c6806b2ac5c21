"""Price search reports: how many domains users submit and which users a limit would affect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_set,
    concat,
    count_if,
    inline,
    least,
    lit,
    schema_of_variant,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import json_text
from tallyhouse.functions.numbers import percentage, total, upper_edge
from tallyhouse.functions.text import count_occurrences
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.sequences import exact_median
from tallyhouse.reports import product
from tallyhouse.reports.activity import plan, filter_signed_in

LARGE_SEARCH_THRESHOLD = 200

# The inclusive upper edges of each histogram's buckets.
HISTOGRAM_EDGES = {
    "batch_size": (1, 5, 10, 20, 50, 100, 200),
    "daily_domains": (10, 50, 100, 200, 500, 1000),
    "active_days": (1, 3, 7, 14, 30),
}


def is_search() -> Column:
    """Return whether a request is a price search with a non-null body."""
    return product.PRICE_SEARCH.matches(col("url")) & col("request_body").isNotNull()


def search_size() -> Column:
    """Estimate a search's domain count without parsing the body, by counting `name` keys.

    This overcounts when a domain itself contains `name`.
    """
    return count_occurrences(col("request_body"), "name")


def compute_request_sizes(logs: DataFrame) -> DataFrame:
    """Return each search's estimated size and the exact size parsed from its JSON-encoded list."""
    search_field = json_text.parse_as(col("request_body"), "variant", "$.search")
    searches = with_column_evaluated_once(
        logs.filter(is_search()), "listed", search_field
    )
    search_json = when(
        schema_of_variant("listed") == "STRING", col("listed").cast("string")
    )
    parsed_count = array_size(json_text.parse_as(search_json, "array<variant>"))
    return searches.select(
        "id",
        "email",
        "date",
        search_size().cast("double").alias("domain_count"),
        parsed_count.cast("bigint").alias("parsed_count"),
    )


def users_over_limits(
    logs: DataFrame, request_limit: int = 50, daily_limit: int = 200
) -> DataFrame:
    """Count users who searched, and those who ever exceeded each domain limit."""
    return (
        filter_signed_in(_get_search_sizes(logs))
        .groupBy("email", "date")
        .agg(F.max("size").alias("largest"), F.sum("size").alias("daily"))
        .groupBy("email")
        .agg(F.max("largest").alias("largest"), F.max("daily").alias("daily"))
        .agg(
            F.count("*").alias("searching_users"),
            count_if(col("largest") > request_limit).alias("over_request_limit"),
            count_if(col("daily") > daily_limit).alias("over_daily_limit"),
        )
    )


def compute_volume_histograms(
    logs: DataFrame, edges: Mapping[str, Sequence[int]] = HISTOGRAM_EDGES
) -> DataFrame:
    """Compute per-plan histograms of searches by size and users by daily domains and active days.

    Request bodies are scanned once: searches are aggregated per user and day, then per user, and
    each user row is exploded into its contributions to all three histograms.
    """

    def build_entry(histogram: str, edge: Column, amount: Column | int = 1) -> Column:
        fields = {
            "histogram": histogram,
            "upper_edge": edge.cast("int"),
            "amount": amount,
        }
        return struct(*[lit(value).alias(name) for name, value in fields.items()])

    def bucketize(histogram: str, value: Column) -> Column:
        return build_entry(histogram, upper_edge(value, edges[histogram]))

    size_buckets = {f"up_to_{edge}": lit(edge) for edge in (*edges["batch_size"], None)}
    per_user = (
        _get_search_sizes(logs)
        .withColumn("edge", upper_edge(col("size"), edges["batch_size"]))
        .groupBy("plan", "email", "date")
        .agg(
            bucketize("daily_domains", F.sum("size")).alias("daily"),
            *[
                count_if(col("edge").eqNullSafe(edge)).alias(name)
                for name, edge in size_buckets.items()
            ],
        )
        .groupBy("plan", "email")
        .agg(
            collect_set("daily").alias("daily"),
            bucketize("active_days", F.count("*")).alias("active"),
            *[
                build_entry("batch_size", edge, F.sum(name)).alias(name)
                for name, edge in size_buckets.items()
            ],
        )
    )
    user_entries = when(col("email").isNotNull(), array_append("daily", col("active")))
    histogram_total = F.sum("total").over(Window.partitionBy("histogram", "plan"))
    return (
        per_user.select(
            "plan",
            inline(concat(array(*size_buckets), user_entries.otherwise(array()))),
        )
        .filter(col("amount") > 0)
        .groupBy("histogram", "plan", "upper_edge")
        .agg(F.sum("amount").alias("total"))
        .withColumn("pct", percentage(col("total"), histogram_total))
    )


def plan_gap(
    logs: DataFrame,
    plans: Sequence[str] = product.PLANS,
    base_plan: str = product.FREE,
    comparison_plan: str = product.STANDARD,
) -> DataFrame:
    """Compare activity metrics across plans; `gap` is the ratio of `comparison_plan` to `base_plan`."""
    url = col("url")
    is_sheet_export = product.SHEET_EXPORT.matches(url)
    is_project_request = product.PROJECT_REQUEST.matches(url)
    daily_counts = {
        "searches": F.count("size"),
        "domains": total("size"),
        "large_searches": count_if(col("size") > LARGE_SEARCH_THRESHOLD),
        "search_days": least(F.count("size"), lit(1)),
        "sheet_exports": count_if(is_sheet_export),
        "project_actions": count_if(is_project_request),
    }
    per_user = (
        filter_signed_in(logs)
        .filter(
            col("subscription_type").isin(*plans)
            & (is_search() | is_sheet_export | is_project_request)
        )
        .withColumn("size", when(is_search(), search_size()))
        .groupBy(plan(), "email", "date")
        .agg(*[count.alias(name) for name, count in daily_counts.items()])
        .groupBy("plan", "email")
        .agg(*[F.sum(name).alias(name) for name in daily_counts])
    )
    metrics_by_plan = {name: _build_plan_metrics(col("plan") == name) for name in plans}
    metric_rows = [
        struct(
            lit(metric).alias("metric"),
            *[
                metrics_by_plan[name][metric].cast("double").alias(name)
                for name in plans
            ],
        )
        for metric in metrics_by_plan[base_plan]
    ]
    return (
        per_user.agg(array(*metric_rows).alias("rows"))
        .select(inline("rows"))
        .withColumn("gap", try_divide(comparison_plan, base_plan))
    )


def compute_demand_by_domain(entries: DataFrame) -> DataFrame:
    """Compute entry, search and user counts and quote statistics for each searched domain.

    Entries are aggregated per search and then per user, which avoids distinct counts.
    """
    agg_functions = {
        **dict.fromkeys(["entries", "searches", "quotes"], F.sum),
        "min_quote": F.min,
        "max_quote": F.max,
        "last_searched_at": F.max,
    }
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]
    per_search = entries.groupBy("domain", "email", "request_id").agg(
        F.count("*").alias("entries"),
        lit(1).alias("searches"),
        F.count("quote").alias("quotes"),
        F.min("quote").alias("min_quote"),
        F.max("quote").alias("max_quote"),
        F.max("searched_at").alias("last_searched_at"),
    )
    per_user = per_search.groupBy("domain", "email").agg(*agg_exprs)
    per_domain = per_user.groupBy("domain").agg(
        *agg_exprs, F.count("email").alias("users")
    )
    medians = exact_median(entries, ["domain"], "quote", "median_quote")
    quote_columns = "quotes", "min_quote", "median_quote", "max_quote"
    return per_domain.join(medians, "domain", "left").select(
        "domain", "entries", "searches", "users", *quote_columns, "last_searched_at"
    )


def _get_search_sizes(logs: DataFrame) -> DataFrame:
    return logs.filter(is_search()).select(
        plan(), "email", "date", search_size().alias("size")
    )


def _build_plan_metrics(in_plan: Column) -> dict[str, Column]:
    def sum_for_plan(column: str) -> Column:
        return total(when(in_plan, col(column)))

    def count_users_with(column: str) -> Column:
        return count_if(in_plan & (col(column) > 0))

    def avg_per_user(column: str, activity_column: str | None = None) -> Column:
        return try_divide(
            sum_for_plan(column), count_users_with(activity_column or column)
        )

    return {
        "search_users": count_users_with("searches"),
        "searches": sum_for_plan("searches"),
        "domains": sum_for_plan("domains"),
        "domains_per_user": avg_per_user("domains", activity_column="searches"),
        "search_days_per_user": avg_per_user("search_days", activity_column="searches"),
        "large_search_pct": percentage(
            sum_for_plan("large_searches"), sum_for_plan("searches")
        ),
        "sheet_exports_per_user": avg_per_user("sheet_exports"),
        "project_actions_per_user": avg_per_user("project_actions"),
    }
