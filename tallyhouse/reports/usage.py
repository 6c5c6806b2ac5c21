"""Product usage and feature adoption reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    grouping,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import percentage
from tallyhouse.functions.rules import Like, any_of, classify, first_match, tag
from tallyhouse.functions.urls import endpoint
from tallyhouse.operators.frames import global_window
from tallyhouse.operators.ranking import rank_counts, descending_order, top_n
from tallyhouse.reports import product
from tallyhouse.reports.activity import (
    plan,
    count_requests_and_users,
    filter_by_url,
    filter_signed_in,
)


@dataclass(frozen=True)
class Tool:
    """A tool's URL patterns and the rules that map requests to actions. The first match wins."""

    urls: Like
    actions: Mapping[str, Like]
    otherwise: str | None = None


# Tools that consume units, with the URL rules for their actions.
METERED_TOOLS = {
    "google-search": Tool(
        Like("%google-search%"),
        {
            "Load page config": Like("%/google-search/config%"),
            "View results list": Like("%/google-search/list%"),
            "Actual search (consumes units)": product.WEB_SCAN,
        },
        otherwise="View specific result",
    ),
    "unlock": Tool(
        Like("%unlock%"),
        {
            "View unlock history": Like("%/my-unlocks%"),
            "Actual unlock": Like("%/unlock"),
        },
    ),
    "referring-domains": Tool(
        Like("%referring-domains%"),
        {
            "View results list": Like("%/referring-domains/list%"),
            "Trigger scan (check/check-info)": Like("%/referring-domains/check%"),
            "Trigger scan (domains endpoint)": Like("%/check-referring-domains%"),
            "View specific result": Like(
                "%/referring-domains/%", unless=["%list%", "%check%"]
            ),
        },
    ),
}

# Requests that perform an action, as opposed to page views.
KEY_ACTIONS = {
    "unlocks": product.UNLOCK,
    "exports": product.FILE_EXPORT,
    "web_scans": product.WEB_SCAN,
    "link_scans": Like("%/referring-domains/check%", "%/check-referring-domains%"),
}

HIGH_ADOPTION_PCT, LOW_ADOPTION_PCT = 50, 20
RESPONSE_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def plan_segments(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return user and request counts per plan, with overall active user and account totals.

    A user who changed plans is counted in each, so `user_pct` is relative to the sum across plans.
    """
    is_total = col("is_total")
    plan_rollup = (
        logs.groupBy(plan(), "email")
        .count()
        .rollup("plan")
        .agg(
            count_distinct("email").alias("users"),
            F.sum("count").alias("requests"),
            (grouping("plan") == 1).alias("is_total"),
        )
    )
    active_users = F.max(when(is_total, col("users"))).over(global_window())
    return (
        plan_rollup.withColumn("active_users", active_users)
        .filter(~is_total)
        .select(
            "plan",
            "users",
            "requests",
            try_divide("requests", "users").alias("requests_per_user"),
            percentage(col("users"), F.sum("users").over(global_window())).alias(
                "user_pct"
            ),
            "active_users",
            users.agg(count("*")).scalar().alias("accounts"),
        )
    )


def usage_by_plan(logs: DataFrame, url_rule: Like) -> DataFrame:
    """Count requests and users per plan for URLs matching `url_rule`."""
    return count_requests_and_users(filter_by_url(logs, url_rule), plan())


def compute_endpoint_usage(logs: DataFrame) -> DataFrame:
    """Count requests and users per endpoint and plan, including endpoints with no feature."""
    return count_requests_and_users(
        logs, endpoint(col("url")).alias("endpoint"), plan()
    )


def count_tool_actions(
    logs: DataFrame, tools: Mapping[str, Tool] = METERED_TOOLS
) -> DataFrame:
    """Count requests and users per tool, plan and action in a single scan of the logs."""
    url = col("url")
    action = first_match(
        (col("tool") == name, classify(url, tool.actions, tool.otherwise))
        for name, tool in tools.items()
    )
    matched_tools = tag(url, {name: tool.urls for name, tool in tools.items()})
    return count_requests_and_users(
        logs.withColumn("tool", explode(matched_tools)),
        "tool",
        plan(),
        action.alias("action"),
    )


def top_urls(logs: DataFrame, limit: int = 30) -> DataFrame:
    """Rank the most requested URLs."""
    hits = logs.groupBy("url").agg(count("*").alias("hits"))
    return top_n(hits, descending_order("hits", "url"), limit).select(
        "rank", "url", "hits"
    )


def detail_view_leaders(detail_views: DataFrame) -> DataFrame:
    """Rank all users by how often they opened a detail view; ties share a rank."""
    per_user = (
        filter_signed_in(detail_views).groupBy("email").agg(count("*").alias("opens"))
    )
    return per_user.join(broadcast(rank_counts(per_user, "opens")), "opens").select(
        "email",
        "opens",
        "rank",
        col("grand_total").alias("total_opens"),
        col("entrants").alias("total_users"),
    )


def feature_adoption(
    logs: DataFrame, features: Mapping[str, Like] = product.FEATURES
) -> DataFrame:
    """Compute the adoption rate and requests per user for each feature and plan."""
    # Also tag every request with a null feature, whose group counts the plan's active users.
    feature_tags = array_append(tag(col("url"), features), lit(None).cast("string"))
    counts = count_requests_and_users(
        logs.withColumn("feature", explode(feature_tags)), "feature", plan()
    )
    is_total = col("feature").isNull()
    plan_users = F.max(when(is_total, col("users"))).over(Window.partitionBy("plan"))
    adoption_pct = col("adoption_pct")
    band = (
        when(adoption_pct > HIGH_ADOPTION_PCT, "high")
        .when(adoption_pct >= LOW_ADOPTION_PCT, "medium")
        .when(adoption_pct.isNotNull(), "low")
    )
    return (
        counts.withColumn("requests_per_user", try_divide("requests", "users"))
        .withColumn("adoption_pct", percentage(col("users"), plan_users))
        .withColumn("band", band)
        .filter(~is_total)
    )


def compute_usage_before_upgrade(
    logs: DataFrame,
    subscriptions: DataFrame,
    days: int = 30,
    features: Mapping[str, Like] = product.FEATURES,
) -> DataFrame:
    """Summarize feature usage in the `days` days before each user's first subscription date.

    `user_pct` is relative to the subscribers who used any feature in that period.
    """
    upgrades = subscriptions.groupBy("user_id").agg(
        F.min("start_date").alias("upgraded_at")
    )
    request_count = col("count")
    days_before = datediff("upgraded_at", "date")
    # Flag one row per user so the same aggregation can also count distinct users overall.
    is_first = row_number().over(Window.partitionBy("user_id").orderBy("feature")) == 1
    return (
        logs.withColumn("feature", explode(tag(col("url"), features)))
        .groupBy("user_id", "feature", "date")
        .count()
        .join(upgrades, "user_id")
        .filter(days_before.between(1, days))
        .groupBy("user_id", "feature")
        .agg(
            F.sum(request_count).alias("count"),
            F.sum(request_count * days_before).alias("days"),
        )
        .withColumn("is_first", is_first)
        .groupBy("feature")
        .agg(
            count("*").alias("users"),
            F.sum(request_count).alias("requests"),
            (F.sum("days") / F.sum(request_count)).alias("mean_days_before"),
            count_if("is_first").alias("firsts"),
        )
        .withColumn(
            "user_pct", percentage(col("users"), F.sum("firsts").over(global_window()))
        )
        .drop("firsts")
    )


def power_users(
    logs: DataFrame, actions: Mapping[str, Like] = KEY_ACTIONS, limit: int = 20
) -> DataFrame:
    """Rank users by total key actions, with one count column per action type."""
    conditions = {name: rule.matches(col("url")) for name, rule in actions.items()}
    counts = (
        filter_signed_in(logs)
        .filter(any_of(conditions.values()))
        .groupBy("email")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .withColumn("total", sum(map(col, actions)))
    )
    ranked = top_n(counts, descending_order("total", "email"), limit)
    return ranked.select("email", "rank", *actions, "total")


def estimate_response_percentiles(logs: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate response time percentiles per endpoint, with relative rank error 1/`accuracy`."""
    quantiles = list(RESPONSE_QUANTILES.values())
    estimates = percentile_approx(
        col("response_time_ms").cast("double"), quantiles, accuracy
    )
    return (
        logs.filter(col("url").isNotNull() & col("response_time_ms").isNotNull())
        .groupBy(endpoint(col("url")).alias("endpoint"))
        .agg(
            count("*").alias("requests"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(RESPONSE_QUANTILES)
            ],
        )
    )
