"""Visitor journeys from first touch to signup and subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.markov import compute_hitting_probability
from tallyhouse.operators.sequences import exact_median, with_lag
from tallyhouse.scratch import materialize
from tallyhouse.sources.web_events import VISITOR_ID, is_page_view, get_event_param

SIGNUP_PAGE = "/auth/google-success"
CHANNEL_COLUMNS = ["source", "medium"]
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
PATH_SEPARATOR = " > "


def get_signup_events(events: DataFrame, signup_page: str = SIGNUP_PAGE) -> DataFrame:
    """Return events whose page location contains the signup page, with their traffic source."""
    return events.filter(get_event_param("page_location").contains(signup_page)).select(
        VISITOR_ID, "event_timestamp", "traffic_source.source"
    )


def get_first_touches(events: DataFrame, signup_page: str = SIGNUP_PAGE) -> DataFrame:
    """Return each visitor's first-touch channel, `first_seen` and `signed_up` (in microseconds)."""
    # Break timestamp ties by source and then medium, ascending with nulls last.
    touch_fields = [col("event_timestamp")]
    for name in CHANNEL_COLUMNS:
        value = col("traffic_source")[name]
        touch_fields += [value.isNull(), value.alias(name)]
    is_signup = is_page_view() & (col("page_path") == signup_page)
    return (
        events.filter(col(VISITOR_ID).isNotNull())
        .groupBy(VISITOR_ID)
        .agg(
            F.min(struct(*touch_fields)).alias("touch"),
            F.min(when(is_signup, col("event_timestamp"))).alias("signed_up"),
        )
        .select(
            VISITOR_ID,
            col("touch.event_timestamp").alias("first_seen"),
            "signed_up",
            *[f"touch.{name}" for name in CHANNEL_COLUMNS],
        )
    )


def signup_journeys(events: DataFrame, signup_page: str = SIGNUP_PAGE) -> DataFrame:
    """Build the ordered path of pages that each converted visitor viewed before signing up.

    Paths are built in hourly buckets, so no single task sorts all of a visitor's page views.
    """
    signups = materialize(
        get_first_touches(events, signup_page).dropna(subset="signed_up"), "signups"
    )
    event_time = col("event_timestamp")
    pre_signup_views = (
        join_null_safe(
            _filter_page_views(events),
            signups.select(VISITOR_ID, "signed_up"),
            [VISITOR_ID],
        )
        .filter(event_time < col("signed_up"))
        .select(VISITOR_ID, event_time, "page_path")
        .distinct()
    )
    paths = (
        pre_signup_views.groupBy(VISITOR_ID, _hour_bucket(event_time).alias("hour"))
        .agg(
            count("*").alias("pages"),
            _concat_in_order(event_time, "page_path").alias("path"),
        )
        .groupBy(VISITOR_ID)
        .agg(
            F.sum("pages").alias("pages"),
            _concat_in_order("hour", "path").alias("path"),
        )
    )
    return signups.join(paths, VISITOR_ID, "left").select(
        VISITOR_ID,
        timestamp_micros("first_seen").alias("first_seen"),
        timestamp_micros("signed_up").alias("signup_at"),
        (_micros_to_signup() / MICROS_PER_SECOND).alias("seconds_to_signup"),
        "source",
        coalesce("pages", lit(0)).alias("pages_before"),
        null_to_empty(col("path")).alias("path"),
    )


def acquisition_channels(
    events: DataFrame, subscriptions: DataFrame, signup_page: str = SIGNUP_PAGE
) -> DataFrame:
    """Compare first-touch channels by signup and subscription conversions."""
    subscriber_ids = subscriptions.select("user_id").distinct()
    subscribers = (
        join_null_safe(
            _get_visitor_user_pairs(events), subscriber_ids, ["user_id"], "left_semi"
        )
        .select(VISITOR_ID, lit(True).alias("subscribed"))
        .distinct()
    )
    visitors = get_first_touches(events, signup_page).join(
        subscribers, VISITOR_ID, "left"
    )
    hours_to_signup = (_micros_to_signup() / MICROS_PER_HOUR).alias("hours")
    visitors = materialize(
        visitors.select(*CHANNEL_COLUMNS, hours_to_signup, "subscribed"), "visitors"
    )
    counts = visitors.groupBy(*CHANNEL_COLUMNS).agg(
        count("*").alias("visitors"),
        count("hours").alias("signups"),
        count("subscribed").alias("subscribers"),
    )
    medians = exact_median(visitors, CHANNEL_COLUMNS, "hours", "median_hours_to_signup")
    return join_null_safe(counts, medians, CHANNEL_COLUMNS, "left").select(
        *CHANNEL_COLUMNS,
        "visitors",
        "signups",
        (col("signups") / col("visitors")).alias("signup_rate"),
        "median_hours_to_signup",
        "subscribers",
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group visitors that share an account, directly or transitively, into identities.

    Each visitor is first mapped to one representative account. Only visitors with multiple accounts
    then add edges, so the connected components graph is far smaller than the set of sign-ins.
    """
    links = (
        events.filter(col(VISITOR_ID).isNotNull())
        .select(VISITOR_ID, "user_id")
        .distinct()
    )
    links = materialize(links, "sign-ins")
    visitor_nodes = links.groupBy(VISITOR_ID).agg(F.min("user_id").alias("node"))
    edges = join_null_safe(links.dropna(), visitor_nodes.dropna(), [VISITOR_ID]).select(
        "node", "user_id"
    )
    components = connected_components(edges)

    def with_component(nodes: DataFrame) -> DataFrame:
        labelled = join_null_safe(nodes, components, ["node"], "left")
        return labelled.withColumn("component", coalesce("component", "node")).drop(
            "node"
        )

    visitor_components = with_component(visitor_nodes.dropna())
    account_components = with_component(
        links.select(col("user_id").alias("node")).dropna().distinct()
    )
    identities = (
        visitor_components.unionByName(account_components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min(VISITOR_ID).alias("identity_id"),
            count(VISITOR_ID).alias("visitors"),
            count_if(col(VISITOR_ID).isNull()).alias("accounts"),
        )
    )
    anonymous_visitors = visitor_nodes.filter(col("node").isNull()).select(
        VISITOR_ID,
        col(VISITOR_ID).alias("identity_id"),
        lit(1).alias("visitors"),
        lit(0).alias("accounts"),
    )
    identified_visitors = join_null_safe(
        visitor_components, identities, ["component"]
    ).drop("component")
    return identified_visitors.unionByName(anonymous_visitors)


def count_page_transitions(
    events: DataFrame, goal_page: str = SIGNUP_PAGE
) -> DataFrame:
    """Count page-to-page transitions within sessions, up to the first view of the goal page.

    A session's first view has a null `previous_page_path`.
    """
    session_keys = [VISITOR_ID, "session_id"]
    sort_keys = ["event_timestamp", "page_path"]
    views = (
        _filter_page_views(events)
        .filter(col("session_id").isNotNull())
        .select(*session_keys, *sort_keys)
    )
    goal_times = (
        views.filter(col("page_path") == goal_page)
        .groupBy(*session_keys)
        .agg(F.min("event_timestamp").alias("goal_time"))
    )
    event_time = col("event_timestamp")
    goal_time = col("goal_time")
    is_after_goal = (event_time > goal_time) | (
        (event_time == goal_time) & (col("page_path") > goal_page)
    )
    views_until_goal = (
        join_null_safe(views.distinct(), goal_times, session_keys, "left")
        .filter(goal_time.isNull() | ~is_after_goal)
        .drop("goal_time")
    )
    lagged = with_lag(
        views_until_goal,
        session_keys,
        sort_keys,
        _hour_bucket(event_time),
        ["page_path"],
    )
    return lagged.groupBy("previous_page_path", "page_path").agg(
        count("*").alias("moves")
    )


def compute_signup_probability(
    events: DataFrame, goal_page: str = SIGNUP_PAGE
) -> DataFrame:
    """Compute each page's probability of reaching the goal in a Markov chain of observed transitions."""
    transitions = count_page_transitions(events, goal_page).toDF(
        "source", "target", "weight"
    )
    return compute_hitting_probability(transitions, goal_page).toDF(
        "page_path", "views", "probability"
    )


def _filter_page_views(events: DataFrame) -> DataFrame:
    has_visitor_and_page = col(VISITOR_ID).isNotNull() & col("page_path").isNotNull()
    return events.filter(is_page_view() & has_visitor_and_page)


def _get_visitor_user_pairs(events: DataFrame) -> DataFrame:
    has_visitor_and_user = col(VISITOR_ID).isNotNull() & col("user_id").isNotNull()
    return events.filter(has_visitor_and_user).select(VISITOR_ID, "user_id").distinct()


def _micros_to_signup() -> Column:
    return col("signed_up") - col("first_seen")


def _hour_bucket(micros: Column) -> Column:
    return floor(micros / MICROS_PER_HOUR)


def _concat_in_order(sort_key: Column | str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(sort_key, text_col)))[text_col], PATH_SEPARATOR
    )
