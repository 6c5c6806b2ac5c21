"""Report tests using hand-written rows with known results. All emails are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tallyhouse.functions.rules import Like
from tallyhouse.reports import (
    exports,
    limits,
    orders,
    revenue,
    search_performance,
    traffic,
    usage,
)
from tallyhouse.sources.documents import COLLECTIONS, parse_collection
from tests.support import make_df, make_raw_df, rows, utc


@pytest.fixture
def log(spark):
    def make_log_df(*requests):
        records = [
            {
                "id": request_id,
                "email": email,
                "url": url,
                "timestamp": utc(ts),
                "date": utc(ts).date(),
            }
            for request_id, email, url, ts in requests
        ]
        return make_raw_df(spark, "activity_logs", records).fillna(
            "free", "subscription_type"
        )

    return make_log_df


@pytest.fixture
def subscriptions(spark):
    def make_subscriptions_df(*docs):
        records = [
            {"collection": "subscriptions", "doc": json.dumps(doc)} for doc in docs
        ]
        return parse_collection(
            make_raw_df(spark, "app_documents", records), COLLECTIONS["subscriptions"]
        )

    return make_subscriptions_df


def test_recurring_revenue_uses_plan_prices(subscriptions):
    standard = {"type": "standard", "stripeStatus": "active", "amount": 1}
    subscriptions_df = subscriptions(
        *[standard] * 4,
        {**standard, "cancelAtPeriodEnd": True, "canceledAt": 1},
        {**standard, "type": "business"},
        {**standard, "stripeStatus": "canceled", "endedAt": 1},
        {**standard, "stripeStatus": "past_due", "endedAt": 0},
    )
    total_df = revenue.recurring_revenue(subscriptions_df).filter("is_total")
    assert rows(total_df) == [(True, None, 8, 6, 1, 12.5, 5 * 29 + 159, 29)]


def test_churn_fills_missing_months_and_excludes_current_month_from_mean(subscriptions):
    def make_subscription(start, end):
        return {"startDate": utc(start).timestamp(), "endedAt": utc(end).timestamp()}

    subscriptions_df = subscriptions(
        make_subscription("2025-01-31", "2025-03-01"),
        make_subscription("2025-01-01", "2025-04-02"),
        make_subscription("2024-12-02", "2024-12-01"),
    )
    assert rows(revenue.monthly_churn(subscriptions_df, as_of=date(2025, 4, 10))) == [
        (date(2025, 1, 1), 0, 0, None, False, 25.0),
        (date(2025, 2, 1), 2, 0, 0.0, False, 25.0),
        (date(2025, 3, 1), 2, 1, 50.0, False, 25.0),
        (date(2025, 4, 1), 1, 1, 100.0, True, 25.0),
    ]


def test_export_is_attributed_once_and_only_within_same_day(log):
    search_url = "/api/domains/search"
    export_url = "/api/domains/download-csv"
    log_df = log(
        (1, "a", search_url, "2025-01-01T23:59"),
        (2, "a", export_url, "2025-01-02T00:01"),
        (3, "a", search_url, "2025-01-02T01:00"),
        *[(4, "a", export_url, "2025-01-02T20:00")] * 3,
    )
    assert rows(exports.attribute_exports(log_df)) == [("other", 3), ("search", 1)]


def test_reports_accept_custom_features_and_caps(log):
    log_df = log(
        *[(n, "a", "/beta/run", f"2025-01-0{n}") for n in (1, 2, 3)],
        (4, None, "/beta/run", "2025-01-01"),
        (5, "b", "/home", "2025-01-01"),
    )
    beta_rule = Like("/beta/%")
    caps = {
        period: limits.UsageCap(beta_rule, 1, period) for period in ("day", "month")
    }
    assert rows(usage.usage_by_plan(log_df, beta_rule)) == [("free", 4, 1)]
    assert rows(usage.feature_adoption(log_df, {"beta": beta_rule})) == [
        ("beta", "free", 4, 1, 4.0, 50.0, "medium")
    ]
    assert rows(limits.compute_paywall_impact(log_df, caps)) == [
        ("day", 1, "day", 1, 0, 0),
        ("month", 1, "month", 1, 1, 2),
    ]


def test_credit_state_changes_only_when_threshold_is_exceeded(log):
    requests = [
        (0, f"user{count:02}", "/x?y", "2025-01-01")
        for count in (8, 9, 10, 11)
        for _ in range(count)
    ]
    credit_usage_df = limits.compute_monthly_credit_usage(
        log(*requests), {"/x": 1}, {"free": 10, "paid": 100}
    )
    assert rows(credit_usage_df, "credits", "used_pct", "state", "fitting_plan") == [
        (8, 80.0, "ok", "free"),
        (9, 90.0, "warning", "free"),
        (10, 100.0, "warning", "free"),
        (11, 100.0, "over", "paid"),
    ]


def test_task_coverage_counts_joined_pairs_and_never_matches_null_keys(spark):
    orders_df = make_df(spark, "order_id long", zip([1, 2, None]))
    ddl = "order_number long, task_id string, status string, date_done date, assignee_names string"
    tasks_df = make_df(spark, ddl, zip([2, 2, None]))
    assert dict(rows(orders.compute_task_coverage(orders_df, tasks_df))) == {
        "orders_only": 2,
        "tasks_only": 1,
        "both": 2,
    }


def test_session_spanning_midnight_counts_in_full_on_both_days(spark):
    def make_event(session_id, event_date, epoch_seconds):
        return {
            "user_pseudo_id": "v",
            "session_id": session_id,
            "event_name": "scroll",
            "event_date": event_date,
            "event_timestamp": epoch_seconds * 1_000_000,
        }

    events = [
        make_event(1, "20250101", 0),
        make_event(1, "20250102", 12),
        make_event(2, "20250102", 99),
    ]
    events_df = make_raw_df(spark, "web_events", events)
    metrics = ["sessions", "avg_session_duration", "bounce_rate"]
    assert rows(traffic.build_traffic_report(events_df, ["date"], metrics)) == [
        (date(2025, 1, 1), 1, 12.0, 0.0),
        (date(2025, 1, 2), 2, 6.0, 0.5),
    ]
    strict_thresholds = traffic.EngagementThresholds(seconds=12)
    assert rows(
        traffic.build_traffic_report(
            events_df, [], metrics, engagement=strict_thresholds
        )
    ) == [(2, 6.0, 1.0)]


def test_search_position_is_impression_weighted_and_ignores_nulls(spark):
    day = date(2025, 1, 1)
    impressions = [
        ("Free links", 1, 2.0),
        ("Free links", 3, 10.0),
        ("Free links", 6, None),
        ("x", 1, 1.0),
    ]
    records = [
        {
            "data_date": day,
            "query": query,
            "clicks": 1,
            "impressions": count,
            "position": position,
        }
        for query, count, position in impressions
    ]
    query_filters = [search_performance.contains("query", "FREE")]
    report_df = search_performance.build_search_report(
        make_raw_df(spark, "search_impressions", records),
        ["date", "query"],
        day,
        day,
        query_filters,
    )
    assert rows(report_df) == [(day, "Free links", 3, 10, 0.3, 8.0)]
