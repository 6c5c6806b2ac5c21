"""End-to-end plan tests on small landing zones with hand-computed expected results.

All emails, titles and requests are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pytest import approx

from tallyhouse.plans import discover_plans
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tests.support import land, rows, utc

JUNE_TIMESTAMP = utc("2025-06-02")
SIGNUP = "/auth/google-success"
UNLOCK = "/api/user-unlocks/unlock"


@pytest.fixture
def landed(spark, tmp_path):
    """Provide a factory that writes raw inputs (empty if omitted) and returns a plan runner."""

    def run_plan(plan, *columns):
        return rows(discover_plans()[plan](spark, str(tmp_path)), *columns)

    def write_inputs(**inputs):
        for name in RAW_SCHEMAS:
            land(tmp_path, name, inputs.get(name, []))
        return run_plan

    return write_inputs


def request(user, url, day=0, plan="free", **extra):
    timestamp = JUNE_TIMESTAMP + timedelta(day)
    time_fields = {"timestamp": timestamp, "date": timestamp.date()}
    return {
        "user_id": user,
        "email": user,
        "subscription_type": plan,
        "url": url,
        **time_fields,
        **extra,
    }


def listing(user, *filter_keys, plan="free"):
    params = json.dumps({"pageSize": "50", **dict.fromkeys(filter_keys, "1")})
    return request(user, "/api/domains/list?page=1", plan=plan, query_params=params)


def search(user, size, day=0, plan="free"):
    return request(user, "/api/domains/search", day, plan, request_body="name " * size)


def collection(name, **docs):
    return [
        {"collection": name, "doc_id": key, "doc": json.dumps(docs[key])}
        for key in docs
    ]


def make_subscription(start_day, end_day=None, **extra):
    offsets = {"startDate": start_day, "endedAt": end_day}
    epochs = {
        key: (JUNE_TIMESTAMP + timedelta(day)).timestamp()
        for key, day in offsets.items()
        if day
    }
    return {
        "type": "standard",
        "stripeStatus": "canceled" if end_day else "active",
        **epochs,
        **extra,
    }


class TestFilters:
    def test_score_on_tier_boundary_gets_higher_tier(self, landed):
        counts = {
            "tags": 200,
            "notes": 199,
            "niches": 100,
            "keyword": 99,
            "verified": 30,
        }
        counts |= {"favorites": 29, "blacklist": 10, "sponsored": 9}
        logs = [
            listing(f"u{n}", *(key for key in counts if n < counts[key]))
            for n in range(1000)
        ]
        scores = landed(activity_logs=logs)("filter_adoption_scores", "score", "tier")
        assert [row for row in scores if row[0]] == [
            *[(0.9, "REMOVE"), (1.0, "HIDE"), (2.9, "HIDE"), (3.0, "SECONDARY")],
            *[(9.9, "SECONDARY"), (10.0, "KEEP"), (19.9, "KEEP"), (20.0, "MUST HAVE")],
        ]

    def test_min_and_max_count_as_one_filter_and_null_plan_as_paid(self, landed):
        free_logs = [
            listing("a", "minDr", "maxDr", "tags"),
            listing("a", "maxDr"),
            listing("b"),
        ]
        run = landed(
            activity_logs=[*free_logs, listing("c"), listing("d", "minDr", plan=None)]
        )
        assert ("Dr", 2, 1, 33, 1, 1, 100, 67, 2) in run("filter_usage_by_segment")
        assert ("free", "minDr", 1, 2, 4, 3) in run("filter_usage_by_plan")
        assert run("filter_combinations") == [("free", "Dr+tags", 2, 1, 1, 1 / 4, 2.0)]


def test_projects(landed):
    prospects = {
        "w": ("?", "done"),
        "x": ("p", "done"),
        **dict.fromkeys("yz", ("p", "backlog")),
    }
    run = landed(
        app_documents=[
            *collection("users", u={"email": "a"}),
            *collection("projects", p={"userId": "u"}, q={"userId": "u"}),
            *collection(
                "projectProspects",
                **{
                    key: {"projectId": project_id, "status": status}
                    for key, (project_id, status) in prospects.items()
                },
            ),
            *collection(
                "projectCompletedOrders", **dict.fromkeys("kl", {"projectId": "p"})
            ),
            *collection(
                "subscriptions",
                **dict.fromkeys("st", make_subscription(-9, userId="u")),
            ),
        ],
        activity_logs=[
            request("a", f"/api/projects{suffix}", 10)
            for suffix in ("", "/1", "/1/status")
        ],
    )
    assert run("projects_overview") == [(2, 1, 3, 2)]
    assert run("prospect_funnel") == [("backlog", 2, 50.0), ("done", 2, 50.0)]
    assert run("project_prospect_counts", "prospects", "done") == [(0, 0), (3, 1)]
    assert run("empty_projects", "project_id", "email") == [("q", "a")]
    # The published counts fan out: each prospect counts once per completed order and subscription.
    assert run("top_project_users") == [
        ("a", "standard", 2, 3 * 2 * 2, 1 * 2 * 2, 2, 3, 1)
    ]
    assert run("active_project_users") == [("a", "standard", 2 * 2, 1)]
    assert run("project_endpoint_actions") == [
        (action, 1, 1)
        for action in ("List projects", "Update status config", "View/edit project")
    ]


def test_orders(landed):
    def make_order(order_id, price, status, payment_status):
        state = {"status": status, "paymentStatus": payment_status}
        return {
            "orderId": order_id,
            "price": price,
            "buyerEmail": "feed@bulkbuyer.example",
            **state,
        }

    tasks = [
        ("122", "edits"),
        ("122", "completed"),
        ("7", "completed"),
        ("call back", "someday"),
    ]
    run = landed(
        app_documents=collection(
            "orders",
            a=make_order(122, 100, "done", "paid"),
            b=make_order(5, 30, "sent", "due"),
            c=make_order(None, 7, "created", "due"),
        ),
        task_payloads=[
            {"fetch_id": n, "id": f"t{n}", "name": title, "status": {"status": status}}
            for n, (title, status) in enumerate(tasks)
        ],
    )
    assert run("unified_orders", "order_doc_id", "task_id") == [
        ("a", "t0"),
        ("a", "t1"),
    ]
    assert run("order_coverage") == [("both", 2), ("orders_only", 2), ("tasks_only", 2)]
    assert run("unmatched_orders") == [("created", "due", 1), ("sent", "due", 1)]
    assert run("orders_by_buyer") == [("feed@bulkbuyer.example", 3, 2, 1, 100, 130)]
    assert run("fulfilment_funnel") == [
        ("completed", 7, 2, 50.0),
        ("edits", 5, 1, 25.0),
        ("someday", None, 1, 25.0),
    ]
    assert run("buyer_order_lookup", "lookup", "order_doc_id", "task_id") == [
        *[
            ("buyer", "a", "t0"),
            ("buyer", "a", "t1"),
            ("buyer", "b", None),
            ("buyer", "c", None),
        ],
        *[("order", "a", "t0"), ("order", "a", "t1")],
    ]


def test_subscription_lifetimes(landed):
    spans = {
        "a": (-60, -30),
        "b": (-60, -29),
        "c": (-200, -19),
        "d": (-17, None),
        "e": (-5, -6),
    }
    docs = {key: make_subscription(*span) for key, span in spans.items()}
    run = landed(app_documents=collection("subscriptions", **docs))
    mean_days = (30 + 31 + 181) / 3
    assert run("subscription_lifetimes") == [
        ("standard", 3, approx(mean_days), 31, approx(29 * mean_days / 30), 1, 31, 31)
    ]
    assert run("churn_timing", "bucket", "churned") == [
        ("0-30", 1),
        ("181+", 1),
        ("31-60", 1),
    ]
    assert run("monthly_net_change", "month", "started", "churned", "net") == [
        (date(2024, 11, 1), 1, 0, 1),
        (date(2025, 4, 1), 2, 0, 2),
        (date(2025, 5, 1), 1, 3, -2),
    ]
    assert run("subscription_survival") == [
        ("standard", 30, 4, 1, 0, 3 / 4),
        ("standard", 31, 3, 1, 1, approx(3 / 4 * 2 / 3)),
        ("standard", 181, 1, 1, 0, 0),
    ]


def test_search_volumes(landed):
    free_logs = [
        search("a", 5),
        search("a", 5),
        search("a", 6, 1),
        search("a", 5, 1),
        search("b", 201),
    ]
    run = landed(activity_logs=[*free_logs, search("c", 333, plan="standard")])
    histograms = run(
        "search_volume_histograms", "plan", "histogram", "upper_edge", "total"
    )
    assert [row[1:] for row in histograms if row[0] == "free"] == [
        *[("active_days", 1, 1), ("active_days", 3, 1)],
        *[("batch_size", 5, 3), ("batch_size", 10, 1), ("batch_size", None, 1)],
        *[
            ("daily_domains", 10, 1),
            ("daily_domains", 50, 1),
            ("daily_domains", 500, 1),
        ],
    ]
    assert ("domains_per_user", 111, 333, None, 3) in run("plan_gap")
    assert run("users_over_limits") == [(2, 1, 1)]
    assert run("starter_tier_fit", "search_size", "tier") == [
        (6, "free"),
        (201, "standard"),
    ]


def test_unlocks(landed):
    logs = [
        *[request("a", UNLOCK)] * 3,
        request("a", UNLOCK, 1),
        *[request("b", UNLOCK)] * 2,
    ]
    modal_opens = [request("a", None)] * 20 + [request("b", None)] * 9
    run = landed(activity_logs=logs, modal_opens=modal_opens)
    assert run("unlock_demand") == [
        ("1", 1, 2, 1, 0, 0, 0),
        ("2", 1, 4, 2, 1, 1, 50),
        ("3+", 0, 0, 0, 0, 0, None),
        ("all", 2, 6, 3, 1, 1, approx(100 / 3)),
    ]
    assert run("view_to_unlock_segments") == [("low", 1, 9), ("moderate", 1, 20)]
    assert run("power_users", "rank", "email", "total") == [(1, "a", 4), (2, "b", 2)]


def test_signup_journeys(landed):
    visits = {"v": ["/", "/pricing", SIGNUP, "/app"], "w": ["/", "/blog"]}
    views = [
        {
            **{
                "user_pseudo_id": visitor,
                "user_id": visitor,
                "session_id": 1,
                "page_path": page,
            },
            **{"event_name": "page_view", "event_timestamp": step * 1_800_000_000},
            "traffic_source": {"source": "later" if step else "ads", "medium": "cpc"},
        }
        for visitor, pages in visits.items()
        for step, page in enumerate(pages)
    ]
    run = landed(
        web_events=views, app_documents=collection("subscriptions", s={"userId": "v"})
    )
    assert run("signup_journeys", "seconds_to_signup", "source", "path") == [
        (3600, "ads", "/ > /pricing")
    ]
    assert run("acquisition_channels") == [("ads", "cpc", 2, 1, 0.5, 1, 1)]
    assert run("page_signup_probability") == [
        ("/", 2, approx(0.5)),
        (SIGNUP, 1, 1),
        ("/blog", 1, 0),
        ("/pricing", 1, 1),
    ]


def test_account_is_retained_through_last_active_week(landed):
    users = collection(
        "users", **dict.fromkeys("abc", {"createdAt": "2025-06-08T23:00:00Z"})
    )
    logs = [request("a", "/", 6), request("b", "/", 6), request("b", "/", 14)]
    run = landed(app_documents=users, activity_logs=logs)
    assert run(
        "signup_cohort_retention", "week_no", "accounts", "active", "remaining"
    ) == [
        (0, 3, 2, 2),
        (1, 3, 0, 1),
        (2, 3, 1, 1),
    ]


def test_stale_price_churn_and_monthly_snapshots(landed):
    prices = [(-40, 10), (3, 15), (3, 20), (6, 20)]
    run = landed(
        domain_history=[
            {
                "domain": "d",
                "metric": "price",
                "observed_at": JUNE_TIMESTAMP + timedelta(day),
                "value": value,
            }
            for day, value in prices
        ],
        modal_opens=[
            request("u", None, day, id=day, domain="d") for day in (-41, 1, 1, 2, 3, 6)
        ],
        app_documents=collection(
            "subscriptions",
            s=make_subscription(1, 2, userId="u"),
            t=make_subscription(-50, userId="u"),
        ),
    )
    assert run("stale_price_churn") == [
        ("standard", "active", 1, 1, 3, 2, approx(200 / 3)),
        ("standard", "churned", 1, 1, 1, 1, 100),
    ]
    assert run("catalogue_monthly_snapshots", "month", "price", "min_price") == [
        (date(2025, 4, 1), 10, 10),
        (date(2025, 5, 1), 10, None),
        (date(2025, 6, 1), 20, 20),
    ]
