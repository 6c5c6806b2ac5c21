"""Tests for status history, queues, audits, search entries and ad hoc reports.

Expected values are computed by hand. All tasks, meetings, emails and domains are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from tallyhouse.operators.range_counts import count_points_in_boxes
from tallyhouse.plans import web
from tallyhouse.reports import catalogue, filters, web_requests
from tallyhouse.reports.searches import compute_demand_by_domain
from tallyhouse.reports.web_requests import SearchRequest, TrafficRequest
from tallyhouse.sync import action_items, integrity, search_entries, task_history
from tallyhouse.transcripts.meetings import MeetingFilter
from tests.support import (
    SimulatedCrash,
    data_files,
    make_df,
    land,
    make_raw_df,
    rows,
    stop_during_commit,
    utc,
)

TODAY = date(2025, 6, 14)


def utc_hour(hour):
    return utc(f"1970-01-01T{hour:02}:00")


@pytest.mark.parametrize("stop_at", [task_history.SPELLS, task_history.HEADS])
def test_status_history_resumes_across_runs_and_crashes(spark, warehouse, stop_at):
    def make_payload(seq, version, status):
        return {
            "fetch_id": seq << 19,
            "fetched_at": utc_hour(9),
            "id": "task",
            "date_updated": version and str(version * 3_600_000),
            "status": {"status": status},
        }

    def extend_history(*payloads):
        return task_history.extend_status_history(
            warehouse, make_raw_df(spark, "task_payloads", payloads)
        )

    extend_history(make_payload(1, 1, "open"), make_payload(2, 3, "open"))
    second_batch = (
        make_payload(3, 2, "stale"),
        make_payload(4, None, None),
        make_payload(5, 4, None),
        make_payload(6, 5, "open"),
    )
    with stop_during_commit(warehouse, stop_at), pytest.raises(SimulatedCrash):
        extend_history(*second_batch)
    extend_history(*second_batch)

    assert extend_history(*second_batch) == 0
    assert rows(warehouse.read(task_history.SPELLS).drop("task_id", "spell_id")) == [
        (1, "open", utc_hour(1), utc_hour(9), None, 8, False),
        (2, None, utc_hour(9), utc_hour(9), "open", 0, False),
        (3, "open", utc_hour(9), None, None, None, True),
    ]


def test_action_items_are_queued_once_keeping_first_occurrence(spark, warehouse):
    def make_meeting(fetch_id, team, *items):
        fields = {"title": f"v{fetch_id}", "team": team, "action_items": items or None}
        return {"fetch_id": fetch_id, "recording_id": 7, **fields}

    def enqueue(*meetings):
        sales_filter = MeetingFilter(teams=["Sales"])
        return action_items.queue_action_items(
            warehouse, make_raw_df(spark, "meetings", meetings), sales_filter
        )

    first_batch = make_meeting(1, "Design", "Call"), make_meeting(
        2, "Sales", " Call ", "Call", " ", None
    )
    assert enqueue(*first_batch) == 1
    second_batch = (
        make_meeting(3, "Sales"),
        make_meeting(4, "Sales", "Call", "call"),
        make_meeting(5, "Sales", *"abc"),
    )
    with stop_during_commit(warehouse, action_items.QUEUE_TABLE), pytest.raises(
        SimulatedCrash
    ):
        enqueue(*second_batch)
    enqueue(*second_batch)

    assert enqueue(*second_batch) == 0
    assert rows(warehouse.read(action_items.QUEUE_TABLE), "meeting", "name") == [
        ("v2", "Call"),
        ("v4", "call"),
        *(("v5", name) for name in "abc"),
    ]


def test_audit_stores_violations_until_fixed(spark, warehouse):
    def replace_table(table, ddl, *records):
        warehouse.replace(table, make_df(spark, ddl, records))

    users_ddl = "id string, email string, company_id string"
    replace_table(
        "users",
        users_ddl,
        ("u1", "a@x.test", "gone"),
        ("u2", "a@x.test", None),
        ("u3", None, None),
    )
    modal_opens = [(1, "u1", "A@x.test")] * 2 + [
        (2, None, "A@x.test"),
        (3, "u2", "a@x.test"),
    ]
    replace_table("modal_opens", "id long, user_id string, email string", *modal_opens)
    files_before = data_files(warehouse.root)

    counts = rows(integrity.run_integrity_checks(warehouse))

    assert len(counts) == 30 and files_before < data_files(warehouse.root)
    assert [row for row in counts if any(row[3:])] == [
        ("reference", "modal_opens", "email", 3, 0, 2, 1),
        ("reference", "modal_opens", "user_id", 3, 1, 0, 0),
        ("reference", "users", "company_id", 3, 2, 1, 1),
        ("unique", "users", "email", 3, 1, 2, 1),
    ]
    assert rows(
        warehouse.read(integrity.FINDINGS_TABLE), "kind", "row_id", "value"
    ) == [
        *(("reference", row_id, "A@x.test") for row_id in "12"),
        ("reference", "u1", "gone"),
        *(("unique", row_id, "a@x.test") for row_id in ("u1", "u2")),
    ]
    replace_table(
        "users", users_ddl, ("u1", "A@x.test", None), ("u2", "a@x.test", None)
    )
    integrity.run_integrity_checks(warehouse)
    assert rows(warehouse.read(integrity.FINDINGS_TABLE)) == []


def test_search_bodies_are_fully_parsed_or_rejected(spark, warehouse):
    def make_body(*elements):
        return json.dumps({"search": json.dumps(elements)})

    entries = [
        {"name": " A.test ", "price": price}
        for price in ("$10", "20.5", 30, "1.", "4\n")
    ]
    bodies = [
        make_body(*entries, {"name": 5}, {"name": " "}, "b.test", None),
        make_body({"name": "a.test"}),
        make_body({"name": "cut.test"})[:-3],
        json.dumps({"search": [{"name": "plain.test"}]}),
        json.dumps({"search": '{"name": "object.test"}'}),
        make_body(),
        None,
    ]
    requests = [
        {
            "id": n,
            "url": "/api/domains/search",
            "request_body": text,
            "timestamp": utc_hour(n),
        }
        for n, text in enumerate(bodies)
    ]
    requests[0]["email"] = "a@x.test"

    counts = search_entries.sync_search_entries(
        warehouse, make_raw_df(spark, "activity_logs", requests * 2)
    )

    assert counts == {"entries": 6, "unreadable": 3}
    assert rows(
        compute_demand_by_domain(warehouse.read(search_entries.SEARCH_ENTRIES))
    ) == [("a.test", 6, 2, 1, 2, 10, 15.25, 20.5, utc_hour(1))]


class TestRangeFilters:
    def test_blocked_range_counts_match_brute_force(self, spark):
        rng = random.Random(4)

        def random_values(count):
            return rng.choices([None, *range(6)], k=count)

        def is_within(value, lower, upper):
            meets_lower = lower is None or (value is not None and value >= lower)
            return meets_lower and (
                upper is None or (value is not None and value <= upper)
            )

        points, boxes = (
            [(n, *random_values(width)) for n in range(90)] for width in (2, 4)
        )
        counts_df = count_points_in_boxes(
            make_df(spark, "box int, x0 long, x1 long, y0 long, y1 long", boxes),
            "box",
            make_df(spark, "id int, x int, y double", points),
            {"x": ("x0", "x1"), "y": ("y0", "y1")},
            box_block=40,
            point_block=25,
        )
        assert rows(counts_df) == [
            (
                n,
                sum(
                    is_within(x, *box[:2]) and is_within(y, *box[2:])
                    for _, x, y in points
                ),
            )
            for n, *box in boxes
        ]

    def test_range_filters_use_latest_metrics(self, spark):
        observations = [
            ("a", 1, 10),
            ("a", 2, 30),
            ("a", 2, 40),
            ("a", 3, None),
            ("b", 1, 39.5),
        ]
        history = [
            {
                "domain": domain,
                "metric": "dr",
                "observed_at": utc_hour(hour),
                "value": value,
            }
            for domain, hour, value in observations
        ]
        parameters = [
            {"minDr": "040", "maxPrice": "1.5"},
            {"minDr": 40, "page": "2"},
            {"minDr": "1", "maxPrice": "900"},
            {"minDr": "50", "maxDr": "10"},
            {"mindr": "1", "page": "2"},
        ]
        logs = [
            {"url": "/api/domains/list?", "query_params": json.dumps(p)}
            for p in parameters
        ]
        metrics = catalogue.get_latest_metrics(
            make_raw_df(spark, "domain_history", history)
        )
        assert rows(
            filters.count_range_filter_results(
                make_raw_df(spark, "activity_logs", logs), metrics
            )
        ) == [
            ("maxDr=10&minDr=50", 1, 0, 0),
            ("maxPrice=900&minDr=1", 1, 0, 0),
            ("minDr=40", 2, 0, 1),
        ]


class TestWebRequests:
    @pytest.mark.parametrize(
        ("given", "day"),
        [
            ("today", 14),
            ("yesterday", 13),
            ("7daysAgo", 7),
            ("2025-06-02", 2),
            (TODAY, 14),
        ],
    )
    def test_resolves_absolute_and_relative_dates(self, given, day):
        assert web_requests.resolve_day(given, TODAY) == date(2025, 6, day)

    @pytest.mark.parametrize(
        ("operator", "clicks"),
        [("equals", 1), ("notEquals", 6), ("contains", 3), ("notContains", 4)],
    )
    def test_filters_exclude_nulls_and_only_substring_filters_ignore_case(
        self, spark, operator, clicks
    ):
        records = [
            {"data_date": date(2025, 6, 13), "query": query, "clicks": 1 << n}
            for n, query in enumerate(["buy", "BUY now", "sell", None])
        ]
        df = make_raw_df(
            spark, "search_impressions", [*records, {**records[0], "data_date": TODAY}]
        )
        request = SearchRequest(filters=[("query", operator, "buy")])
        assert rows(web_requests.answer(request, df, TODAY)) == [
            (1, clicks, 0, None, None)
        ]

    def test_parse_requests_applies_defaults(self):
        text = (
            '{"a": {"kind": "traffic", "dimensions": ["city"], "metrics": ["users"]}}'
        )
        expected = TrafficRequest(["city"], ["users"], "7daysAgo", "today", limit=10)
        assert web_requests.parse_requests(text) == {"a": expected}

    @pytest.mark.parametrize(
        "fields",
        [
            {"kind": "ads"},
            {"metrics": []},
            {"rows": 5},
            {"filters": [["page", "=", "/"]]},
        ],
    )
    def test_invalid_request_is_rejected_at_parse_time(self, fields):
        with pytest.raises(ValueError):
            web_requests.parse_requests(json.dumps({"a": {"kind": "search", **fields}}))


def test_period_comparison_uses_preceding_period(spark, tmp_path):
    clicks = {9: 1_000, 10: 3, 11: 5, 12: 4, 13: 6, 14: 1_000}
    records = [
        {"data_date": date(2025, 6, day), "clicks": n} for day, n in clicks.items()
    ]
    land(tmp_path, "search_impressions", records)
    result = web.period_comparison(
        spark, str(tmp_path), TODAY, 2, ["search"], search_by=["page"]
    )
    assert rows(result.filter("metric = 'clicks'")) == [
        ("search", None, "clicks", 10, 8, 1.25)
    ]
