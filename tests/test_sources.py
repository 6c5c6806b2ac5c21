"""Tests for the raw input parsers. All titles, emails, payloads and keys are synthetic."""

from __future__ import annotations

import base64
import csv
import hmac
import json
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.sources import document_fields, ux, web_reports
from tallyhouse.sources.column_types import translate_schema
from tallyhouse.sources.documents import COLLECTIONS, parse_collection
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.task_titles import with_order_fields
from tallyhouse.sources.webhooks import verify_deliveries
from tests.support import column, executed_plan, make_df, make_raw_df, rows

TITLES = {
    "101, Guest Post, a.example, $250.505, a@x.test": (
        1,
        101,
        "Guest Post",
        "a.example",
        "250.51",
    ),
    'ACTION REQUIRED! 102, Link, b.example, 90, a@x.test"': (
        1,
        102,
        "Link",
        "b.example",
        "90",
    ),
    "103, Link , c.example, $., a@x.test": (1, 103, "Link", "c.example", None),
    "ID 104, d.example, $75, a@x.test": (2, 104, None, "d.example", "75"),
    "105 rush e.example $300 a@x.test": (3, 105, None, "e.example", "105"),
    "106, Link, f.example, $1.2.3, a@x.test": (3, 106, None, "f.example", "106"),
    "107, Link, g.example, $123456789, a@x.test": (1, 107, "Link", "g.example", None),
    "call a@x.test": (3, None, None, "x.test", None),
}


def make_documents_df(spark, *docs, collection="users"):
    records = [
        {"doc_id": f"d{n}", "collection": collection, "doc": doc}
        for n, doc in enumerate(docs)
    ]
    return make_raw_df(spark, "app_documents", records)


def test_titles_are_parsed_with_first_matching_format(spark):
    parsed_df = with_order_fields(make_df(spark, "name string", zip([*TITLES, "misc"])))
    assert {row[0]: row[1:] for row in rows(parsed_df)} == {
        "misc": (3, None, None, None, None, None),
        **{
            title: (*fields, amount and Decimal(amount), "a@x.test")
            for title, (*fields, amount) in TITLES.items()
        },
    }


def test_translate_schema_widens_unsigned_types_and_defaults_to_string():
    schema = translate_schema(
        {"a": "Nullable(UInt32)", "b": "UInt64", "c": "Array(Int8)"}
    )
    assert schema.simpleString() == "struct<a:bigint,b:decimal(20,0),c:string>"


def test_landing_zone_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "not_found_domains.jsonl").write_text(
        '{"domain": "a.example"}\n{"domain": "cut'
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        Landing(spark, str(tmp_path)).read("not_found_domains").collect()


def test_defaults_apply_only_to_missing_fields(spark):
    users_df = make_documents_df(
        spark,
        '{"balance": "1.5"}',
        '{"balance": null}',
        '{"balance": "n/a"}',
        "{}",
        "[",
    )
    parsed_df, defaulted_df = (
        parse_collection(users_df, COLLECTIONS["users"], use_defaults)
        for use_defaults in (False, True)
    )
    assert [row[1] for row in rows(parsed_df, "id", "balance")] == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert [row[1] for row in rows(defaulted_df, "id", "balance")] == [
        1.5,
        None,
        None,
        0,
        0,
    ]


def test_export_uses_union_of_document_keys_as_columns(spark, tmp_path):
    docs = [
        '{"b": {"x": [1]}, "B": true}',
        '{"a.b": "two\\nlines", "n": null}',
        '{"skipped": 1}',
    ]
    source_df = make_documents_df(spark, *docs, collection="../c")

    columns_by_collection = document_fields.export_collections(
        source_df, str(tmp_path), limit=2
    )

    assert columns_by_collection == {"../c": ["_id", "B", "a.b", "b", "n"]}
    with next(tmp_path.glob("csv/*/*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [
            columns_by_collection["../c"],
            ["d0", "true", "", '{"x":[1]}', ""],
            ["d1", "", "two\nlines", "", ""],
        ]
    with next(tmp_path.glob("json/*/part-*")).open() as file:
        assert list(map(json.loads, file)) == [
            {"_id": "d0", "B": "true", "b": '{"x":[1]}'},
            {"_id": "d1", "a.b": "two\nlines", "n": None},
        ]


def test_export_handles_very_wide_collection(spark, tmp_path):
    wide_doc = {f"key{n:05}": f'"{n}",' for n in range(16_400)}
    source_df = make_documents_df(spark, json.dumps(wide_doc), "{}", collection="wide")

    document_fields.export_collections(source_df, str(tmp_path))

    csv_records = []
    for path in tmp_path.glob("csv/wide/*.csv"):
        with path.open(newline="") as file:
            csv_records += csv.DictReader(file)
    assert sorted(csv_records, key=lambda record: record["_id"]) == [
        {"_id": "d0", **wide_doc},
        {"_id": "d1", **dict.fromkeys(wide_doc, "")},
    ]
    json_lines = "".join(
        path.read_text() for path in tmp_path.glob("json/wide/part-*")
    ).splitlines()
    assert list(map(json.loads, sorted(json_lines))) == [
        {"_id": "d0", **wide_doc},
        {"_id": "d1"},
    ]


def test_snapshot_uses_first_entry_of_last_non_empty_metric_group(spark):
    def make_traffic_group(*counts):
        return {
            "metricName": "Traffic",
            "information": [{"totalSessionCount": n} for n in counts],
        }

    bodies = [
        [make_traffic_group(1), 5, make_traffic_group("2", 3), make_traffic_group()],
        [make_traffic_group()],
        make_traffic_group(4),
    ]
    payloads = [
        {"report": "ux", "num_days": 0, "body": json.dumps(body)} for body in bodies
    ]
    snapshots_df = ux.build_table_rows(
        ux.parse_payloads(make_raw_df(spark, "report_payloads", payloads)), ux.SNAPSHOTS
    )
    assert rows(snapshots_df, "period_hours", "total_sessions", "rage_clicks") == [
        (24, 2, 0)
    ]


def test_request_range_accounts_for_service_reporting_lag():
    today = date(2025, 6, 16)
    assert web_reports.get_request_range("traffic", today) == (
        date(2025, 5, 17),
        date(2025, 6, 15),
    )
    assert web_reports.get_request_range("search", today, None) == (
        date(2024, 2, 22),
        date(2025, 6, 13),
    )


class TestWebhookSignatures:
    KEY = b"another made-up key"
    SECRET = base64.b64encode(KEY).decode()

    @pytest.fixture
    def deliveries(self, spark):
        digest = base64.b64encode(hmac.digest(self.KEY, b"m.1.{}", "sha256")).decode()
        headers = {
            "webhook_id": "m",
            "webhook_timestamp": "1",
            "signature": f"v1,x v1,{digest}",
        }
        return make_raw_df(
            spark,
            "webhook_deliveries",
            [{**headers, "payload": p} for p in (b"{}", b"{} ")],
        )

    @pytest.mark.parametrize("prefix", ["", "whsec_"])
    def test_secret_prefix_is_optional(self, deliveries, prefix):
        verified_df = verify_deliveries(deliveries, prefix + self.SECRET)
        assert rows(verified_df, "payload", "is_valid") == [
            (b"{}", True),
            (b"{} ", False),
        ]

    def test_wrong_secret_fails_verification(self, deliveries):
        assert column(verify_deliveries(deliveries, "AAAA"), "is_valid") == [
            False,
            False,
        ]

    @pytest.mark.parametrize("secret", [None, "", "whsec_", "not base64!"])
    def test_missing_or_malformed_secret_raises(self, deliveries, secret):
        with pytest.raises(ValueError, match="secret"):
            verify_deliveries(deliveries, secret)

    def test_secret_is_not_exposed_in_query_plan(self, deliveries):
        plan = executed_plan(verify_deliveries(deliveries, self.SECRET))
        encoded_secrets = (self.SECRET, self.KEY.decode(), self.KEY.hex().upper())
        assert not any(encoded_secret in plan for encoded_secret in encoded_secrets)
