"""Generate a small set of raw inputs by sampling from pools of edge-case values.

All data is synthetic, including the emails, transcript turns, signing key and deliberately
malformed JSON. The pools are small, so ties, duplicates and nulls are frequent.
"""

from __future__ import annotations

import base64
import hmac
import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tallyhouse.sources.documents import COLLECTIONS
from tallyhouse.sources.ux import BREAKDOWNS, SNAPSHOT_COLUMNS
from tallyhouse.sources.web_reports import SEARCH_REPORTS, TRAFFIC_REPORTS
from tests.support import utc

EMAILS = [
    None,
    "",
    "a@x.example",
    "A@x.example",
    "feed@bulkbuyer.example",
    "é@x.example",
    "😀@x",
]
PLANS = [None, "free", "free", "free", "standard", "business", "Free"]
DOMAINS = ["a.example", "A.example", "frontpage.example", "b.example"]
IDS = [f"id{index}" for index in range(12)]
TEXTS = [
    "",
    " padded ",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#Привіт",
    "\t",
]
DAYS = [
    "2025-03-10",
    "2025-03-17",
    "2025-03-18",
    "2025-04-30",
    "2025-05-31",
    "2025-06-09",
]
BROKEN_JSON = [
    "",
    "null",
    "[]",
    "7",
    '{"a": ',
    "{'email': 'single'}",
    '{"email": "x"} trailing',
]

URLS = [
    None,
    "",
    "/api/domains/search",
    "/api/domains/search?then=/domains/download-csv",
    "/api/domains/list?page=1",
    "/api/domains/list?page=1",
    "/v2/api/domains/list",
    "/api/domains/download-csv",
    "/api/domains/google-sheet",
    "/api/project-prospects/import-google-sheet",
    "/api/user-unlocks/unlock",
    "/api/user-unlocks/unlock",
    "/api/user-unlocks/unlock?x=google-search",
    "/api/google-search/search",
    "/api/google-search/search?page=2",
    "/api/referring-domains/0123456789abcdef01234567/0123456789abcdef01234567",
    "/api/referring-domains/1/blacklist",
    "/api/projects",
    "/api/projects?",
    "/api/projects//status\n",
    "/api/tracking/resources-modal-open",
]
TITLES = [
    "122, Guest Post, a.example, $250.505, a@x.example",
    'ACTION REQUIRED! 1, Link , b.example, 90., b@x.example" ""',
    "2, Link, c.example, $., c@x.example",
    "2, Link, c.example, $1.2.3, c@x.example",
    "ID 3, d.example, $.5, d@x.example",
    "ID122 d9.example $75 d@x.example",
    "99999999999999999999, Link, e.example, $99999999.995, e@x.example",
    "4 rush e.co.uk $300\ne@x.example",
    "call g@x.example",
    "",
]
TURNS = [
    "We will fix pricing.",
    "pricing pricing tier",
    "Ціна зросла",
    "12 + 30",
    "one\n\n[aside] two",
    "three\nMEETING: side room \n \nDATE: later",
    "trailing  \n",
]


def generate_edge_case_inputs(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case records for every raw input table."""
    gen = _InputGenerator(seed)
    collections = {
        "odd/name": {},
        **{spec.name: spec.fields for spec in COLLECTIONS.values()},
    }
    return {
        "activity_logs": gen.with_copies([gen.request(index) for index in range(1500)]),
        "modal_opens": gen.with_copies([gen.logged(index) for index in range(600)]),
        "not_found_domains": [gen.not_found() for _ in range(120)],
        "domain_history": [gen.observation() for _ in range(200)],
        "app_documents": [
            gen.document(name, fields, doc_id)
            for name, fields in collections.items()
            for doc_id in [*IDS, *(f"more{index}" for index in range(30))]
        ],
        "task_payloads": [gen.task(index) for index in range(150)],
        "web_events": gen.with_copies([gen.web_event() for _ in range(600)]),
        "search_impressions": [gen.impression() for _ in range(150)],
        "report_payloads": [gen.payload(index) for index in range(400)],
        "meetings": [gen.listing(index) for index in range(60)],
        "webhook_deliveries": [gen.delivery(index) for index in range(120)],
        "transcript_questions": [
            {"question_id": index, "question": question}
            for index, question in enumerate(
                [None, "", "42?", "PRICING tier", "ціна", "zebra"]
            )
        ],
        "embeddings": [
            {"vec_id": index, "embedding": gen.vector()} for index in range(40)
        ],
        "web_event_feed": [gen.receipt(index) for index in range(400)],
    }


class _InputGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, factory, max_len: int = 4) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randint(0, max_len))]
        )

    def partly(self, fields: dict) -> dict:
        return {key: value for key, value in fields.items() if self.random() < 0.85}

    def as_json(self, value) -> str:
        return self.choice(BROKEN_JSON) if self.random() < 0.1 else json.dumps(value)

    def with_copies(self, records: list[dict]) -> list[dict]:
        records = records + self.choices(records[:100], k=len(records) // 4)
        return self.sample(records, len(records))

    def moment(self) -> datetime:
        time = self.one(
            "00:00:00", "11:59:59.999999", "12:00:00", "12:00:01", "23:59:59"
        )
        return utc(f"{self.choice(DAYS)}T{time}")

    def number(self):
        return self.one(0, 7, 122, "3", "-5", None, "", "n/a")

    def fraction(self):
        return self.one(0, 99.5, "100.0", -1.25, None, "n/a")

    def fetch(self, index: int) -> dict:
        fetched_at = utc("2025-04-25") + timedelta(
            days=index // 7 + self.one(0, 0, 0, -1)
        )
        return {"fetch_id": index * 300_000 - 1_000_000, "fetched_at": fetched_at}

    def logged(self, index: int) -> dict:
        event_time = self.moment()
        delay = timedelta(seconds=self.one(0, 0, 86_400, 86_401, 3_000_000))
        return {
            "id": index,
            "user_id": self.one(None, *IDS),
            "email": self.choice(EMAILS),
            "timestamp": event_time,
            "date": event_time.date(),
            "landed_at": event_time + delay,
        }

    def request(self, index: int) -> dict:
        domains = [{"name": "rename.example"}] * self.one(0, 1, 25, 26, 101)
        search = self.one(
            json.dumps(domains),
            json.dumps(domains),
            domains,
            "{}",
            "[1, ",
            "[] x",
            None,
        )
        keys = self.sample(
            ["categories", "languages", "minDr", "maxDr", "mindr", "createdAtTo"], 3
        )
        params = {key: self.one(None, "", "x", 0, [], {"tags": 1}) for key in keys}
        return {
            **self.logged(index),
            "subscription_type": self.choice(PLANS),
            "url": self.choice(URLS),
            "request_body": self.one(
                None, self.choice(TEXTS), *[self.as_json({"search": search})] * 3
            ),
            "query_params": self.one(None, '{"tags":1}', *[self.as_json(params)] * 4),
            "response_time_ms": self.one(None, 0, 5, 70, 2_000_000_000),
        }

    def not_found(self) -> dict:
        name = self.one(
            " ", "", "HTTPS://", "www.", "http://www.www.", "\t"
        ) + self.one(*DOMAINS, "É.test", "nodot", "c.test/a.b")
        ts = self.moment()
        return {
            "domain": self.one(None, name, name),
            "created_at": ts,
            "landed_at": self.moment(),
        }

    def observation(self) -> dict:
        return {
            "domain": self.choice(DOMAINS[1:]),
            "metric": self.one("price", "price", "dr"),
            "observed_at": self.moment(),
            "value": self.one(None, math.nan, 0.0, 1.5, 1.5, -2.0),
        }

    def document(self, collection: str, fields: dict[str, str], doc_id: str) -> dict:
        statuses = [
            "active",
            "active",
            "paid",
            "PAID",
            "completed",
            "created",
            "done",
            None,
        ]
        factories = {
            "id": lambda: self.one(None, "", "nobody", *IDS[:6]),
            "int": self.number,
            "long": self.number,
            "double": self.fraction,
            "flag": lambda: self.one(True, False, None),
            "time": lambda: self.one(
                None, "soon", *[f"{self.moment():%Y-%m-%dT%H:%M:%S.%fZ}"] * 4
            ),
            "epoch": lambda: self.one(
                None, 0, 1_756_000_000, *[int(self.moment().timestamp())] * 3
            ),
        }
        pools = {"email": EMAILS, "status": statuses, "type": PLANS, "link": DOMAINS}
        values = {
            self.one("Note", "note", "a.b", "ключ"): self.one(None, [1], {}, *TEXTS)
        }
        for key, field_type in fields.items():
            pool = next(
                (pools[suffix] for suffix in pools if key.lower().endswith(suffix)),
                TEXTS,
            )
            values[key] = (
                factories[field_type]()
                if field_type in factories
                else self.choice(pool)
            )
        return {
            "doc_id": doc_id,
            "collection": collection,
            "doc": self.as_json(self.partly(values)),
        }

    def task(self, index: int) -> dict:
        def millis():
            return self.one(
                None, "", "soon", "0", *[str(self.randint(1, 5) * 10**11)] * 9
            )

        def user():
            return self.one(
                None, self.partly({"id": 7, "username": "Åsa", "email": ""})
            )

        def child(**fields):
            return self.one(
                None, *[{"id": self.one(None, *IDS), "date": millis(), **fields}] * 5
            )

        return {
            **self.fetch(index),
            "id": self.one(*IDS, *IDS[:1] * 6),
            "name": self.choice(TITLES),
            "status": self.one(
                None, {"status": "edits"}, {"status": "Edits", "type": "open"}
            ),
            "date_updated": millis(),
            "date_done": millis(),
            "creator": user(),
            "assignees": self.some(user),
            "comments": self.some(
                lambda: child(comment_text=self.choice(TEXTS), user=user())
            ),
            "attachments": self.some(
                lambda: child(title=self.choice(TEXTS), size=index)
            ),
        }

    def web_event(self) -> dict:
        def event_param():
            location = self.one(None, "/", "https://x.example/auth/google-success?new")
            return self.one(
                None, {"key": "page_location", "value": {"string_value": location}}
            )

        visitor = self.randint(0, 40)
        return {
            "event_date": self.one(
                "20250317", "20250517", "20250615", "20250616", "20250532", "x"
            ),
            "event_timestamp": self.one(5, 15, 10_000_005, 10_000_006, 7_200_000_000),
            "event_name": self.one(
                "page_view", "page_view", "first_visit", "Page_view"
            ),
            "user_pseudo_id": self.one(None, "id", "id1", *[f"id{visitor}"] * 5),
            "user_id": self.one(
                *[None] * 30, f"id{visitor // 2}", f"id{(visitor + 1) // 2}"
            ),
            "session_id": self.one(None, 1, 1, 2),
            "page_path": self.one(None, "", "/", "/b", "/z", "/auth/google-success"),
            "page_title": self.one(None, "Home"),
            "traffic_source": self.one(
                None, self.partly({"source": self.one("a", "B"), "medium": ""})
            ),
            "country": self.one(None, "", "Türkiye"),
            "event_params": self.some(event_param),
        }

    def receipt(self, index: int) -> dict:
        landed_at = utc("2025-06-01") + timedelta(minutes=10 * self.randrange(60))
        delay = self.one(-9_000, 0, 1, 60, 70, 80, 90, 9_000) * 60_000_000 + self.one(
            -1, 0, 0, 1
        )
        return {
            "receipt_id": index,
            "landed_at": landed_at,
            "event_timestamp": int(landed_at.timestamp()) * 1_000_000 - delay,
            "user_pseudo_id": self.one(None, "", "a", "A"),
            "country": self.one(None, "", "Türkiye"),
        }

    def impression(self) -> dict:
        return {
            "data_date": date(2025, 6, 9) + timedelta(self.one(-24, -23, -1, 0, 6, 7)),
            "query": self.one(
                None, "", "FREE links", *(f"query {index}" for index in range(40))
            ),
            "country": self.one(None, "usa"),
            "clicks": self.one(None, 0, 3),
            "impressions": self.one(None, 0, 10),
            "position": self.one(None, math.nan, 1.5, 8.0),
        }

    def payload(self, index: int) -> dict:
        report = self.one(*TRAFFIC_REPORTS, *SEARCH_REPORTS, "ux", "ux", "other")

        def traffic_row():
            dimensions = [
                "20250101",
                "20250230",
                "20250301",
                "",
                "(not set)",
                "é" * 501,
                None,
            ]
            return {
                "dimension_values": self.some(
                    lambda: {"value": self.choice(dimensions)}, 3
                ),
                "metric_values": self.some(
                    lambda: self.partly({"value": self.number()}), 8
                ),
            }

        def search_row():
            keys = self.some(
                lambda: self.one(None, "", "2025-01-01", "2025-02-01", "free")
            )
            return self.partly(
                {"keys": keys, "clicks": self.number(), "ctr": self.fraction()}
            )

        def ux_metric():
            numeric_keys = [key for _, key, _ in SNAPSHOT_COLUMNS.values()]
            numeric_keys += ["sessionsCount", "visitsCount"]
            names = [
                spec[0] for spec in (*SNAPSHOT_COLUMNS.values(), *BREAKDOWNS.values())
            ]

            def entry():
                labels = {key: self.choice(TEXTS) for key in ("name", "url")}
                return self.partly(
                    {**labels, **{key: self.number() for key in numeric_keys}}
                )

            return {
                "metricName": self.one("traffic", *names),
                "information": self.some(entry),
            }

        if report == "ux":
            body = self.one(ux_metric(), *[self.some(ux_metric, 10)] * 9)
        else:
            body = {
                "rows": self.some(
                    search_row if report in SEARCH_REPORTS else traffic_row
                )
            }
        return {
            "payload_id": index,
            "site": self.one("a.example", "b.example"),
            "report": report,
            "fetched_at": self.moment(),
            "start_date": self.one(None, *[date(2025, 1, 1)] * 4),
            "end_date": self.one(
                None, date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 1)
            ),
            "num_days": self.one(None, -1, 2, 9),
            "body": self.one(None, *[self.as_json(body)] * 12),
        }

    def listing(self, index: int) -> dict:
        def turn(pool):
            speaker = {"display_name": self.one("Ann", "Богдан")}
            return {
                "speaker": speaker,
                "text": self.choice(pool),
                "timestamp": "00:00:01",
            }

        def invitee():
            email = self.one(
                "a@b@AGENCY.example", "a@sub.agency.example", "agency.example"
            )
            return self.one(
                None,
                self.partly({"email": email, "is_external": self.one(True, False)}),
            )

        pool = self.one(TURNS, TURNS[:4])
        turns = [turn(pool) for _ in range(self.one(0, 1, 14, 15, 16, 31))]
        return {
            **self.fetch(index),
            "recording_id": self.randint(1, 25),
            "meeting_title": self.one(
                None, "", " Q&A: ½ café / 😀 " * 4, "two\n[lines]"
            ),
            "title": self.one(None, "", "Call"),
            "created_at": self.one(
                "2025-02-01T00:00:00Z", "2025-03-01T10:00:00Z", "Tuesday"
            ),
            "url": self.one(None, "https://calls.example/1"),
            "recorded_by": self.one(None, "staff0@shop.example"),
            "team": self.one(None, "Sales", "Sales"),
            "calendar_invitees": self.some(invitee),
            "transcript": self.one(
                None, [*turns, None], [*turns, {"text": "x"}], *[turns] * 6
            ),
            "action_items": self.some(lambda: self.choice(TEXTS)),
        }

    def delivery(self, index: int) -> dict:
        event = {
            "recording_id": self.one(1, 2, 3, 4, "5", 6.5, None),
            "title": self.choice(TEXTS),
        }
        payload = self.as_json(self.partly(event)).encode() + self.one(
            b"\xff", *[b""] * 9
        )
        webhook_id = self.one("m1", "m2", "é")
        digest = hmac.digest(
            b"example-test-key", f"{webhook_id}.1.".encode() + payload, "sha256"
        )
        sig = base64.b64encode(digest).decode()
        return {
            "delivery_id": index,
            "received_at": self.moment(),
            "webhook_id": self.one(None, *[webhook_id] * 9),
            "webhook_timestamp": "1",
            "signature": self.one(None, sig, f"v2,{sig}", *[f"v1,ü  v1,{sig}"] * 6),
            "payload": payload,
        }

    def vector(self) -> list | None:
        prefix = [self.gauss(0, 1) for _ in range(63)]
        invalid = [
            None,
            prefix,
            [0.0] * 64,
            *([*prefix, x] for x in (None, math.nan, math.inf)),
        ]
        return self.one(
            self.choice(invalid), [1.0] * 64, [*prefix, 1e30], [*prefix, 0.5]
        )
