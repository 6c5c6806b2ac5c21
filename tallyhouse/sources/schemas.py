"""Explicit schemas for the raw inputs, so that jobs can skip schema inference."""

from __future__ import annotations

from tallyhouse.sources.column_types import translate_schema

# Event log columns, with their types as declared in the source log database.
LOG_COLUMNS = {
    "activity_logs": {
        "id": "Int64",
        "user_id": "Nullable(String)",
        "email": "Nullable(String)",
        "subscription_type": "Nullable(String)",
        "method": "Nullable(String)",
        "url": "Nullable(String)",
        "user_agent": "Nullable(String)",
        "ip_address": "Nullable(String)",
        "request_body": "Nullable(String)",
        "query_params": "Nullable(String)",
        "response_status": "Nullable(UInt16)",
        "response_time_ms": "Nullable(Int32)",
        "timestamp": "DateTime",
        "date": "Date",
        "landed_at": "DateTime",
    },
    "modal_opens": {
        "id": "Int64",
        "user_id": "Nullable(String)",
        "email": "Nullable(String)",
        "domain": "Nullable(String)",
        "type": "Nullable(String)",
        "timestamp": "DateTime",
        "date": "Date",
        "landed_at": "DateTime",
    },
    "not_found_domains": {
        "domain": "Nullable(String)",
        "created_at": "DateTime",
        "landed_at": "DateTime",
    },
}

_PERSON_SCHEMA = "struct<id: bigint, username: string, email: string>"

RAW_SCHEMAS = {
    **{
        log_name: translate_schema(columns) for log_name, columns in LOG_COLUMNS.items()
    },
    "domain_history": "domain string, metric string, observed_at timestamp, value double",
    "app_documents": "doc_id string, collection string, doc string",
    "task_payloads": f"""
        fetch_id bigint, fetched_at timestamp, id string, name string,
        status struct<status: string, type: string>,
        date_created string, date_updated string, date_done string,
        creator {_PERSON_SCHEMA}, assignees array<{_PERSON_SCHEMA}>, text_content string, url string,
        comments array<struct<id: string, comment_text: string, user: {_PERSON_SCHEMA}, date: string>>,
        attachments array<struct<
            id: string, title: string, extension: string, mimetype: string, size: bigint,
            url: string, date: string>>
    """,
    "web_events": """
        event_date string, event_timestamp bigint, event_name string, user_pseudo_id string,
        user_id string, session_id bigint, page_path string, page_title string,
        traffic_source struct<source: string, medium: string, campaign: string>,
        country string, city string, device string,
        event_params array<struct<
            key: string, value: struct<string_value: string, int_value: bigint>>>
    """,
    "web_event_feed": """
        receipt_id bigint, landed_at timestamp, event_timestamp bigint, event_name string,
        user_pseudo_id string, page_path string, country string, device string
    """,
    "site_impressions": """
        data_date date, query string, country string, device string,
        clicks bigint, impressions bigint
    """,
    "search_impressions": """
        data_date date, query string, page string, country string, device string,
        clicks bigint, impressions bigint, position double
    """,
    "report_payloads": """
        payload_id bigint, site string, report string, fetched_at timestamp,
        start_date date, end_date date, num_days int, body string
    """,
    "meetings": """
        fetch_id bigint, fetched_at timestamp, recording_id bigint, meeting_title string,
        title string, created_at string, url string, recorded_by string, team string,
        calendar_invitees array<struct<email: string, is_external: boolean>>,
        transcript array<struct<
            speaker: struct<display_name: string>, text: string, timestamp: string>>,
        action_items array<string>
    """,
    "webhook_deliveries": """
        delivery_id bigint, received_at timestamp, webhook_id string, webhook_timestamp string,
        signature string, payload binary
    """,
    "transcript_questions": "question_id bigint, question string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
