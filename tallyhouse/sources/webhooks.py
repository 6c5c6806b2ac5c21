"""Verify the signatures of landed "meeting ready" webhooks and parse their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

from tallyhouse.functions.json_text import parse_as
from tallyhouse.functions.signatures import make_signature_verifier
from tallyhouse.operators.frames import with_column_evaluated_once

NOTIFICATION_TEXT_FIELDS = ("title", "created_at", "url")


def verify_deliveries(deliveries: DataFrame, secret: str | None) -> DataFrame:
    """Add `is_valid`: whether `id.timestamp.payload` is UTF-8 and signed with the secret."""
    prefix = concat("webhook_id", lit("."), "webhook_timestamp", lit("."))
    is_utf8 = is_valid_utf8(col("payload").cast("string"))
    message = when(is_utf8, concat(prefix.cast("binary"), "payload"))
    return deliveries.withColumn(
        "is_valid", make_signature_verifier(secret)(message, col("signature"))
    )


def parse_meeting_notifications(deliveries: DataFrame, secret: str | None) -> DataFrame:
    """Return one row per delivery with a recording ID, dropping pings and invalid signatures."""
    valid_df = verify_deliveries(deliveries, secret).filter("is_valid")
    notifications = with_column_evaluated_once(
        valid_df, "notice", parse_as(col("payload").cast("string"), "variant")
    )
    recording_id = try_variant_get("notice", "$.recording_id", "variant")
    return notifications.filter(schema_of_variant(recording_id) == "BIGINT").select(
        "delivery_id",
        "received_at",
        "webhook_id",
        recording_id.cast("bigint").alias("recording_id"),
        *[
            try_variant_get("notice", f"$.{name}", "string").alias(name)
            for name in NOTIFICATION_TEXT_FIELDS
        ],
    )
