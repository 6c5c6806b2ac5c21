"""Parse collections from the schemaless document store into typed tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, json_object_keys, lit, when

from tallyhouse.functions import casts
from tallyhouse.functions.json_text import object_fields
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.frames import with_column_evaluated_once

# Parsers for raw string values, keyed by the type names used in `Collection.fields`.
FIELD_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "text": lambda text: text,
    "id": empty_to_null,
    "int": casts.as_int,
    "long": casts.as_long,
    "double": casts.as_double,
    "flag": casts.as_boolean,
    "time": casts.as_timestamp,
    "epoch": casts.epoch_seconds,
}


@dataclass(frozen=True)
class Collection:
    """A schema mapping from a collection's document fields to typed columns.

    Column names are the field names in snake case, unless overridden in `renamed`. `defaults`
    (for missing keys) and `fixed` (constants that override the document's value) apply only when
    parsing with `with_defaults`.
    """

    name: str
    fields: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    fixed: Mapping[str, Any] = field(default_factory=dict)

    def column_name(self, key: str) -> str:
        """Return the column name for a document field."""
        return self.renamed.get(key) or re.sub(r"(?<!^)(?=[A-Z])", "_", key).lower()


_OWNER_FIELDS = {"userId": "id", "companyId": "id"}
_TIMESTAMP_FIELDS = {"createdAt": "time", "updatedAt": "time"}

# The application's collections, keyed by warehouse table name.
COLLECTIONS = {
    "users": Collection(
        "users",
        {
            "email": "text",
            "role": "int",
            "status": "int",
            "companyId": "id",
            "customerId": "text",
            "isPublisher": "flag",
            "balance": "double",
            **_TIMESTAMP_FIELDS,
        },
        defaults={"isPublisher": False, "balance": 0},
    ),
    "subscriptions": Collection(
        "subscriptions",
        {
            "subscriptionId": "text",
            **_OWNER_FIELDS,
            "type": "text",
            "amount": "int",
            "currency": "text",
            "interval": "text",
            "stripeStatus": "text",
            "priceId": "text",
            "startDate": "epoch",
            "currentPeriodStart": "epoch",
            "currentPeriodEnd": "epoch",
            "cancelAtPeriodEnd": "flag",
            "canceledAt": "epoch",
            "endedAt": "epoch",
            **_TIMESTAMP_FIELDS,
        },
        defaults={"amount": 0, "cancelAtPeriodEnd": False},
        fixed={"currency": "usd"},
    ),
    "payments": Collection(
        "stripePayments",
        {
            "paymentIntentId": "text",
            **_OWNER_FIELDS,
            "email": "text",
            "amount": "int",
            "currency": "text",
            "method": "text",
            "paymentStatus": "text",
            "stripeStatus": "text",
            "last4": "text",
            "description": "text",
            "receiptUrl": "text",
            **_TIMESTAMP_FIELDS,
        },
        defaults={"amount": 0, "currency": "usd"},
    ),
    "companies": Collection(
        "companies",
        {
            "name": "text",
            "ownerId": "id",
            "subscriptionType": "text",
            **_TIMESTAMP_FIELDS,
        },
    ),
    "purchase_orders": Collection(
        "orders",
        {
            "orderId": "long",
            **_OWNER_FIELDS,
            "link": "text",
            "price": "double",
            "status": "text",
            "paymentStatus": "text",
            "buyerEmail": "text",
            "sellerEmail": "text",
            "stripePaymentId": "id",
            "docUrl": "text",
            **_TIMESTAMP_FIELDS,
        },
        renamed={"link": "domain"},
        defaults={"price": 0},
    ),
    "user_unlocks": Collection(
        "userUnlocks",
        {**_OWNER_FIELDS, "domainId": "id", "domain": "text", "createdAt": "time"},
    ),
    "unit_payments": Collection(
        "internalPayments",
        {
            **_OWNER_FIELDS,
            "amount": "int",
            "actionType": "text",
            "status": "text",
            **_TIMESTAMP_FIELDS,
        },
        defaults={"amount": 0},
    ),
    "projects": Collection(
        "projects",
        {**_OWNER_FIELDS, "name": "text", "domain": "text", **_TIMESTAMP_FIELDS},
    ),
    "prospects": Collection(
        "projectProspects",
        {
            "projectId": "id",
            **_OWNER_FIELDS,
            "domain": "text",
            "status": "text",
            "liveLink": "text",
            "orderPrice": "double",
            "placedVia": "text",
            **_TIMESTAMP_FIELDS,
        },
    ),
    "completed_orders": Collection(
        "projectCompletedOrders",
        {
            "projectId": "id",
            "userId": "id",
            "domain": "text",
            "liveLink": "text",
            "placedVia": "text",
            **_TIMESTAMP_FIELDS,
        },
    ),
}


def parse_collection(
    documents: DataFrame, collection: Collection, with_defaults: bool = False
) -> DataFrame:
    """Return a collection as a table of `id` and its mapped fields, parsing each document once.

    Missing, null or unparseable fields become null. With `with_defaults`, missing fields take their
    default instead, while fields that are present but null or unparseable stay null.
    """
    parsed = with_column_evaluated_once(
        documents.filter(col("collection") == collection.name),
        "fields",
        object_fields(col("doc"), collection.fields),
    )
    values = {
        key: FIELD_PARSERS[field_type](col("fields")[key])
        for key, field_type in collection.fields.items()
    }
    if with_defaults:
        keys = when(col("fields").isNotNull(), json_object_keys("doc"))
        parsed = (
            with_column_evaluated_once(parsed, "keys", keys)
            if collection.defaults
            else parsed
        )
        for key, default in collection.defaults.items():
            values[key] = when(array_contains("keys", key), values[key]).otherwise(
                default
            )
        values.update({key: lit(value) for key, value in collection.fixed.items()})
    columns = [
        value.alias(collection.column_name(key)) for key, value in values.items()
    ]
    return parsed.select(col("doc_id").alias("id"), *columns)
