"""Parse price search requests into the submitted domains and their quoted prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lower,
    regexp_extract,
    schema_of_variant,
    struct,
    trim,
    try_variant_get,
    when,
)

from tallyhouse.functions.bindings import bind
from tallyhouse.functions.json_text import parse_as
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.ranking import first_per_group

_PRICE_PATTERN = r"\A\$?([0-9]+(?:\.[0-9]+)?)\z"


def parse_search_lists(searches: DataFrame) -> DataFrame:
    """Deduplicate searches that have a request body and parse it into the `pasted` array.

    The body is a JSON object whose `search` field is a string containing a JSON array. `pasted` is
    null if the body does not have that structure.
    """
    with_body_df = searches.filter(col("request_body").isNotNull())
    deduped_df = first_per_group(
        with_body_df.select("id", "email", "timestamp", "request_body"), ["id"], ["id"]
    )
    search_json = _variant_string_or_null(
        parse_as(col("request_body"), "variant", "$.search")
    )
    return with_column_evaluated_once(
        deduped_df, "pasted", parse_as(search_json, "array<variant>")
    ).drop("request_body")


def explode_entries(search_lists: DataFrame) -> DataFrame:
    """Return one row per `pasted` element with a `domain`; `quote` is its price, if valid."""
    name, price = (
        _variant_string_or_null(try_variant_get("element", f"$.{key}", "variant"))
        for key in ("name", "price")
    )
    entry = struct(
        lower(trim(name)).alias("domain"),
        regexp_extract(price, _PRICE_PATTERN, 1).try_cast("double").alias("quote"),
    )
    return (
        with_column_evaluated_once(
            search_lists.withColumn("element", explode("pasted")), "entry", entry
        )
        .filter(col("entry.domain") != "")
        .select("id", "email", "timestamp", "entry.*")
        .withColumnsRenamed({"id": "request_id", "timestamp": "searched_at"})
    )


def _variant_string_or_null(value: Column) -> Column:
    return bind(
        value, lambda v: when(schema_of_variant(v) == "STRING", v.cast("string"))
    )
