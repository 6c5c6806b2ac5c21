"""Strict JSON parsing: text that is not exactly one well-formed value becomes null."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyhouse.functions.bindings import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The key is random so that input data cannot spoof it.
_SENTINEL = f"end_{secrets.token_hex(8)}"


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array, followed by a sentinel object.

    Spark ignores trailing content after the first value. The sentinel is parsed as the second
    element only if the text is exactly one JSON value.
    """
    return concat(lit("["), text, lit(f',{{"{_SENTINEL}":1}}]'))


def object_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields of a JSON object into a struct of strings.

    Returns null unless the text is an object. This is the fast path when the keys are known.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, _SENTINEL)]
    )

    def unwrap_if_valid(wrapped: Column) -> Column:
        return when(
            get(wrapped, 1)[_SENTINEL].isNotNull(), wrapped[0].dropFields(_SENTINEL)
        )

    return bind(
        from_json(_wrap_with_sentinel(text), ArrayType(schema), _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def parse_as(text: Column, data_type: str, path: str = "$") -> Column:
    """Parse JSON, or the value at `path`, as any data type, including `variant`.

    A nested value that doesn't match the schema becomes null without affecting other fields.
    """

    def null_if_invalid(wrapped: Column) -> Column:
        return when(
            try_variant_get(wrapped, f"$[1].{_SENTINEL}", "int").isNotNull(), wrapped
        )

    validated = bind(try_parse_json(_wrap_with_sentinel(text)), null_if_invalid)
    return try_variant_get(validated, "$[0]" + path.removeprefix("$"), data_type)


def type_name(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.isNotNull(), "number")
    )
