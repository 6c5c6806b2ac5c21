"""Parse order details from the manually entered titles of fulfilment tasks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, rtrim, struct

from tallyhouse.functions.rules import first_match
from tallyhouse.functions.text import empty_to_null, strip
from tallyhouse.operators.frames import with_column_evaluated_once

ORDER_FIELDS = {
    "order_number": "bigint",
    "order_type": "string",
    "domain": "string",
    "amount_usd": "decimal(10,2)",
    "customer_email": "string",
}

# Match Unicode whitespace, and treat only a line feed as a line terminator.
_REGEX_FLAGS = "(?Ud)"
# An amount is a number, or a single dot as a placeholder for "not known yet".
_AMOUNT_PATTERN = r"^\d*\.?\d*$"


@dataclass(frozen=True)
class TitleFormat:
    """A regex for a full title, with the field name of each capture group."""

    pattern: str
    fields: tuple[str, ...]

    def captures(self, title: Column) -> dict[str, Column]:
        """Extract each field from the title as a string column."""
        raw_fields = {
            name: strip(regexp_extract(title, _REGEX_FLAGS + self.pattern, group))
            for group, name in enumerate(self.fields, start=1)
        }
        return {
            **raw_fields,
            "customer_email": rtrim(raw_fields["customer_email"], lit('"')),
        }

    def fits(self, title: Column) -> Column:
        """Return whether the title matches this format and has a valid amount."""
        amount = self.captures(title)["amount_usd"]
        return title.rlike(_REGEX_FLAGS + self.pattern) & amount.rlike(_AMOUNT_PATTERN)


# Title formats used on the fulfilment board, in priority order.
TITLE_FORMATS = (
    TitleFormat(
        r'^(?:ACTION REQUIRED!\s*)?(\d+),\s*([^,]+),\s*([^,]+),\s*\$?([\d.]+),\s*(.+?)"?$',
        ("order_number", "order_type", "domain", "amount_usd", "customer_email"),
    ),
    TitleFormat(
        r'^ID\s*(\d+),?\s*([^,$]+),?\s*\$?([\d.]+),?\s*(.+?)"?$',
        ("order_number", "domain", "amount_usd", "customer_email"),
    ),
)

# Per-field patterns for titles that match no known format.
FALLBACK_PATTERNS = {
    "order_number": r"^(?:ACTION REQUIRED!\s*)?(?:ID\s*)?(\d+)",
    "domain": r"([a-zA-Z0-9][-a-zA-Z0-9]*\.[a-zA-Z]{2,}(?:\.[a-zA-Z]{2,})?)",
    "amount_usd": r"(\d+\.?\d*)",
    "customer_email": r"([a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})",
}


def with_order_fields(tasks: DataFrame, title_column: str = "name") -> DataFrame:
    """Add the order fields and `parse_form`, the 1-based index of the format that matched.

    The index after the last format means the fallback patterns were used. The amount is then
    unreliable: it is the first number in the title, which is often the order number.
    """
    order = _parse_order_title(title_column)
    return with_column_evaluated_once(tasks, "_order", order).select(
        *tasks.columns, "_order.*"
    )


@cache
def _parse_order_title(title_column: str) -> Column:
    """Build the parsing expression. Cached, as building it costs more than a small run of it."""
    title = col(title_column)
    fallback_fields = {
        name: empty_to_null(regexp_extract(title, _REGEX_FLAGS + pattern, 1))
        for name, pattern in FALLBACK_PATTERNS.items()
    }
    return first_match(
        (
            (
                title_format.fits(title),
                _build_order_struct(index, title_format.captures(title)),
            )
            for index, title_format in enumerate(TITLE_FORMATS, start=1)
        ),
        default=_build_order_struct(len(TITLE_FORMATS) + 1, fallback_fields),
    )


def _build_order_struct(format_index: int, raw_fields: Mapping[str, Column]) -> Column:
    fields = [
        raw_fields.get(name, lit(None)).try_cast(data_type).alias(name)
        for name, data_type in ORDER_FIELDS.items()
    ]
    return struct(lit(format_index).alias("parse_form"), *fields)
