"""Unicode-aware string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

# All Unicode whitespace characters; the highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of `substring`."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("bigint")


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, defined as maximal runs of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
