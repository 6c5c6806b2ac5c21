"""Normalize request URLs and user-entered domain names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim, when

# Matches a path segment that consists entirely of a document id.
_ID_SEGMENT_PATTERN = r"(?<![^/])[0-9a-f]{24}(?![^/])"


def strip_query_string(url: Column) -> Column:
    """Remove everything from the first `?` in a URL."""
    return substring_index(url, "?", 1)


def endpoint(url: Column) -> Column:
    """Normalize a URL to its route, replacing each document id with `:id`."""
    return regexp_replace(strip_query_string(url), _ID_SEGMENT_PATTERN, ":id")


def bare_domain(pasted: Column) -> Column:
    """Extract the lowercase host from a user-entered URL, without scheme, `www.` or path."""
    host_and_path = regexp_replace(lower(trim(pasted)), r"^(https?://)?(www\.)?", "")
    return substring_index(host_and_path, "/", 1)


def email_domain(email: Column) -> Column:
    """Return the lowercase domain after the last `@`, or null if there is no `@`."""
    return when(email.contains("@"), lower(substring_index(email, "@", -1)))
