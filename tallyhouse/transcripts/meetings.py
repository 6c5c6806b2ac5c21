"""Filter and deduplicate meeting listings. A recording has a listing per sync that fetched it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    arrays_overlap,
    col,
    desc,
    explode,
    lit,
    transform,
)

from tallyhouse.functions.casts import as_timestamp
from tallyhouse.functions.rules import all_of, labels_where
from tallyhouse.functions.urls import email_domain
from tallyhouse.operators.ranking import first_per_group

LISTING_COLUMNS = ("recording_id", "meeting_title", "created_at", "recorded_by", "team")


@dataclass(frozen=True)
class MeetingFilter:
    """Optional conditions on a meeting, combined with AND. Time bounds are exclusive."""

    after: datetime | None = None
    before: datetime | None = None
    recorded_by: Sequence[str] = ()
    teams: Sequence[str] = ()
    invitee_domains: Sequence[str] = ()
    attendance: Literal["any", "internal", "external"] = "any"

    def condition(self) -> Column:
        """Return the filter as a boolean column expression over listings."""
        created_at = as_timestamp(col("created_at"))
        has_external = array_contains("calendar_invitees.is_external", True).eqNullSafe(
            True
        )
        predicates = {
            "any": [],
            "internal": [~has_external],
            "external": [has_external],
        }[self.attendance]
        if self.after:
            predicates.append(created_at > lit(self.after))
        if self.before:
            predicates.append(created_at < lit(self.before))
        if self.recorded_by:
            predicates.append(col("recorded_by").isin(*self.recorded_by))
        if self.teams:
            predicates.append(col("team").isin(*self.teams))
        if self.invitee_domains:
            target_domains = lit([domain.lower() for domain in self.invitee_domains])
            email_domains = transform("calendar_invitees.email", email_domain)
            predicates.append(arrays_overlap(email_domains, target_domains))
        return all_of(predicates)


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each recording."""
    return first_per_group(listings, ["recording_id"], [desc("fetch_id")])


def latest_transcripts(listings: DataFrame) -> DataFrame:
    """Return the latest listing with a non-empty transcript for each recording."""
    return latest_listings(listings.filter(array_size("transcript") > 0))


def select_meetings(
    listings: DataFrame,
    selections: dict[str, MeetingFilter],
    include_transcript: bool = False,
    include_action_items: bool = False,
) -> DataFrame:
    """Return one row per named `selection` and recording whose latest listing matches it."""
    optional_cols = {
        "transcript": include_transcript,
        "action_items": include_action_items,
    }
    matched_names = labels_where(
        {name: selection.condition() for name, selection in selections.items()}
    )
    return latest_listings(listings).select(
        explode(matched_names).alias("selection"),
        *LISTING_COLUMNS,
        *filter(optional_cols.get, optional_cols),
    )
