"""Explode price search requests into one row per pasted domain."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, isnull

from tallyhouse.reports.activity import filter_by_url
from tallyhouse.reports.product import PRICE_SEARCH
from tallyhouse.sources.search_entries import explode_entries, parse_search_lists
from tallyhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

SEARCH_ENTRIES = "search_entries"


def sync_search_entries(warehouse: Warehouse, logs_df: DataFrame) -> dict[str, int]:
    """Overwrite `search_entries` and return counts of `entries` and `unreadable` request bodies."""
    observation = Observation()
    searches_df = parse_search_lists(filter_by_url(logs_df, PRICE_SEARCH))
    searches_df = searches_df.observe(
        observation, count_if(isnull("pasted")).alias("unreadable")
    )
    counts = {
        "entries": warehouse.replace(SEARCH_ENTRIES, explode_entries(searches_df)),
        **observation.get,
    }
    log.info("Unpacked the price searches: %s", counts)
    return counts
